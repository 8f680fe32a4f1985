from penprint.cli import main

raise SystemExit(main())
