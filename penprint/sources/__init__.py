"""Reading tables and uploads, and publishing results."""
