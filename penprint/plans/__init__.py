"""End-to-end jobs that read input folders, compose operators and models, and publish results."""
