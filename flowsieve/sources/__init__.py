"""Read tables and raw files, and publish results."""
