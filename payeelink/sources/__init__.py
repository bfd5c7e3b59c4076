"""I/O for directories, catalog schemas, incremental tables and batch inference files."""
