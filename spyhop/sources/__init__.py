"""Data sources and sinks: files, catalog tables and SQL databases."""
