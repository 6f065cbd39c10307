"""Data I/O: declared schemas, input tables, delivered CSV files and stored results."""
