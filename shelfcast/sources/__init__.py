"""Schema definitions, and readers and writers for tables, files and results."""
