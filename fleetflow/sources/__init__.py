"""I/O for input directories, stored tables, the catalog and databases."""
