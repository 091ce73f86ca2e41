"""I/O for stored tables, schema files and the input dataset."""
