"""Schema definitions and table I/O."""
