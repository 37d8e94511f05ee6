"""I/O for tables, text interchange formats, scratch storage and versioned tables."""
