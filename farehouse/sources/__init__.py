"""I/O for the landing directory, zone CSV, lake tables and scratch storage."""
