"""I/O for input tables, CSV files, the model store and scratch storage."""
