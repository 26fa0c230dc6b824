"""I/O for input tables, the drop folder, stored tables and scratch space."""
