"""File system utilities, intermediate tables and versioned tables on shared storage."""
