"""Column expressions for parsing individual values."""
