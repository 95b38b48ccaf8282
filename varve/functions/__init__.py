"""Column expressions built entirely from Spark's built-in functions."""
