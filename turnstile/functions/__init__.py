"""Column expressions used by the loaders, built from Spark's own functions."""
