"""Column expressions for manually entered cells, using only built-in Spark functions."""
