"""Column helpers built only from Spark built-in functions."""
