"""Column expressions composed of Spark built-ins."""
