"""Column expressions composed of built-in Spark functions, with no Python UDFs."""
