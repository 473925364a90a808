"""Column expressions for data cleaning and measures. All use built-in Spark functions, with no Python UDFs."""
