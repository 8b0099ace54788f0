"""Column expressions for events, times and money. All are built-in Spark expressions."""
