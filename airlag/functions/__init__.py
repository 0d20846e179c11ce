"""Column expressions that use only built-in Spark functions, so they compile into the query plan."""
