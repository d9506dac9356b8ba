"""Column expressions. Each takes column names and compiles to built-in Spark SQL."""
