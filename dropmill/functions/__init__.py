"""Column expressions for paths, periods, delimited text and type conversion. All run in the JVM."""
