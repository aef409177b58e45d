"""Column expressions for log data. All use built-in Spark functions and run in the JVM."""
