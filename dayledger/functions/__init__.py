"""Column expressions for parsing text. All use built-in Spark functions and run in the JVM."""
