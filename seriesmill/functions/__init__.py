"""Column expressions for IDs, numbers, dates, text and JSON. All of them run in the JVM."""
