"""Column expressions for text, dates, numbers, CSV and HTML. All of them run inside the JVM."""
