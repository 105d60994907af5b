"""Column expressions for text, dates and measurements. All of them run in the JVM."""
