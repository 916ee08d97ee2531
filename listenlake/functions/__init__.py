"""Column expressions for strings, timestamps and JSON, all evaluated in the JVM."""
