"""Column expressions for the practice database's encodings. All run natively in the JVM."""
