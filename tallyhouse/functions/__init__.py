"""Column expressions for codes, timestamps, money, IDs and JSON. All run natively in the JVM."""
