"""Column expressions. All run natively in the JVM and return null for invalid values instead of raising."""
