"""Column expressions that implement the value-level business rules. All of them run natively in the JVM."""
