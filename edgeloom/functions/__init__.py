"""Column expressions. Unless documented otherwise, functions are evaluated in the JVM and propagate nulls."""
