"""Column expressions and distributed statistics used across the operators."""
