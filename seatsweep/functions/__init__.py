"""Column expressions and small DataFrame building blocks, all made of built-in functions."""
