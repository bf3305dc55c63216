"""Column expressions and their executor-side NumPy equivalents."""
