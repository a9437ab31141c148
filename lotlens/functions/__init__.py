"""Column expressions, and small NumPy helpers that run on executors for each photo or batch."""
