"""Column expressions built from Spark's native functions; none of them runs Python per row."""
