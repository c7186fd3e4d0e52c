"""Column-level scalar functions built from Spark's native expressions."""
