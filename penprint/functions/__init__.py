"""Column expressions. All are native Spark expressions and need no shuffle."""
