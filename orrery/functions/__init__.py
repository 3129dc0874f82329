"""Column expressions: each returns a ``Column`` that runs inside Spark's generated code."""
