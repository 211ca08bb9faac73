"""Column-level helpers: every function returns a pyspark Column built from
native expressions, so it stays inside whole-stage code generation."""
