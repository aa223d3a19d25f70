"""Column-level functions: each takes and returns ``Column`` objects, so they
run inside Spark's generated code instead of Python."""
