"""Column expressions: the per-row rules of the jobs, all built-in Spark SQL."""
