"""Jobs over the input tables of one root folder.

Each public function takes (spark, root) and returns the job's DataFrame.
Reference SQL constants beside them state the same result for DuckDB over the
same tables, registered as views under their table names.
"""
