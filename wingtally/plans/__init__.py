"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``; call the underlying job
to choose the paths. Where a result can be expressed in SQL, the ``<QUERY>_SQL`` constant next to the
query holds the DuckDB equivalent, and the tests check that the two results match.
"""
