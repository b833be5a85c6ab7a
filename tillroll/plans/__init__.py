"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that publish tables also take `output_dir`, which defaults to a new directory under
spark.checkpoint.dir. If a result can be expressed in SQL, the <QUERY>_SQL constant next to the
query holds a DuckDB reference implementation that the tests compare it against.
"""
