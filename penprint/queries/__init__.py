"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``; call the jobs in
``penprint.plans`` and ``penprint.streaming`` to choose the folder. The ``*_SQL`` constants are equivalent
DuckDB queries, which the tests compare against the Spark results.
"""
