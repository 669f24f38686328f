"""Built-in queries that take a SparkSession and a raw data directory and return a DataFrame.

They run the analyses and jobs with default settings. Jobs that write files use a new directory
under ``spark.checkpoint.dir``; call the job in :mod:`fundlens.plans` to choose the output path.
:mod:`fundlens.queries.sql` provides SQL reference implementations of most queries for the tests.
"""
