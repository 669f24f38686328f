"""Batch jobs. Each takes a SparkSession and folder paths, and is safe to rerun."""
