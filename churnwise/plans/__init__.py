"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables
(``<dir>/<table>.parquet``) and returns the job's result as a DataFrame."""
