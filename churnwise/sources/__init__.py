"""Readers and writers at the edges of the jobs (CSV in and out, Parquet tables)."""
