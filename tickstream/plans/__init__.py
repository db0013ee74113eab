"""Batch jobs.  Each public job is a function of (spark, data_dir) that reads the
feed's Parquet tables from `data_dir` and returns its result as a DataFrame."""
