"""Complete jobs.  Each takes ``(spark, data_dir)`` - a folder holding the
Parquet tables by name - and returns the job's result as a DataFrame."""
