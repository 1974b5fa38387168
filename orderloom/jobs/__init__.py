"""Runnable jobs.  Each takes ``(spark, source_dir, **parameters)`` and returns a DataFrame.

``source_dir`` holds the raw extracts as ``<name>.parquet``.  Parameters have
the defaults the business runs with, so every job can be called as
``job(spark, source_dir)``.
"""
