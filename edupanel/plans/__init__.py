"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed tables as ``<name>.parquet``.
"""
