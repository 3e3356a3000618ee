"""The named jobs.  Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the agency's tables as ``<name>.parquet``.
"""
