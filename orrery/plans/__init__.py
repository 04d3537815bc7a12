"""Whole jobs and reports. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that write files write them under
a fresh folder below the session's shared checkpoint folder and return what they wrote, read back.
"""
