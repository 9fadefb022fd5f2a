"""Runnable jobs: one ``(spark, data_dir)`` function per report.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each
job reads what it needs with the declared schemas and returns the report as
a lazy DataFrame; jobs that publish a table write it first and return the
published table.
"""
