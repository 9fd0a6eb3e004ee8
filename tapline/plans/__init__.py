"""Runnable jobs and reports: functions of ``(spark, root)``.

``root`` is a folder holding the project's tables as ``<name>.parquet``.  Each
function reads what it needs, runs one Spark plan and returns a DataFrame.
Reports on one date default to the latest snapshot date of the data.
"""
