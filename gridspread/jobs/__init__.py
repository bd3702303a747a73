"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the landed input tables as
``<name>.parquet``.  Jobs that publish tables write them under the
session's warehouse folder (see :mod:`gridspread.sources.tables`).
"""
