"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write layers or
publish tables do so under the session's shared checkpoint folder.
"""
