"""End-to-end jobs: read the source tables of a folder, run, return a DataFrame.

Each job takes ``(spark, tables_dir)``; ``tables_dir`` holds the source
tables as ``<name>.parquet``.  Jobs that write tables do so under the
session's shared checkpoint folder, in a fresh folder per run.
"""
