"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``trip_records``, ``trip_csv_lines``, ``zone_lookup``,
``zone_updates``, ``code_members`` as Parquet) and returns a DataFrame.

Jobs that change warehouse state write a fresh warehouse under the shared
checkpoint folder of the session and return what they wrote."""
