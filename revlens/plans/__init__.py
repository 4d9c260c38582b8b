"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables stored in
``data_dir`` (``<name>.parquet``) and returns a DataFrame.

Jobs that must leave tables behind (exports, quarantines, merged tables)
write them into a fresh folder of the session's workspace and return a
DataFrame read back from what they wrote.
"""
