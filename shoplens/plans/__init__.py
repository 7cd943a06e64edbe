"""Named jobs: each reads the logs from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the logs as
``<log>.parquet``. Jobs are lazy: nothing runs until the caller writes,
counts or collects the result.
"""
