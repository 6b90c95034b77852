"""The jobs: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
"""
