"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Where the result can be stated in SQL, the module holds that SQL as a
constant beside the job (``<JOB>_SQL``), written independently of the job's
code; the tests run it with DuckDB over the same Parquet tables and compare.
"""
