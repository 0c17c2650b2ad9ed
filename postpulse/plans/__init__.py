"""Runnable jobs: each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also take an `output` directory. When rerun with the same directory, a job
resumes from its existing tables and streaming checkpoints. If `output` is omitted, it uses a new
directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql.py` with equivalent DuckDB queries for the tests.
"""
