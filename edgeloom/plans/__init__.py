"""Named queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

They show how to combine operators, jobs and streams. Each module has a companion ``<module>_sql``
with equivalent DuckDB queries where SQL can express them, and the tests compare the results. Any
query output is written to a new directory under ``spark.checkpoint.dir``.
"""
