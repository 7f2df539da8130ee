"""Spark jobs. Each reads tables from a data directory, applies operators and returns the result.

Every job takes `(spark, data_dir)`. Jobs that write also take an `output_dir`, which defaults to a
new directory under `spark.checkpoint.dir`. Each job's companion `_sql` module holds an equivalent
DuckDB query, and the tests compare the two results.
"""
