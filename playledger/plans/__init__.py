"""Predefined jobs, organized into one package per area.

A job is a function that takes `(spark, tables_dir)` and returns a DataFrame. Jobs that write data
also accept an `output` directory, which defaults to a new one under `spark.checkpoint.dir`. Most
jobs have an accompanying `.sql` file with a reference implementation in plain DuckDB SQL. These
queries are not designed to scale; the tests use them to verify the job's result.
"""
