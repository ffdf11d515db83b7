"""Runnable jobs: each reads tables from `data_dir`, applies operators and returns its main result.

Jobs that write output take an `out_dir` and overwrite only their own tables in it. If `out_dir` is
omitted, they write to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules provide DuckDB reference queries that the tests compare with the Spark results.
"""
