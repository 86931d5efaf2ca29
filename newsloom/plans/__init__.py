"""Named queries over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries run jobs and operators on the tables of an `Archive` with default settings. A query that
writes output uses a new directory under `spark.checkpoint.dir` and reads its result back from
there. The `*_sql` modules define equivalent DuckDB SQL, which the tests use as a reference.
"""
