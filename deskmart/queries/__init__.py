"""Reports and jobs, each exposed as a function of ``(spark, data_dir)`` over feeds landed as Parquet.

Jobs that write output take an optional output path, which defaults to a new directory under the shared scratch
directory. Each module has a ``*_sql.py`` counterpart with a reference implementation in plain DuckDB SQL that is
not designed to scale; the tests compare the results of the two.
"""
