"""Built-in queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the two.
"""
