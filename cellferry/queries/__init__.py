"""Built-in queries for migrating a table of accounts and posts from one cluster to another.

Each query takes a Spark session and the directory containing the migration's tables, and returns its
result with binary columns hex-encoded. It writes only under ``spark.checkpoint.dir``, to a new directory
per call. Each module has a companion ``*_sql`` module that defines the same results in plain DuckDB SQL.
"""
