"""Runnable jobs.

A job takes a SparkSession and a folder of input tables, and returns a DataFrame. Jobs that persist tables also take
``output``, the folder to write them to; if omitted, each run gets a new folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules are independent DuckDB reference implementations that the tests compare the jobs against.
"""
