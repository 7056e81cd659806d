"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL queries, written
independently of the Spark code so that the tests can compare the two.
"""
