"""Predefined queries: functions that take a SparkSession and an input directory and return a DataFrame.

Each query reads the extracts directly and builds only the part of the warehouse it needs. Queries that write
tables use a new directory under `spark.checkpoint.dir`. To run many queries on the same data,
build a warehouse once and pass it to the functions in `fedstar.plans.reports` instead.

The files under `sql/` are reference implementations in plain DuckDB SQL, which the tests compare against.
"""
