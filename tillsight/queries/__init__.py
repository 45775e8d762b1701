"""Predefined analytical queries over the retailer's tables.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Queries that also write files accept an optional output directory, which defaults to a new one
under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
SQL, used to verify the results independently.
"""
