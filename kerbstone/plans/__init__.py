"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

Each query applies operators to the tables in the directory. Every module has a matching ``_sql``
module with equivalent DuckDB SQL, and the tests check that both return the same results.
"""
