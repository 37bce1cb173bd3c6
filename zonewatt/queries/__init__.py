"""Predefined queries: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that write tables or models save them under their ``output`` argument, which defaults to a new folder
in the cluster's shared scratch space. Each module has a companion ``<module>_sql`` with DuckDB equivalents of
the queries that can be expressed in SQL; tests verify that the results match.
"""
