"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Additional keyword arguments configure the query. Queries that write data take an ``output`` directory, which
defaults to a new directory in the session's shared storage. Each module has a companion ``*_sql`` module with
equivalent plain SQL where possible, which the tests use as the reference implementation.
"""
