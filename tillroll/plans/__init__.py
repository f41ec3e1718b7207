"""Named queries over a folder of input tables.

Each query takes a SparkSession and the input folder, and returns a DataFrame. Queries that write
also accept an ``output`` folder, which defaults to a new folder in the shared workspace.

Each ``*_sql`` module holds plain DuckDB reference SQL for the module it is named after. The tests
compare each query's result with that of its reference SQL.
"""
