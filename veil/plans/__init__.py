"""Named analyses over the tables of one folder, each a function of (spark, folder).

Each module keeps, beside a job's code, a SQL statement stating the same
result for DuckDB over the same tables (tables as views under their names);
tests run both and compare.
"""
