"""Election jobs, organized by domain.

In each package, the transformation modules take DataFrames and return DataFrames or write to an output directory,
``queries`` runs them on a directory of tables, and ``sql`` holds the equivalent DuckDB reference queries for tests.
"""
