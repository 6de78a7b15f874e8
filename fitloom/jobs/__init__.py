"""Ready-made jobs over the project's tables.

Each job is a function of a session and the folder that holds the tables. It returns its main result, and writes
its tables, reports and models to a new ``Workspace``. A module ``<family>_sql`` states the same results in
DuckDB's SQL where that is possible, as an independent check.
"""
