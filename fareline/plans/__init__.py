"""The batch jobs, by subject.

In each package, ``queries`` runs the jobs over a data folder, and ``expected_sql`` states their results in
DuckDB's SQL, independently of how the jobs work, for the tests to compare with.
"""
