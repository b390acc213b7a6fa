"""Built-in jobs: each takes a session and a directory of input tables, and returns a DataFrame.

Jobs that write data also take ``output``, the destination URI. Rerunning with the same
``output`` resumes from the existing state; if it is omitted, a new scratch directory is used.
Trained models and compacted files are never overwritten: each run adds a version.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module. The tests
compare their results.
"""
