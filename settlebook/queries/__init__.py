"""Ready-made reports over a folder of input tables.

Every query is a function of a session and that folder (see `sources.tables.Tables`) and returns a
DataFrame. A query that runs a job publishes to a new folder in the shared scratch space and returns what
it reads back from there; call the job in `plans` or `streaming` to publish to a folder of your own.

The `sql` folder states in plain DuckDB SQL what each query must return; the tests hold the queries to it.
"""
