"""Ready-to-run queries and jobs: each takes a session and a data folder.

A query function reads the stored tables it needs from ``folder`` and returns
a lazy DataFrame.  Where a query's answer can be stated in plain SQL, the SQL
sits beside it as a constant named ``<QUERY>_SQL``; it runs on DuckDB over
the same tables and the tests compare both.
"""
