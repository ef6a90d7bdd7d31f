"""The jobs, each a function of a session and the folder holding the input
tables, with DuckDB reference SQL beside the queries whose result it can
state exactly."""
