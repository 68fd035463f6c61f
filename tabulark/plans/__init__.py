"""Ready-made jobs, grouped by the data they read.

A job is a function of a session and an input folder that returns a DataFrame. Where SQL can state
its result, a DuckDB statement of the same name lies beside it and the tests compare the two.
"""
