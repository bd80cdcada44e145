"""Built-in queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that run a batch or streaming job write its output to the shared scratch directory
and return that output.
"""
