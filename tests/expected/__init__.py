"""Row-by-row reference implementations of the queries in pure Python.

These do not depend on Spark or plantlake. Each function is named after its query, takes the lake's
tables and returns the expected rows as tuples.
"""
