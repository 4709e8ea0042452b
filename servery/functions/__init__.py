"""Builders for scalar Spark SQL expression strings, for use in `selectExpr`, `where` and `expr`.

Each function takes SQL expressions and returns a new one that uses only built-in Spark functions.
"""
