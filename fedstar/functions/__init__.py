"""Row-level functions.

Except for `similarity`, these take and return Spark SQL expression strings for use in `selectExpr`,
`where` and `expr`. They compile to built-in functions only, and a wide projection written this way
needs one JVM call instead of thousands.
"""
