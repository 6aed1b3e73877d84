"""Scalar SQL expression builders.

Except for those in ``names``, they take and return Spark SQL expression strings, so they compose freely and work in
``selectExpr``, ``where``, ``expr`` and SQL lambdas. The full expression is sent to the JVM in one call and runs
there as generated code.
"""
