"""Scalar and window expressions.

Each function takes and returns Spark SQL strings for use with ``selectExpr``, ``where`` or ``expr``. Most steps apply
one expression to twenty or more columns, and a SQL string takes one JVM call where a ``Column`` tree needs dozens.
"""
