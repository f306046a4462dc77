"""Scalar and aggregate expressions composed from Spark's built-in functions.

Each helper takes and returns Spark SQL strings, so it can be used in ``selectExpr``, in ``where``
and inside other helpers, and a wide projection is sent to the JVM in a single call.
"""
