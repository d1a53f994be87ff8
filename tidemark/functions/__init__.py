"""Scalar functions implemented as Spark SQL expressions.

Each function takes and returns SQL strings, so it can be used in ``selectExpr``, in ``where`` or inside a SQL
lambda. A string needs one Py4J call, whereas a ``Column`` needs several per operator, which matters when a run
plans thousands of columns. Column names are escaped with ``quote_identifier``. All expressions run in the JVM and
are independent of the session time zone.
"""
