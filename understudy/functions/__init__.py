"""Builders for Spark SQL expressions that use built-in functions and are evaluated in the JVM.

The builders take and return SQL strings for ``selectExpr``, ``where`` or ``F.expr``; a column name
is also a valid expression. Scrubbing one column takes hundreds of expression nodes. A SQL string
sends them to the JVM in one call, whereas the ``Column`` API would make thousands of calls and take
seconds per table.
"""
