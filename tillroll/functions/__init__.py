"""Column-level expression helpers.

Most take and return Spark SQL strings. This keeps formulas readable and sends each expression to
the JVM in one call instead of one call per operator.
"""
