"""Spark SQL expression builders.

Each function returns a SQL string that uses only built-in functions. Strings let tables be defined without
a SparkSession and let an entire projection be sent to the JVM in one call. All expressions tolerate
malformed input and are independent of the session time zone.
"""
