"""Spark-native validation, cleaning and analytics for residential building registers.

The package turns raw register exports (CSV text, often UTF-16 and zipped) into a
typed, checked table, computes the register's summaries and quality reports, loads
the result into a warehouse table, and applies the change feed that keeps it current.
Every operator is a DataFrame-to-DataFrame function built from Spark SQL expressions;
Python runs inside tasks only where Spark has no reader for the bytes (ZIP archives,
per-file CSV record splitting).
"""

__all__ = ["schema"]
