"""folhaflow: payroll-extract analytics on Spark.

Turns semicolon-delimited public-payroll extracts into audited Bronze, typed
Silver, a star schema (Gold), semantic views and reports. Every operator is a
DataFrame function built from Spark's own expressions, so the same code runs
on a laptop or a cluster.
"""

from folhaflow.schema import SOURCE_COLUMNS

__all__ = ["SOURCE_COLUMNS"]
