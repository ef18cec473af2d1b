"""basalt: a PySpark-native library for retail, churn, listings and model-tracking analytics.

Every job takes and returns Spark DataFrames.  The heavy lifting is done by
Spark SQL expressions, joins, windows and MLlib; Python runs only inside
Arrow-batched pandas functions where no built-in operator fits.

Sub-packages
------------
sources    reading tables and files, writing tables, reports and partitioned output
functions  column-expression helpers (key hashing, discrete quantiles, parsing)
operators  reusable DataFrame operators (baskets, cleaning, features, models, ...)
plans      the registered jobs, one module per business domain
streaming  Structured Streaming jobs and incremental index maintenance
"""

__version__ = "0.1.0"
