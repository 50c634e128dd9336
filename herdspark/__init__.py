"""herdspark: robotic dairy farm analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so Catalyst can push filters and column
pruning into the Parquet scans and whole-stage codegen runs the
arithmetic. All farms are processed in one job: every animal or device
key includes ``farm_id``.
"""

__version__ = "0.1.0"
