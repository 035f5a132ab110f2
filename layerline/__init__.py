"""Layered extract-load-transform jobs on Spark.

CSV deliveries land in buckets, are loaded into a staging table with inferred
types, split into one table per configured key in a single pass, and published
as filtered reporting views. Every step is a DataFrame or Spark SQL job; the
streaming variants use Structured Streaming.
"""

__version__ = "0.1.0"
