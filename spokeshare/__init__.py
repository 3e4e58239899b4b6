"""spokeshare: fleet, adoption and investment analytics for shared-bike operators on Spark.

Every analysis is a function from DataFrames to lazy DataFrames built from Spark's own
expressions, so the same code runs on a laptop session or a large cluster. The package is laid
out as:

- ``sources``: typed readers for the trip feed, station register and assumption tables
  (Parquet and headed CSV), and writers for result tables.
- ``functions``: column expressions shared by the analyses (rounding rules, calendar buckets,
  text normalization, safe ratios).
- ``operators``: reusable distributed building blocks (latest-version resolution, exact
  percentiles that stay bounded per task, top-k per group, heavy hitters, size-checked joins).
- ``plans``: the analyses themselves (utilization, economics, adoption, durations, scenarios,
  data quality, reports).
- ``streaming``: Structured Streaming jobs that keep trip tables and monthly results current
  while the feed arrives.
- ``jobs``: one entry point per analysis taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
