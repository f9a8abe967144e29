"""revlake: order and revenue analytics on Spark.

A library of DataFrame operators and batch/streaming jobs that read order,
customer and product tables, check their quality, join them into a
line-grain sales fact, compute revenue marts, rankings, growth and customer
segments, keep a Parquet lake current with incremental loads, and publish
results as CSV, JSON and HTML.

Operators are plain functions from DataFrames to a DataFrame, so they
compose with ``DataFrame.transform``; only sinks and jobs run actions.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
