"""saleslens: a Spark-native engine for cleaning, checking and reporting on property sale records.

The library is a set of plain functions over Spark DataFrames:

* ``saleslens.functions`` - column expressions (text canonicalisation, price parsing, rounding,
  calendar parts, flags and bands).
* ``saleslens.operators`` - generic DataFrame operators (exact and approximate group medians,
  group-wise fill, rounded measures, shares, slicer matching, year-over-year joins).
* ``saleslens.sources`` - schemas, readers and writers (Parquet, CSV, catalog tables, JDBC,
  the CSV sale feed, a clustered layout).
* ``saleslens.plans`` - the jobs: curation, reports, dashboard datasets, measures, quality checks
  and the feed merge.
* ``saleslens.streaming`` - Structured Streaming jobs that land and apply the sale feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
