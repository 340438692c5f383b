"""Trade-record analytics on Spark.

The library turns landed, semicolon-delimited trade files into reports:
transaction counts by country, year, category and flow, mean values per
year, value extremes and exact per-country-year value ranges, plus the
audit, correction, sketch and streaming jobs built around them.

Every step is a plain function over DataFrames built from Spark's own
column expressions, so Catalyst plans each report as one scan, a
map-side partial aggregate and a single shuffle of the few result groups.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
