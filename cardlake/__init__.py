"""cardlake: developer-activity cards on Spark.

Computes six activity metrics per account (stars, commits, pull requests, issues,
repositories contributed to, total contributions) from raw activity tables or from an
archive of stats-API responses, renders them as accessible SVG cards and keeps them
current with Structured Streaming.  Every job is a DataFrame-to-DataFrame function so the
optimizer sees the whole plan.
"""

__version__ = "0.1.0"
