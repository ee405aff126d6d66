"""parkline: venue-operations analytics on Apache Spark.

Operators take and return Spark DataFrames. They never read the clock: every
date-dependent rule takes an explicit ``as_of``. Jobs in :mod:`parkline.plans`
read the stored tables, run the operators and write their result tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
