"""cartwheel: retail recommendation and behaviour analytics on PySpark.

From a shop's action log, order lines and catalogue the package computes
recency-weighted ratings, collaborative-filtering and content-based
recommendations, "also bought" rules, popularity and funnel reports, applies
catalogue and stock rules and publishes serving tables.  It also mines stay
points from handset location pings and counts words over streaming windows.

Layout:

- ``sources``   loading tables and text, writing partitions, serving tables
- ``functions`` column expressions (parsing, name UUIDs, decay, geometry)
- ``operators`` DataFrame-to-DataFrame building blocks, one module per domain
- ``plans``     whole jobs and the query entry points ``(spark, tables_dir)``
- ``streaming`` Structured Streaming word counts
"""

__version__ = "0.1.0"
