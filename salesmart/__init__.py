"""Sales mart on Spark.

Builds an order-line fact table and a product dimension from a retailer's raw
order, product and lookup tables, audits and repairs them, allocates each
order's freight and tax to its lines, derives profit per line, consolidates
list-price histories and reports on the result. Every step is a lazy
DataFrame transformation, so Catalyst plans each job as a whole.

Layout:

- ``sources``: declared schemas, typed readers and writers.
- ``functions``: column expressions (season, weekday, money rounding, ...).
- ``operators``: reusable DataFrame operators (latest version per key,
  checked lookups, allocation, price-history consolidation, graph and
  basket mining).
- ``plans``: the mart, quality, reporting and maintenance jobs.
- ``streaming``: Structured Streaming versions of the incremental loads.
- ``jobs``: one entry point per job, taking ``(spark, base_path)``.
"""

__version__ = "0.1.0"
