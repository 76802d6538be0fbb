"""Marketplace finance analytics on Spark.

The package turns raw marketplace exports (orders, payments, order lines,
customers, geolocation samples, reviews, products, sellers and category
translations) into cleaned tables, a star schema, seven finance marts and the
dashboard reports built on them.  Every step is a DataFrame function, so the
whole refresh runs distributed and lazily until it is written.

Layout:

* ``functions``  column expressions: text parsing, money arithmetic, calendar.
* ``operators``  reusable distributed building blocks: first row per key,
  global rank with running totals, exact order statistics.
* ``sources``    raw exports (CSV or Parquet), the table registry and the
  warehouse that publishes complete refreshes.
* ``plans``      the jobs: quality gate, profiling, cleaning, star schema,
  customer measures, marts, reports and the full refresh.
* ``streaming``  continuous ingestion and incrementally maintained totals.
"""

__version__ = "0.1.0"
