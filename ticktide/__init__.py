"""ticktide: price-feed analytics for a game item exchange, on Apache Spark.

The package turns landed JSON price snapshots into tick and hourly-bar
tables, keeps them current with idempotent merges, enriches them with item,
recipe and shop dimensions, and runs recipe-profit, volatility, redemption
and arbitrage screens. Every operator is a plain function from DataFrames to
a DataFrame, so it composes with ``DataFrame.transform`` and runs unchanged
on a laptop or a large cluster.

Layout:

* ``functions``  - column expressions (rounding, price parsing, local time).
* ``sources``    - snapshot parsing, dimension loading, versioned tables.
* ``operators``  - price, recipe, screen, arbitrage and quality operators.
* ``plans``      - named jobs and reports over a folder of input tables.
* ``streaming``  - Structured Streaming twins of the ingest jobs.
"""

__version__ = "0.1.0"
