"""marketlake: a temporal warehouse for market data, built on Spark DataFrames.

The warehouse keeps three tables:

* ``providers`` — the registry of data sources,
* ``asset_versions`` — a type-2 history of every instrument, tombstones included,
* ``price_points`` — append-only price facts keyed by (asset, provider, time).

Every operator is a DataFrame-in, DataFrame-out function that handles all keys
in one job; a single-key call is a filter on its output.  ``marketlake.plans``
holds jobs that read and write whole tables, and ``marketlake.streaming`` the
same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
