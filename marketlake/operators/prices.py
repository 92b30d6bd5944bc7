"""One price out of many: known at a time, agreed between providers, or far from the last one.

Only points with a finite close count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ordered import with_neighbours
from marketlake.functions.series import live_points
from marketlake.operators.series import KEYS, day_closes

DAY_MICROS = 86_400_000_000

# Provider id under which agreed prices are stored.
CONSENSUS = "consensus"

# Change against the last price, in percent, that raises an alert.
DEFAULT_THRESHOLD_PCT = 10.0
# Incoming rows of one series that are compared in one task.
BLOCK_ROWS = 100_000
# Stands before every incoming row.
BEFORE_ALL = -(1 << 62)


def priced(points: DataFrame) -> DataFrame:
    """Points with a time and a finite close."""
    return points.filter(F.col("ts").isNotNull() & (F.abs("close") < float("inf")))


def prices_as_of_join(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Every probe with the newest price of its asset that had arrived by then; now where its time is null.

    Of the live points whose ``ts`` and ``ingested_at`` are not after ``as_of``, the one
    with the latest ``ts`` counts; then the earliest arrival, the first provider and the
    smallest close.  Probes without such a point have nulls.

    Points are first reduced to the best one per asset and instant at which it became
    known, so a bulk load of a whole history is one row per asset.  These are merged
    with the probes in time order, and the best so far is carried across days.
    """
    # The smallest of these is the price to use.
    rank = F.struct((-F.unix_micros("ts")).alias("age"), "ingested_at", "data_source_id", "close")
    known = (
        priced(live_points(points))
        .join(probes.select("asset_id").distinct(), "asset_id", "left_semi")
        .groupBy("asset_id", F.greatest("ts", "ingested_at").alias("_t"))
        .agg(F.min(rank).alias("_best"))
        .withColumn("_is_probe", F.lit(False))
    )
    asked = probes.select("probe_id", "asset_id", "as_of", F.col("as_of").alias("_t"), F.lit(True).alias("_is_probe"))
    merged = asked.unionByName(known, allowMissingColumns=True)
    # A probe without a time comes after everything.
    at = F.coalesce(F.unix_micros("_t"), F.lit((1 << 63) - 1))
    merged = merged.withColumn("_at", at).withColumn("_day", F.floor(F.col("_at") / DAY_MICROS))
    found = with_neighbours(merged, ["asset_id"], "_day", ["_at", "_is_probe"], running_min_before=["_best"])
    best = F.col("_minb__best")
    return found.filter("_is_probe").select(
        "probe_id",
        "asset_id",
        "as_of",
        best["data_source_id"].alias("data_source_id"),
        F.timestamp_micros(-best["age"]).alias("ts"),
        best["ingested_at"].alias("ingested_at"),
        best["close"].alias("close"),
    )


def consensus_series(points: DataFrame, batch_time) -> DataFrame:
    """One agreed price per instrument and UTC day, as points of the provider ``consensus``.

    The close is the median of the providers' last closes of the day, of which each
    has one; ``providers`` is their number.  Stored consensus points are ignored, so a
    rerun gives the same.
    """
    closes = day_closes(points.filter(F.col("data_source_id") != CONSENSUS))
    agreed = closes.groupBy("asset_id", "day").agg(F.median("close").alias("close"), F.count("*").alias("providers"))
    return agreed.select(
        "asset_id",
        F.lit(CONSENSUS).alias("data_source_id"),
        F.col("day").cast("timestamp").alias("ts"),
        F.lit(batch_time).cast("timestamp").alias("ingested_at"),
        F.lit(False).alias("is_deleted"),
        "close",
        F.lit(None).cast("double").alias("volume"),
        "providers",
    )


def last_prices(points: DataFrame) -> DataFrame:
    """(asset_id, data_source_id, ts, close) of the newest live price of every series.

    Among several at one time the first to arrive counts, then the smallest close.
    """
    newest = F.min(F.struct((-F.unix_micros("ts")).alias("age"), "ingested_at", "close")).alias("_p")
    found = priced(live_points(points)).groupBy(*KEYS).agg(newest)
    return found.select(*KEYS, F.timestamp_micros(-F.col("_p.age")).alias("ts"), "_p.close")


def _beside_last(last: DataFrame, incoming: DataFrame) -> DataFrame:
    """Last prices, then incoming ones, as rows with ``_price``: the greatest is the last price."""
    rows = last.withColumn("seq", F.lit(BEFORE_ALL)).unionByName(priced(incoming).select(*last.columns, "seq"))
    # Of several rows with one time the first stays.
    return rows.withColumn("_price", F.struct("ts", (-F.col("seq")).alias("_first"), "close"))


def next_last_prices(last: DataFrame, incoming: DataFrame) -> DataFrame:
    """The last prices once ``incoming`` has arrived."""
    newest = _beside_last(last, incoming).groupBy(*KEYS).agg(F.max("_price").alias("_p"))
    return newest.select(*KEYS, "_p.ts", "_p.close")


def price_alerts(last: DataFrame, incoming: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Incoming prices that differ from the last one of their series by ``threshold_pct`` or more.

    Rows arrive in order of ``seq``.  One becomes the last price if it has a later time
    or is its series' first; the others, redelivered ones included, do nothing.
    """
    rows = _beside_last(last, incoming).withColumn("_block", F.floor(F.col("seq") / BLOCK_ROWS))
    runs = with_neighbours(rows, KEYS, "_block", ["seq"], running_max_before=["_price"])
    before: Column = F.col("_maxb__price")
    change = F.try_divide(F.col("close") - before["close"], before["close"]) * 100
    return runs.filter((F.col("ts") > before["ts"]) & (F.abs(change) >= float(threshold_pct))).select(
        "seq",
        *KEYS,
        "ts",
        "close",
        before["ts"].alias("previous_ts"),
        before["close"].alias("previous_close"),
        F.round(change, 4).alias("change_pct"),
    )
