"""Maintain the price point fact table.

The key of a point is (asset_id, data_source_id, ts), ids compared exactly
and times to the microsecond.  Appends are first-write-wins: a stored key,
live or retracted, is never written again, and among new rows with one key
the earliest arrival wins.  Retraction flags points without removing them.

All steps are keyed aggregates, anti-joins and left joins on the full point
key, so the hot asset spreads over its timestamps like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import POINT_KEY, PRICE_POINTS, SERIES_KEY
from marketlake.sources.tables import dedupe_by_seq

KEY = list(POINT_KEY)
POINT_COLUMNS = [f.name for f in PRICE_POINTS.fields]

# Stored keys are looked up in periods of 30 days.
PERIOD_MICROS = 30 * 86_400_000_000

# Names an incoming measure may not take: they belong to the point itself.
RESERVED_MEASURES = ("asset_id", "data_source_id", "ts", "ingested_at", "is_deleted", "seq")


def _null_key() -> Column:
    return F.col("asset_id").isNull() | F.col("data_source_id").isNull() | F.col("ts").isNull()


def stored_keys(stored: DataFrame) -> DataFrame:
    """Distinct keys of the stored table, live or retracted."""
    return stored.select(*KEY).distinct()


def stored_near(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows in the 30-day periods that the batch has points in: the only ones it can collide with.

    The periods, a few per year, are numbers computed from the batch; as a filter
    on ``ts`` they reach the Parquet scan, so a table laid out by time is read
    only where the batch falls.  A few backfilled rows add their own periods, not
    all the time between.
    """
    period = F.floor(F.unix_micros("ts") / PERIOD_MICROS).alias("period")
    found = sorted(r["period"] for r in batch.select(period).distinct().dropna().collect())
    near = F.lit(False)
    for first in (p for p in found if p - 1 not in found):
        last = first
        while last + 1 in found:
            last += 1
        begins, ends = (F.timestamp_micros(F.lit(p * PERIOD_MICROS)) for p in (first, last + 1))
        near = near | ((F.col("ts") >= begins) & (F.col("ts") < ends))
    return stored.filter(near)


def first_arrivals(batch: DataFrame, order: str = "seq") -> DataFrame:
    """Per key, the incoming row that arrived first, by ``order``.

    A grouped ``min_by`` rather than a window: partial aggregation runs before
    the shuffle, and the key includes the time, so no group is large.
    """
    cols = batch.columns
    return (
        batch.groupBy(*KEY)
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select("_row.*")
    )


def points_append(stored: DataFrame, batch: DataFrame, batch_time, order: str = "seq") -> DataFrame:
    """The rows an append of ``batch`` adds to ``stored``.

    ``batch`` has seq, asset_id, data_source_id, ts, close, volume and any
    extra measures (for example market_cap).  Redelivered rows (same seq)
    count once; rows with a null key are never added; a stored key blocks its
    key; otherwise the row with the smallest ``order`` value wins.  Output: the
    added rows, with is_deleted false and ingested_at = ``batch_time``.
    """
    extra = [c for c in batch.columns if c not in (*KEY, "seq", "close", "volume", order)]
    bad = [c for c in extra if c in RESERVED_MEASURES]
    if bad:
        raise ValueError(f"incoming measures may not use reserved names: {bad}")
    # Copies of one message share its seq, so the min_by pick below already
    # counts them once.
    firsts = first_arrivals(batch.filter(~_null_key()), order)
    added = firsts.join(stored_near(stored, batch).select(*KEY), KEY, "left_anti")
    return added.select(
        *KEY,
        F.lit(batch_time).cast("timestamp").alias("ingested_at"),
        F.lit(False).alias("is_deleted"),
        "close",
        "volume",
        *extra,
        "seq",
    )


def points_append_dropped(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Every incoming seq that the append does not add, with the reason.

    ``null_key``, else ``stored`` (key already in the table), else ``repeat``
    (a smaller seq has the key).
    """
    rows = dedupe_by_seq(batch)
    keyed = rows.filter(~_null_key())
    winners = first_arrivals(keyed).select(*KEY, F.col("seq").alias("_winner"))
    known = stored_keys(stored_near(stored, keyed)).withColumn("_stored", F.lit(True))
    checked = keyed.join(known, KEY, "left").join(winners, KEY, "left")
    dropped = checked.filter(F.col("_stored").isNotNull() | (F.col("seq") != F.col("_winner")))
    dropped = dropped.select(
        "seq",
        *KEY,
        F.when(F.col("_stored").isNotNull(), F.lit("stored")).otherwise(F.lit("repeat")).alias("reason"),
    )
    nulls = rows.filter(_null_key()).select("seq", *KEY, F.lit("null_key").alias("reason"))
    return dropped.unionByName(nulls)


def points_retract(stored: DataFrame, retractions: DataFrame) -> DataFrame:
    """Every stored row, flagged retracted where its key matches a request.

    A left join to the distinct requested keys; no row is added or removed and
    no other column changes.
    """
    keys = retractions.select(*KEY).distinct().withColumn("_hit", F.lit(True))
    return stored.join(keys, KEY, "left").select(
        *KEY,
        "ingested_at",
        (F.col("is_deleted") | F.col("_hit").isNotNull()).alias("is_deleted"),
        "close",
        "volume",
    ).select(*POINT_COLUMNS)


def points_daily_refresh(stored: DataFrame, batch: DataFrame, retractions: DataFrame, batch_time) -> DataFrame:
    """The next stored table: stored rows plus the appended ones, then retractions."""
    added = points_append(stored, batch, batch_time).select(*POINT_COLUMNS)
    return points_retract(stored.select(*POINT_COLUMNS).unionByName(added), retractions)


def price_points_compact(stored: DataFrame) -> DataFrame:
    """One row per key: the first write (earliest ingested_at, then smallest close,
    nulls first), flagged retracted if any row of the key is."""
    first = F.struct(
        F.col("ingested_at"),
        F.col("close").isNotNull(),
        F.coalesce(F.col("close"), F.lit(0.0)),
        F.col("volume").isNotNull(),
        F.coalesce(F.col("volume"), F.lit(0.0)),
    )
    return (
        stored.groupBy(*KEY)
        .agg(
            F.min_by(F.struct("ingested_at", "close", "volume"), first).alias("_row"),
            F.max(F.col("is_deleted").cast("int")).alias("_any_deleted"),
        )
        .select(
            *KEY,
            "_row.ingested_at",
            (F.col("_any_deleted") == 1).alias("is_deleted"),
            "_row.close",
            "_row.volume",
        )
    )


def points_key_check(stored: DataFrame) -> DataFrame:
    """Keys held by more than one stored row, with what the rows disagree on."""
    return (
        stored.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("close").alias("distinct_closes"),
            (F.max(F.col("is_deleted").cast("int")) == 1).alias("any_retracted"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def points_ingested_between(stored: DataFrame, lo, hi) -> DataFrame:
    """Rows with ``lo <= ingested_at < hi``, live or retracted, copies kept."""
    return stored.filter(
        (F.col("ingested_at") >= F.lit(lo)) & (F.col("ingested_at") < F.lit(hi))
    ).select(*POINT_COLUMNS)


def points_orphans(stored: DataFrame, providers: DataFrame, versions: DataFrame) -> DataFrame:
    """Series whose provider is not registered or whose asset has no version."""
    series = stored.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    cols = ["asset_id", "data_source_id", "reason", "n_points", "first_ts", "last_ts"]
    no_provider = series.join(
        providers.select("data_source_id").distinct(), "data_source_id", "left_anti"
    ).withColumn("reason", F.lit("unknown_provider"))
    no_asset = series.join(versions.select("asset_id").distinct(), "asset_id", "left_anti").withColumn(
        "reason", F.lit("unknown_asset")
    )
    return no_provider.select(*cols).unionByName(no_asset.select(*cols))


# A point counts as late when ingested more than this after its time: one day.
LATE_AFTER_SECONDS = 86_400


def provider_freshness(stored: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Ingestion lag per provider and UTC day of ingestion.

    Over all stored rows: n_points, min_lag_seconds, avg_lag_seconds and
    max_lag_seconds of ``ingested_at - ts``, and late_points, the rows ingested
    more than ``late_after_seconds`` after their time.  A grouped aggregate
    with partial aggregation, so a busy provider costs no extra shuffle.
    """
    lag = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        stored.withColumn("_lag", lag)
        .groupBy("data_source_id", F.to_date("ingested_at").alias("ingest_day"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.min("_lag").alias("min_lag_seconds"),
            F.avg("_lag").alias("avg_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("_lag") > F.lit(float(late_after_seconds)), F.lit(1))).alias("late_points"),
        )
    )


def price_restatements(stored: DataFrame, batch: DataFrame, batch_time) -> DataFrame:
    """Prices for which the batch's latest close differs from the one that an append of it keeps.

    The first write of a key wins, so a provider's later corrections stay out of
    the table; this lists them.  Incoming rows with a null key, or a null or NaN
    close, restate nothing.  Only stored rows with a restated key are compared.
    """
    sent = batch.filter(~_null_key() & F.col("close").isNotNull() & ~F.isnan("close"))
    latest = sent.groupBy(*KEY).agg(F.max_by("close", "seq").alias("restated_close"), F.max("seq").alias("seq"))
    known = stored_near(stored, sent).select(*POINT_COLUMNS).join(latest.select(*KEY), KEY, "left_semi")
    added = points_append(stored, batch, batch_time).select(*POINT_COLUMNS)
    table = price_points_compact(known.unionByName(added)).withColumnRenamed("close", "stored_close")
    return (
        table.join(latest, KEY)
        .filter(~F.col("stored_close").eqNullSafe(F.col("restated_close")))
        .select(*KEY, "stored_close", "restated_close", "seq", "is_deleted")
    )
