"""Type-2 history lookups: current version, version valid at an instant.

An asset's *current* version is its open version (``valid_to`` null) with the
highest ``version_no``.  A version is *valid* at ``t`` when
``valid_from <= t`` and ``valid_to`` is null or later than ``t``; among several
valid versions the highest ``version_no`` wins.  Reads that show the *visible*
asset hide tombstones after that choice.

Per-asset picks are grouped aggregates (``max_by`` on ``version_no``) over the
few candidate rows of each asset, so they partially aggregate before the
shuffle and never sort a whole asset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.schemas import ASSET_VERSIONS

VERSION_COLUMNS = [f.name for f in ASSET_VERSIONS.fields]

# Width of the time buckets that split the as-of range join: 30 days.
DEFAULT_ASOF_BUCKET_DAYS = 30
# Tasks that the rows of one asset and bucket are dealt over.
BUCKET_PARTS = 4


def highest_version(candidates: DataFrame, versions: DataFrame, keys=("asset_id",)) -> DataFrame:
    """Per key, the full version row with the highest version_no among the candidates.

    The pick is a hash aggregate of ``max(version_no)``; the version's columns
    are then joined from ``versions`` on (asset_id, version_no), which is
    unique there, so no sort-based aggregate of whole rows is needed.
    """
    best = candidates.groupBy(*keys).agg(F.max("version_no").alias("version_no"))
    extra = [c for c in keys if c != "asset_id"]
    return best.join(versions, ["asset_id", "version_no"]).select(*extra, *VERSION_COLUMNS)


def current_versions(versions: DataFrame) -> DataFrame:
    """Each asset's open version with the highest version_no, tombstones included."""
    still_open = versions.filter(F.col("valid_to").isNull())
    return highest_version(still_open, still_open)


def valid_at(t: Column) -> Column:
    return (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))


def versions_as_of(versions: DataFrame, at) -> DataFrame:
    """Each asset's version valid at ``at``, tombstones included."""
    valid = versions.filter(valid_at(F.lit(at)))
    return highest_version(valid, valid)


def visible(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))


def _bucket(ts: Column, bucket_days: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(int(bucket_days) * 86_400 * 1_000_000)).cast("long")


def visible_changes(versions: DataFrame, columns: Sequence[str], bucket_days: int, last: Column) -> DataFrame:
    """What each asset shows from each time on at which a version begins or ends or a bucket starts.

    Returns asset_id, the bucket _b, its time _t, and ``shown``: ``columns`` of the valid
    version with the highest version_no, their fields null where that is a tombstone or
    none is valid.  ``last`` is the last bucket.  A version is compared with the times
    of its own buckets only.
    """
    before_end = _bucket(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), bucket_days)
    lasting = versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    listed = lasting.select(
        "asset_id",
        F.explode(F.sequence(_bucket(F.col("valid_from"), bucket_days), F.coalesce(before_end, last))).alias("_b"),
        "valid_from",
        "valid_to",
        "version_no",
        F.when(~F.col("is_deleted"), F.struct(*columns)).alias("_shown"),
    )
    start = F.timestamp_micros(F.col("_b") * int(bucket_days) * 86_400_000_000)
    times = listed.select("asset_id", "_b", F.explode(F.array(F.greatest("valid_from", start), "valid_to")).alias("_t"))
    times = times.filter(_bucket(F.col("_t"), bucket_days) == F.col("_b")).distinct()
    times = times.select(F.col("asset_id").alias("_asset"), F.col("_b").alias("_in"), "_t")
    same = (F.col("asset_id") == F.col("_asset")) & (F.col("_b") == F.col("_in"))
    valid = listed.join(times, same & valid_at(F.col("_t")), "right").drop("asset_id", "_b")
    valid = valid.withColumnsRenamed({"_asset": "asset_id", "_in": "_b"})
    shown = valid.groupBy("asset_id", "_b", "_t").agg(F.max_by("_shown", "version_no").alias("_s"))
    # Not null itself, so that it also ends what was shown before.
    return shown.select("asset_id", "_b", "_t", F.struct(*[F.col("_s")[c].alias(c) for c in columns]).alias("shown"))


def with_visible_version(
    rows: DataFrame,
    versions: DataFrame,
    t_col: str,
    columns: Sequence[str],
    bucket_days: int = DEFAULT_ASOF_BUCKET_DAYS,
) -> DataFrame:
    """Add ``columns`` of the asset version visible at each row's ``t_col``; now where that is null.

    The valid version with the highest version_no counts; the columns are null where it
    is a tombstone or none is valid.  Every row is kept once.

    Rows and versions are merged in time order and the last version is carried
    forward, so the work grows with rows plus versions.  This happens per asset and
    time bucket, into which every version enters that is shown there, and a bucket is
    dealt over a few tasks.  ``rows`` is read and shuffled once.
    """
    # Nothing changes after the last bucket, which later rows and those of now join.
    last = _bucket(versions.agg(F.max(F.greatest("valid_from", "valid_to"))).scalar(), bucket_days)
    parts = F.explode(F.sequence(F.lit(0), F.lit(BUCKET_PARTS - 1)))
    changes = visible_changes(versions, columns, bucket_days, last).withColumn("_part", parts)

    t = F.col(t_col)
    dealt = rows.select(
        "*",
        F.when(t.isNull(), last).otherwise(F.least(_bucket(t, bucket_days), last)).alias("_b"),
        F.pmod(F.xxhash64(*rows.columns), F.lit(BUCKET_PARTS)).cast("int").alias("_part"),
        t.alias("_t"),
        F.lit(True).alias("_is_row"),
    )
    merged = dealt.unionByName(changes, allowMissingColumns=True)
    # At one instant the change comes before the rows.
    order = [F.col("_t").asc_nulls_last(), F.col("_is_row").asc_nulls_first()]
    so_far = Window.partitionBy("asset_id", "_b", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("shown", F.last("shown", ignorenulls=True).over(so_far)).filter("_is_row")
    return carried.select(*rows.columns, *[F.col("shown")[c].alias(c) for c in columns])
