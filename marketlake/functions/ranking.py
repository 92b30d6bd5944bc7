"""Positions in a time order without sorting a whole group in one task.

A window partitioned by series puts each series in one task, and one series
may hold a large share of all rows.  Here rows are first split into fixed time
buckets.  Each (series, bucket) is ranked on its own; a small table of bucket
counts gives every bucket its offset, and position = offset + rank in bucket.
The time order must start with the bucketed timestamp, so every row of a bucket
precedes every row of a later one.

The bucket table has at most (time span / bucket width) rows per series, so its
window stays small, and a bucket holds at most a width's worth of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a ranking bucket: one minute of one series.
DEFAULT_BUCKET_SECONDS = 60

BUCKET = "_bucket"
LOCAL_POS = "_local_pos"
OFFSET = "_offset"


def time_bucket(ts_col: str, bucket_seconds: int) -> Column:
    """Fixed-width bucket number of a timestamp, counted from the epoch."""
    width = F.lit(int(bucket_seconds) * 1_000_000)
    return F.floor(F.unix_micros(F.col(ts_col)) / width).cast("long")


def with_local_positions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    order: Sequence[Column],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the bucket number and the 0-based rank of each row in its bucket."""
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return df.withColumn(BUCKET, time_bucket(ts_col, bucket_seconds)).withColumn(
        LOCAL_POS, F.row_number().over(w) - 1
    )


def bucket_offsets(bucket_counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add each bucket's offset: the number of rows in earlier buckets of its group."""
    w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return bucket_counts.withColumn(OFFSET, F.coalesce(F.sum(count_col).over(w), F.lit(0)).cast("long"))


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    order: Sequence[Column],
    pos_col: str = "pos",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``pos_col``, the 0-based position of each row in its group's order.

    ``keys`` must not be null.  Exact copies get successive positions.
    """
    local = with_local_positions(df, keys, ts_col, order, bucket_seconds)
    # Counted from the input, so this branch is a partial aggregate of the
    # scan rather than a second pass over the sorted window.
    counts = (
        df.withColumn(BUCKET, time_bucket(ts_col, bucket_seconds))
        .groupBy(*keys, BUCKET)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    offsets = bucket_offsets(counts, keys, "_n").select(*keys, BUCKET, OFFSET)
    return (
        local.join(offsets, [*keys, BUCKET])
        .withColumn(pos_col, (F.col(OFFSET) + F.col(LOCAL_POS)).cast("long"))
        .drop(BUCKET, LOCAL_POS, OFFSET)
    )
