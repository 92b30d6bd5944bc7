"""Neighbours and running totals in an order, without a window over a whole group.

Rows are ordered within each group by ``order`` and split into buckets by a
``bucket`` column that never decreases along that order (for example the day
of the leading timestamp).  Windows run per (group, bucket).  What a row needs
from outside its bucket — the last row of the previous non-empty bucket, the
first row of the next one, or totals of all earlier buckets — comes from a
small table with one row per (group, bucket), whose own window has at most as
many rows per group as there are buckets.  So a group holding a large share of
all rows is spread over many tasks.

One call computes all it is asked for from a single sort of the rows: one
window pass per (group, bucket), one aggregate, one window over the bucket
table and one join back on (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sum_both(inside: Column, outside: Column) -> Column:
    """inside + outside, null only when both are (as a window sum over nulls is)."""
    return F.when(inside.isNull() & outside.isNull(), F.lit(None)).otherwise(
        F.coalesce(inside, F.lit(0)) + F.coalesce(outside, F.lit(0))
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    running_sums: Sequence[str] = (),
    running_max_before: Sequence[str] = (),
    running_min_before: Sequence[str] = (),
    prev_prefix: str = "_prev_",
    next_prefix: str = "_next_",
    sum_prefix: str = "_sum_",
    max_prefix: str = "_maxb_",
    min_prefix: str = "_minb_",
) -> DataFrame:
    """Add, in series order within each group of ``keys``:

    * ``prev_prefix + v`` — ``v`` on the previous row, for each v in ``previous``;
    * ``next_prefix + v`` — ``v`` on the next row, for each v in ``following``;
    * ``sum_prefix + v`` — the sum of ``v`` up to and including this row;
    * ``max_prefix + v`` — the maximum of ``v`` over the earlier rows;
    * ``min_prefix + v`` — the minimum of ``v`` over the earlier rows.
    """
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, 0)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(bucket)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    position = F.struct(*order)

    local_cols, agg_cols, across_cols, finish = [], [], [], []
    if previous:
        packed = F.struct(*previous)
        local_cols.append(F.lag(packed).over(local_w).alias("_p_in"))
        agg_cols.append(F.max_by(packed, position).alias("_p_last"))
        across_cols.append(F.lag("_p_last").over(across).alias("_p_out"))
        prev = F.when(F.col("_p_in").isNull(), F.col("_p_out")).otherwise(F.col("_p_in"))
        finish += [prev[v].alias(prev_prefix + v) for v in previous]
    if following:
        packed = F.struct(*following)
        local_cols.append(F.lead(packed).over(local_w).alias("_n_in"))
        agg_cols.append(F.min_by(packed, position).alias("_n_first"))
        across_cols.append(F.lead("_n_first").over(across).alias("_n_out"))
        nxt = F.when(F.col("_n_in").isNull(), F.col("_n_out")).otherwise(F.col("_n_in"))
        finish += [nxt[v].alias(next_prefix + v) for v in following]
    for i, v in enumerate(running_sums):
        local_cols.append(F.sum(v).over(upto).alias(f"_s{i}_in"))
        agg_cols.append(F.sum(v).alias(f"_s{i}_total"))
        across_cols.append(F.sum(f"_s{i}_total").over(earlier).alias(f"_s{i}_out"))
        finish.append(_sum_both(F.col(f"_s{i}_in"), F.col(f"_s{i}_out")).alias(sum_prefix + v))
    for i, v in enumerate(running_max_before):
        local_cols.append(F.max(v).over(before).alias(f"_m{i}_in"))
        agg_cols.append(F.max(v).alias(f"_m{i}_bucket"))
        across_cols.append(F.max(f"_m{i}_bucket").over(earlier).alias(f"_m{i}_out"))
        finish.append(F.greatest(F.col(f"_m{i}_in"), F.col(f"_m{i}_out")).alias(max_prefix + v))
    for i, v in enumerate(running_min_before):
        local_cols.append(F.min(v).over(before).alias(f"_l{i}_in"))
        agg_cols.append(F.min(v).alias(f"_l{i}_bucket"))
        across_cols.append(F.min(f"_l{i}_bucket").over(earlier).alias(f"_l{i}_out"))
        finish.append(F.least(F.col(f"_l{i}_in"), F.col(f"_l{i}_out")).alias(min_prefix + v))

    local = df.select("*", *local_cols)
    per_bucket = local.groupBy(*keys, bucket).agg(*agg_cols)
    outside = per_bucket.select(*keys, bucket, *across_cols)
    joined = local.join(outside, [*keys, bucket], "left")
    return joined.select(*[F.col(c) for c in df.columns], *finish)


def with_previous(df, keys, bucket, order, values, prefix):
    """Add ``prefix + v``: each value on the previous row in order (null for the first)."""
    return with_neighbours(df, keys, bucket, order, previous=values, prev_prefix=prefix)


def with_next(df, keys, bucket, order, values, prefix):
    """Add ``prefix + v``: each value on the next row in order (null for the last)."""
    return with_neighbours(df, keys, bucket, order, following=values, next_prefix=prefix)


def with_running_sum(df, keys, bucket, order, value, out):
    """Add ``out``: the sum of ``value`` over this row and every earlier row of its group."""
    return with_neighbours(df, keys, bucket, order, running_sums=[value]).withColumnRenamed(
        "_sum_" + value, out
    )


def with_running_max_before(df, keys, bucket, order, value, out):
    """Add ``out``: the maximum of ``value`` over the earlier rows of its group (null for the first)."""
    return with_neighbours(df, keys, bucket, order, running_max_before=[value]).withColumnRenamed(
        "_maxb_" + value, out
    )
