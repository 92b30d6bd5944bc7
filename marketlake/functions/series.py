"""Price series: live points, the series order and the NaN rule.

A series is the live (not retracted) points of one (asset_id, data_source_id),
ordered by ``ts``, then ``ingested_at``, then ``close`` with nulls first.
Stored copies count.  A NaN close counts as a missing close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_close(col: str = "close") -> Column:
    """The close with NaN turned into null."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def live_points(points: DataFrame) -> DataFrame:
    """Points that are not retracted, with NaN closes as null."""
    return points.filter(~F.col("is_deleted")).withColumn("close", clean_close())


def within(col: str, lo=None, hi=None) -> Column:
    """Inclusive range predicate; a missing bound is unbounded."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return cond


def order_key() -> Column:
    """A struct that sorts rows in series order (close nulls first).

    Used as the ordering of ``min_by``/``max_by`` so the first and last rows of
    a series come out of a plain aggregate, with no sort.  The trailing volume
    only makes ties between otherwise equal rows deterministic.
    """
    return F.struct(
        F.col("ts"),
        F.col("ingested_at"),
        F.col("close").isNotNull(),
        F.coalesce(F.col("close"), F.lit(0.0)),
        F.col("volume").isNotNull(),
        F.coalesce(F.col("volume"), F.lit(0.0)),
    )


def order_columns() -> list[Column]:
    """Sort columns for the series order, for windows."""
    return [
        F.col("ts").asc(),
        F.col("ingested_at").asc(),
        F.col("close").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
    ]
