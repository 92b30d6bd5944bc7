"""Reads over the type-2 asset history.

Current, point-in-time and visible reads, lists of live and deleted assets,
a change feed, the difference between two instants, and attribute timelines.
See :mod:`marketlake.functions.temporal` for the version rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.temporal import (
    VERSION_COLUMNS,
    current_versions,
    versions_as_of,
    visible,
    with_visible_version,
)


def asset_current_version(versions: DataFrame) -> DataFrame:
    """Each asset's open version with the highest version_no, even a tombstone."""
    return current_versions(versions).select(*VERSION_COLUMNS)


def asset_version_as_of(versions: DataFrame, at) -> DataFrame:
    """Whole-table snapshot at ``at``: each asset's valid version, even a tombstone."""
    return versions_as_of(versions, at).select(*VERSION_COLUMNS)


def asset_get(versions: DataFrame, at=None) -> DataFrame:
    """The visible asset: the version at ``at`` (or the current one), tombstones hidden."""
    picked = current_versions(versions) if at is None else versions_as_of(versions, at)
    return visible(picked).select(*VERSION_COLUMNS)


def assets_list(versions: DataFrame, instrument_class: str | None = None) -> DataFrame:
    """Instruments that exist now: asset_id, version_no, symbol, instrument_class.

    An empty or missing class means all classes; a class is compared exactly.
    """
    listed = visible(current_versions(versions))
    if instrument_class:
        listed = listed.filter(F.col("instrument_class") == F.lit(instrument_class))
    return listed.select("asset_id", "version_no", "symbol", "instrument_class")


def assets_deleted(versions: DataFrame) -> DataFrame:
    """Instruments whose current version is a tombstone, with when they were deleted."""
    return (
        current_versions(versions)
        .filter(F.col("is_deleted"))
        .select(
            "asset_id",
            "version_no",
            F.col("valid_from").alias("deleted_at"),
            "symbol",
            "instrument_class",
            "source_id",
        )
    )


def asset_versions_since(versions: DataFrame, since) -> DataFrame:
    """Change feed: versions that started, or ended, at or after ``since``."""
    s = F.lit(since)
    return versions.filter(
        (F.col("valid_from") >= s) | (F.col("valid_to").isNotNull() & (F.col("valid_to") >= s))
    ).select(*VERSION_COLUMNS)


def asset_changes_between(versions: DataFrame, t1, t2) -> DataFrame:
    """Assets whose visible version differs between ``t1`` and ``t2``.

    change is ``added`` (none at t1), ``removed`` (none at t2) or ``changed``.
    """
    v1 = asset_get(versions, t1).select("asset_id", F.col("version_no").alias("version_at_t1"))
    v2 = asset_get(versions, t2).select("asset_id", F.col("version_no").alias("version_at_t2"))
    both = v1.join(v2, "asset_id", "full_outer")
    return both.filter(~F.col("version_at_t1").eqNullSafe(F.col("version_at_t2"))).select(
        "asset_id",
        "version_at_t1",
        "version_at_t2",
        F.when(F.col("version_at_t1").isNull(), F.lit("added"))
        .when(F.col("version_at_t2").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("change"),
    )


# A whole decimal or scientific number, such as 41740.86, -3, 1.0E12 or 2.5e-05.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def attribute_timeline(versions: DataFrame) -> DataFrame:
    """One row per attribute of every live version, with its validity interval.

    attr_number is attr_value read as a double when the whole text is a number.
    """
    live = versions.filter(~F.col("is_deleted") & F.col("attributes").isNotNull())
    rows = live.select(
        "asset_id",
        "version_no",
        "valid_from",
        "valid_to",
        F.explode("attributes").alias("attr_key", "attr_value"),
    )
    return rows.withColumn(
        "attr_number",
        F.when(F.col("attr_value").rlike(NUMBER_PATTERN), F.col("attr_value").try_cast("double")),
    )


def assets_as_of_join(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the visible version at each probe's ``as_of`` (now when null).

    Every probe is kept; version columns are null where none is visible.
    """
    columns = ["version_no", "symbol", "instrument_class", "description", "region_of_origin", "source_id"]
    return with_visible_version(probes.select("probe_id", "asset_id", "as_of"), versions, "as_of", columns)


def points_with_asset_version(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Each live price point with the asset version visible at its ``ts``; copies are kept."""
    live = points.filter(~F.col("is_deleted")).select("asset_id", "data_source_id", "ts", "close")
    return with_visible_version(live, versions, "ts", ["version_no", "symbol", "instrument_class", "region_of_origin"])


def class_snapshot_counts(versions: DataFrame, at) -> DataFrame:
    """Per instrument class at ``at``: how many assets are live and how many deleted.

    Each asset counts under the class of its version valid at ``at`` (a
    tombstone keeps the class of the version it closed).  Assets not yet
    created by then are not counted.
    """
    snapshot = versions_as_of(versions, at)
    return snapshot.groupBy("instrument_class").agg(
        F.count(F.when(~F.col("is_deleted"), F.lit(1))).alias("live_assets"),
        F.count(F.when(F.col("is_deleted"), F.lit(1))).alias("deleted_assets"),
    )
