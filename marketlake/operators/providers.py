"""The provider registry and a provenance overview per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import PROVIDERS

PROVIDER_COLUMNS = [f.name for f in PROVIDERS.fields]


def source_register(providers: DataFrame, requests: DataFrame, batch_time) -> DataFrame:
    """The new providers table: stored rows unchanged, each new id added once.

    A new id takes the request with the smallest seq for it, its fields as
    given, and ``registered_at = batch_time``.  Ids compare exactly.
    """
    firsts = requests.groupBy("data_source_id").agg(
        F.min_by(F.struct("name", "source_type", "base_url"), "seq").alias("_r")
    )
    new = firsts.join(providers.select("data_source_id"), "data_source_id", "left_anti").select(
        "data_source_id",
        "_r.name",
        "_r.source_type",
        "_r.base_url",
        F.lit(batch_time).cast("timestamp").alias("registered_at"),
    )
    return providers.select(*PROVIDER_COLUMNS).unionByName(new)


def sources_list(providers: DataFrame) -> DataFrame:
    """Every registered provider, all fields."""
    return providers.select(*PROVIDER_COLUMNS)


def source_get(providers: DataFrame, data_source_id: str | None) -> DataFrame:
    """One provider's record; none for an unknown or empty id."""
    if not data_source_id:
        return providers.select(*PROVIDER_COLUMNS).limit(0)
    return providers.filter(F.col("data_source_id") == F.lit(data_source_id)).select(*PROVIDER_COLUMNS)


def source_activity(providers: DataFrame, points: DataFrame, versions: DataFrame) -> DataFrame:
    """Per provider id seen anywhere: registration, series, points, span, versions.

    Each side is aggregated to one row per provider before the joins, so the
    joins are between small tables.
    """
    live = ~F.col("is_deleted")
    per_series = points.groupBy("data_source_id", "asset_id").agg(
        F.count(F.when(live, F.lit(1))).alias("_live"),
        F.count(F.when(~live, F.lit(1))).alias("_retracted"),
        F.min(F.when(live, F.col("ts"))).alias("_first"),
        F.max(F.when(live, F.col("ts"))).alias("_last"),
        F.max("ingested_at").alias("_ingested"),
    )
    point_side = per_series.groupBy("data_source_id").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("_live").alias("live_points"),
        F.sum("_retracted").alias("retracted_points"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.max("_ingested").alias("last_ingested_at"),
    )
    version_side = (
        versions.filter(F.col("source_id").isNotNull())
        .groupBy(F.col("source_id").alias("data_source_id"))
        .agg(F.count(F.lit(1)).alias("asset_versions"))
    )
    registered = providers.select("data_source_id").distinct().withColumn("registered", F.lit(True))
    ids = (
        registered.select("data_source_id")
        .unionByName(point_side.select("data_source_id"))
        .unionByName(version_side.select("data_source_id"))
        .distinct()
    )
    out = ids.join(registered, "data_source_id", "left").join(point_side, "data_source_id", "left")
    out = out.join(version_side, "data_source_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "data_source_id",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("series"), zero).alias("series"),
        F.coalesce(F.col("live_points"), zero).alias("live_points"),
        F.coalesce(F.col("retracted_points"), zero).alias("retracted_points"),
        "first_ts",
        "last_ts",
        "last_ingested_at",
        F.coalesce(F.col("asset_versions"), zero).alias("asset_versions"),
    )
