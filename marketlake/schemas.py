"""Declared schemas of the stored tables and of the operator inputs.

Columns are snake_case.  Times are UTC instants (``TimestampType``); the
session time zone is pinned to UTC by :func:`marketlake.session.use_utc`.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ATTRIBUTES = MapType(StringType(), StringType(), valueContainsNull=True)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROVIDERS = _struct(
    ("data_source_id", StringType()),
    ("name", StringType()),
    ("source_type", StringType()),
    ("base_url", StringType()),
    ("registered_at", TimestampType()),
)

PROVIDER_REQUESTS = _struct(
    ("seq", LongType()),
    ("data_source_id", StringType()),
    ("name", StringType()),
    ("source_type", StringType()),
    ("base_url", StringType()),
)

ASSET_FIELDS = ("symbol", "instrument_class", "description", "region_of_origin", "attributes")

ASSET_VERSIONS = _struct(
    ("asset_id", StringType()),
    ("version_no", IntegerType()),
    ("symbol", StringType()),
    ("instrument_class", StringType()),
    ("description", StringType()),
    ("region_of_origin", StringType()),
    ("attributes", ATTRIBUTES),
    ("source_id", StringType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
    ("is_deleted", BooleanType()),
)

PRICE_POINTS = _struct(
    ("asset_id", StringType()),
    ("data_source_id", StringType()),
    ("ts", TimestampType()),
    ("ingested_at", TimestampType()),
    ("is_deleted", BooleanType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
)

ASSET_CHANGES = _struct(
    ("seq", LongType()),
    ("op", StringType()),
    ("asset_id", StringType()),
    ("effective_at", TimestampType()),
    ("symbol", StringType()),
    ("instrument_class", StringType()),
    ("description", StringType()),
    ("region_of_origin", StringType()),
    ("attributes", ATTRIBUTES),
    ("source_id", StringType()),
)

POINT_BATCHES = _struct(
    ("seq", LongType()),
    ("asset_id", StringType()),
    ("data_source_id", StringType()),
    ("ts", TimestampType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("market_cap", DoubleType()),
)

RETRACTIONS = _struct(
    ("retraction_id", LongType()),
    ("asset_id", StringType()),
    ("data_source_id", StringType()),
    ("ts", TimestampType()),
    ("requested_at", TimestampType()),
    ("reason", StringType()),
)

SNAPSHOT_PAYLOADS = _struct(
    ("seq", LongType()),
    ("data_source_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

CHART_PAYLOADS = _struct(
    ("seq", LongType()),
    ("data_source_id", StringType()),
    ("asset_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

ASOF_PROBES = _struct(
    ("probe_id", LongType()),
    ("asset_id", StringType()),
    ("as_of", TimestampType()),
)

ASSET_PAIRS = _struct(
    ("pair_id", LongType()),
    ("asset_id_a", StringType()),
    ("asset_id_b", StringType()),
    ("data_source_id", StringType()),
)

TABLES = {
    "providers": PROVIDERS,
    "provider_requests": PROVIDER_REQUESTS,
    "asset_versions": ASSET_VERSIONS,
    "price_points": PRICE_POINTS,
    "asset_changes": ASSET_CHANGES,
    "point_batches": POINT_BATCHES,
    "retractions": RETRACTIONS,
    "snapshot_payloads": SNAPSHOT_PAYLOADS,
    "chart_payloads": CHART_PAYLOADS,
    "asof_probes": ASOF_PROBES,
    "asset_pairs": ASSET_PAIRS,
}

SERIES_KEY = ("asset_id", "data_source_id")
POINT_KEY = ("asset_id", "data_source_id", "ts")
