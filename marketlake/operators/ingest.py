"""Turn landed provider payloads into asset changes and price points.

* ``snapshot_ingest`` — market snapshots (JSON arrays of coins) become asset
  upserts: one per asset and fetch time, upper-cased symbol, class ``crypto``,
  region ``Global`` and three market attributes.
* ``chart_ingest`` — price charts become one point per ``prices`` entry, with
  the volume paired by position.
* ``landed_payloads_quarantine`` and ``snapshot_entries_rejected`` — what
  cannot be loaded, and why, so it can be fetched again or repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import double_text
from marketlake.sources.payloads import (
    CHART,
    SNAPSHOT,
    body_problem,
    field,
    is_object,
    is_string,
    number,
    number_pairs,
    parsed,
    parsed_body,
    text,
)

# Defaults that the snapshot adapter writes into every asset change.
SNAPSHOT_INSTRUMENT_CLASS = "crypto"
SNAPSHOT_REGION = "Global"
# Attribute keys of a snapshot change, and the snapshot fields they come from.
SNAPSHOT_ATTRIBUTES = (
    ("marketCap", "market_cap"),
    ("circulatingSupply", "circulating_supply"),
    ("currentPrice", "current_price"),
)


def landed_payloads_quarantine(snapshots: DataFrame, charts: DataFrame) -> DataFrame:
    """Payload rows whose body cannot be loaded, with the reason.

    Columns: source_table, seq, data_source_id, fetched_at, reason
    (``null_body``, ``bad_json`` or ``wrong_shape``).
    """
    out = []
    for kind, df in ((SNAPSHOT, snapshots), (CHART, charts)):
        out.append(
            parsed(df)
            .withColumn("reason", body_problem(kind))
            .filter(F.col("reason").isNotNull())
            .select(
                F.lit(kind).alias("source_table"),
                "seq",
                "data_source_id",
                "fetched_at",
                "reason",
            )
        )
    return out[0].unionByName(out[1])


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Every element of every valid snapshot body, with its checks.

    Columns: seq, data_source_id, fetched_at, pos, asset_id (the id if it is
    text), symbol, name, the three market numbers, and ``reason`` (null for a
    valid entry, else the first failed check).
    """
    bodies = parsed(snapshots).filter(body_problem(SNAPSHOT).isNull())
    entries = bodies.select(
        "seq",
        "data_source_id",
        "fetched_at",
        F.posexplode(F.try_variant_get(F.col("_v"), "$", "array<variant>")).alias("pos", "_e"),
    )
    e = F.col("_e")
    reason = (
        F.when(~is_object(e), F.lit("not_object"))
        .when(~is_string(field(e, "id")), F.lit("no_id"))
        .when(~is_string(field(e, "symbol")), F.lit("no_symbol"))
        .when(~is_string(field(e, "name")), F.lit("no_name"))
    )
    cols = [
        F.col("seq"),
        F.col("data_source_id"),
        F.col("fetched_at"),
        F.col("pos").cast("int").alias("pos"),
        text(field(e, "id")).alias("asset_id"),
        text(field(e, "symbol")).alias("symbol"),
        text(field(e, "name")).alias("name"),
    ]
    cols += [number(field(e, src)).alias(src) for _, src in SNAPSHOT_ATTRIBUTES]
    cols.append(reason.alias("reason"))
    return entries.select(*cols)


def snapshot_entries_rejected(snapshots: DataFrame) -> DataFrame:
    """Snapshot entries that cannot become changes: seq, pos, asset_id, reason."""
    return (
        snapshot_entries(snapshots)
        .filter(F.col("reason").isNotNull())
        .select("seq", "pos", "asset_id", "reason")
    )


def snapshot_ingest(snapshots: DataFrame) -> DataFrame:
    """Asset upsert changes from landed snapshots, one per (asset, fetch time).

    The valid entry coming last, by payload seq then array position, wins.
    Attribute values are the stored text of the doubles (see
    :func:`marketlake.functions.text.double_text`); a missing, null or
    non-numeric value becomes a null map value.
    """
    return changes_from_entries(snapshot_entries(snapshots).filter(F.col("reason").isNull()))


def changes_from_entries(valid: DataFrame) -> DataFrame:
    """Asset upserts from valid snapshot entries; the last entry per (asset, time) wins."""
    attrs = F.create_map(
        *[x for key, src in SNAPSHOT_ATTRIBUTES for x in (F.lit(key), double_text(F.col(src)))]
    )
    rows = valid.select(
        F.col("asset_id"),
        F.col("fetched_at").alias("effective_at"),
        F.struct(
            F.col("seq"),
            F.lit("upsert").alias("op"),
            F.col("asset_id"),
            F.col("fetched_at").alias("effective_at"),
            F.upper(F.col("symbol")).alias("symbol"),
            F.lit(SNAPSHOT_INSTRUMENT_CLASS).alias("instrument_class"),
            F.col("name").alias("description"),
            F.lit(SNAPSHOT_REGION).alias("region_of_origin"),
            attrs.alias("attributes"),
            F.col("data_source_id").alias("source_id"),
        ).alias("_c"),
        F.struct("seq", "pos").alias("_order"),
    )
    # One hash aggregate per (asset, fetch time); no sort of a whole asset.
    return (
        rows.groupBy("asset_id", "effective_at")
        .agg(F.max_by("_c", "_order").alias("_c"))
        .select("_c.*")
    )


# Epoch milliseconds of the years 1 to 9999.
TIME_RANGE = (-62_135_596_800_000.0, 253_402_300_799_999.0)


def chart_ingest(charts: DataFrame) -> DataFrame:
    """One point per ``prices`` entry of every valid chart body.

    Columns: seq, pos, asset_id, data_source_id (both from the payload row),
    ts (epoch milliseconds as UTC time), close, volume (the ``total_volumes``
    value at the same position, null past its end), fetched_at.

    An odd entry costs only itself: a value that is no number is null, and an entry
    without a time, or with one outside the years 1 to 9999, is left out.  Redelivered
    payloads are counted once on the narrow exploded points, so bodies are never
    shuffled.
    """
    # A body that cannot be loaded has no prices; a filter on it would parse it once more.
    origin = ["seq", "asset_id", "data_source_id", "fetched_at"]
    # Both lists are taken from the body before one is exploded, so once per payload.
    lists = [number_pairs(F.col("_v"), name).alias(name) for name in ("prices", "total_volumes")]
    exploded = parsed_body(charts).select(*origin, *lists).select(*origin, "total_volumes", F.posexplode("prices").alias("pos", "_p"))
    millis = F.get("_p", F.lit(0))
    points = exploded.filter(millis.between(*TIME_RANGE)).select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "asset_id",
        "data_source_id",
        F.timestamp_millis(millis.cast("long")).alias("ts"),
        F.get("_p", F.lit(1)).alias("close"),
        F.get(F.get("total_volumes", F.col("pos")), F.lit(1)).alias("volume"),
        "fetched_at",
    )
    return points.dropDuplicates()
