"""Maintain and validate the type-2 asset history.

``asset_changes_apply`` applies a batch of upserts and deletes in one job.
Whether a change takes effect depends only on the change before it, so no
loop is needed:

1. Count redelivered changes once; set aside unknown operations and changes
   dated before the asset's stored current version (``asset_changes_rejected``).
2. Put the stored current version first as a seed (a tombstone acts as a
   delete), then the changes in (effective_at, seq) order.
3. Keep the seed.  Keep an upsert if nothing precedes it, it follows a delete,
   or its fields differ from the previous change (the source is ignored).
   Keep a delete only if it follows an upsert.
4. After that filter, fill each new tombstone from the previous kept row, so
   it copies the fields and the source of the version it closes.
5. ``valid_to`` is the next kept row's ``valid_from``; new versions number on
   from the asset's highest stored version_no.
6. Union with the stored rows that were not replaced.

Per-asset facts (current version, highest version_no) are grouped aggregates.
Only the current versions of assets in the batch join the changes; closed
versions pass through without a shuffle.  Steps 3 to 5 use
:mod:`marketlake.functions.ordered`, which works per (asset, day) and carries
neighbours across days through a small per-day table, so an asset with a very
long batch is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ordered import (
    with_neighbours,
    with_previous,
    with_running_max_before,
    with_running_sum,
)
from marketlake.functions.temporal import VERSION_COLUMNS
from marketlake.plans.io import staged
from marketlake.schemas import ASSET_FIELDS, ASSET_VERSIONS

VALID_OPS = ("upsert", "delete")
UPSERT, DELETE = VALID_OPS

_CARRIED = [*ASSET_FIELDS, "source_id"]
_KEYS = ["asset_id"]
_ORDER = ["_at", "_kind", "seq"]

# Width of the time buckets that split one asset's history: one day.
HISTORY_BUCKET_SECONDS = 86_400
# Versions per bucket when versions are ordered by number.
VERSION_BUCKET_SIZE = 4096


def _time_bucket(col: str, seconds: int = HISTORY_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("long")


def _canonical_attributes(col: str = "attributes") -> Column:
    """A map as a sorted entry list, so maps compare as key-value sets."""
    return F.array_sort(F.map_entries(F.col(col)))


def _same_fields(prefix: str) -> Column:
    """Null-safe equality of the five business fields with the ``prefix`` columns."""
    cond = F.lit(True)
    for f in ASSET_FIELDS:
        if f == "attributes":
            cond = cond & F.col("_attrs_key").eqNullSafe(F.col(prefix + "_attrs_key"))
        else:
            cond = cond & F.col(f).eqNullSafe(F.col(prefix + f))
    return cond


def _asset_facts(versions: DataFrame) -> DataFrame:
    """Per asset: highest version_no, and number and start of the current version."""
    open_no = F.when(F.col("valid_to").isNull(), F.col("version_no"))
    return versions.groupBy("asset_id").agg(
        F.max("version_no").alias("_max_no"),
        F.max(open_no).alias("_current_no"),
        F.max_by("valid_from", open_no).alias("_current_from"),
    )


# Lanes of the combined table: stored rows kept as they are, the rows of the
# version chain being extended, and incoming rows that are not applied.
_PASS, _CHAIN, _OUT = 0, 1, 2


def _combined(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored open versions and incoming changes (counted once) in one table, with lanes."""
    stored = versions.filter(F.col("valid_to").isNull()).select(
        "asset_id",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("seq"),
        F.when(F.col("is_deleted"), F.lit(DELETE)).otherwise(F.lit(UPSERT)).alias("op"),
        F.col("valid_from").alias("_at"),
        *ASSET_FIELDS,
        "source_id",
        "version_no",
        "valid_to",
        "is_deleted",
    )
    incoming = changes.dropDuplicates(["asset_id", "seq"]).select(
        "asset_id",
        F.lit(1).alias("_kind"),
        "seq",
        "op",
        F.col("effective_at").alias("_at"),
        *ASSET_FIELDS,
        "source_id",
        F.lit(None).cast("int").alias("version_no"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(None).cast("boolean").alias("is_deleted"),
    )
    touched = changes.select("asset_id").distinct().withColumn("_touched", F.lit(True))
    facts = _asset_facts(versions).join(touched, "asset_id")
    rows = stored.unionByName(incoming).join(facts, "asset_id", "left")
    is_current = (F.col("_kind") == 0) & F.col("_touched") & (F.col("version_no") == F.col("_current_no"))
    reason = F.when(~F.col("op").isin(*VALID_OPS), F.lit("bad_op")).when(
        F.col("_current_from").isNotNull() & (F.col("_at") < F.col("_current_from")), F.lit("late")
    )
    rows = rows.withColumn("_reason", F.when(F.col("_kind") == 1, reason))
    lane = (
        F.when((F.col("_kind") == 0) & ~F.coalesce(is_current, F.lit(False)), F.lit(_PASS))
        .when(F.col("_reason").isNotNull(), F.lit(_OUT))
        .otherwise(F.lit(_CHAIN))
    )
    return rows.withColumn("_lane", lane)


def asset_changes_rejected(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that cannot be applied: seq, asset_id, effective_at, reason.

    ``bad_op`` for an operation other than exactly ``upsert`` or ``delete``;
    else ``late`` when dated strictly before the stored current version.
    Redelivered changes count once.
    """
    return (
        _combined(versions, changes)
        .filter(F.col("_lane") == _OUT)
        .select("seq", "asset_id", F.col("_at").alias("effective_at"), F.col("_reason").alias("reason"))
    )


def asset_changes_apply(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """The new asset_versions table after applying ``changes`` (see module doc)."""
    # Open versions and changes only; the steps below use them several times.
    rows = staged(_combined(versions, changes), "open-versions-and-changes")
    closed = versions.filter(F.col("valid_to").isNotNull())
    untouched = rows.filter(F.col("_lane") == _PASS).select(
        "asset_id", "version_no", *ASSET_FIELDS, "source_id", F.col("_at").alias("valid_from"),
        "valid_to", "is_deleted",
    )
    chain = rows.filter(F.col("_lane") == _CHAIN).withColumn("_attrs_key", _canonical_attributes())
    return (
        closed.select(*VERSION_COLUMNS)
        .unionByName(untouched.select(*VERSION_COLUMNS))
        .unionByName(_chained(chain).select(*VERSION_COLUMNS))
    )


def _keep() -> Column:
    prev_op = F.col("_p_op")
    return (
        F.when(F.col("_kind") == 0, F.lit(True))
        .when(F.col("op") == UPSERT, prev_op.isNull() | (prev_op == DELETE) | ~_same_fields("_p_"))
        .otherwise(prev_op.eqNullSafe(F.lit(UPSERT)))
    )


def _versions_from_kept() -> list[Column]:
    """Output columns from kept rows with _k_* (previous kept), _n__at and _new_count."""
    is_new = F.col("_kind") == 1
    is_new_tombstone = is_new & (F.col("op") == DELETE)
    filled = {f: F.when(is_new_tombstone, F.col("_k_" + f)).otherwise(F.col(f)) for f in _CARRIED}
    return [
        F.col("asset_id"),
        F.when(is_new, F.coalesce(F.col("_max_no"), F.lit(0)) + F.col("_new_count"))
        .otherwise(F.col("version_no"))
        .cast("int")
        .alias("version_no"),
        *[filled[f].alias(f) for f in ASSET_FIELDS],
        filled["source_id"].alias("source_id"),
        F.col("_at").alias("valid_from"),
        F.when(F.col("_n__at").isNotNull(), F.col("_n__at")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(is_new, F.col("op") == DELETE).otherwise(F.col("is_deleted")).alias("is_deleted"),
    ]


_COMPARED = ["op", *[f for f in ASSET_FIELDS if f != "attributes"], "_attrs_key"]
_KEPT_COLUMNS = ["asset_id", "_kind", "seq", "op", "_at", *_CARRIED, "version_no", "valid_to", "is_deleted", "_max_no"]


def _chained(chain: DataFrame) -> DataFrame:
    """Chain rows to versions per (asset, day), neighbours carried across days."""
    chain = chain.withColumn("_bucket", _time_bucket("_at"))
    chain = with_previous(chain, _KEYS, "_bucket", _ORDER, _COMPARED, "_p_")
    kept = staged(chain.filter(_keep()).select(*_KEPT_COLUMNS, "_bucket"), "kept-changes")
    kept = with_neighbours(
        kept, _KEYS, "_bucket", _ORDER,
        previous=_CARRIED, following=["_at"], running_sums=["_kind"],
        prev_prefix="_k_", next_prefix="_n_", sum_prefix="_new_count_",
    ).withColumnRenamed("_new_count__kind", "_new_count")
    return kept.select(*_versions_from_kept())


def _as_changes(rows: DataFrame, op: str, as_of) -> DataFrame:
    at = F.col("effective_at") if "effective_at" in rows.columns else F.lit(None).cast("timestamp")
    default = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    cols = [
        F.col("seq").cast("long").alias("seq"),
        F.lit(op).alias("op"),
        F.col("asset_id"),
        F.coalesce(at, default).alias("effective_at"),
    ]
    for f in [*ASSET_FIELDS, "source_id"]:
        if f in rows.columns:
            cols.append(F.col(f))
        else:
            cols.append(F.lit(None).cast(ASSET_VERSIONS[f].dataType).alias(f))
    return rows.select(*cols)


def asset_upsert(versions: DataFrame, upserts: DataFrame, as_of=None) -> DataFrame:
    """Upsert many assets at once; returns the new asset_versions table.

    ``upserts`` has seq (call order), asset_id, the five business fields and
    source_id, and optionally effective_at; rows without a time take ``as_of``
    (now when not given).  An unchanged live asset is left as it is; a changed
    or deleted one gets a new version.
    """
    return asset_changes_apply(versions, _as_changes(upserts, UPSERT, as_of))


def asset_delete(versions: DataFrame, deletes: DataFrame, as_of=None) -> DataFrame:
    """Delete many assets at once (seq, asset_id, optional effective_at); returns the new table.

    Each live asset gets a tombstone copying its current fields and source;
    unknown and already deleted assets are left as they are.
    """
    keep = ["seq", "asset_id"] + (["effective_at"] if "effective_at" in deletes.columns else [])
    return asset_changes_apply(versions, _as_changes(deletes.select(*keep), DELETE, as_of))


def asset_history_rebuild(changes: DataFrame, spark=None) -> DataFrame:
    """The whole history rebuilt from the change log alone, from an empty table."""
    session = spark or changes.sparkSession
    empty = session.createDataFrame([], ASSET_VERSIONS)
    return asset_changes_apply(empty, changes)


def late_changes_backfill(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """The new asset_versions table, with late changes in their place in time.

    Assets without a late change get what :func:`asset_changes_apply` gives.  The
    history of the others is built anew from their stored versions, taken as changes
    at ``valid_from``, and all their incoming changes; at one instant stored versions
    come first.  Their versions are numbered from 1 again.
    """
    rejected = asset_changes_rejected(versions, changes).filter(F.col("reason") == "late")
    late = staged(rejected.select("asset_id").distinct(), "assets-with-late-changes")
    as_changes = versions.join(late, "asset_id", "left_semi").select(
        # Numbers before those of all incoming changes.
        (F.col("version_no") + F.lit(-(1 << 62))).alias("seq"),
        F.when(F.col("is_deleted"), DELETE).otherwise(UPSERT).alias("op"),
        "asset_id",
        F.col("valid_from").alias("effective_at"),
        *_CARRIED,
    )
    others = versions.join(late, "asset_id", "left_anti")
    return asset_changes_apply(others, changes.select(*as_changes.columns).unionByName(as_changes))


def asset_history_stats(versions: DataFrame) -> DataFrame:
    """Per asset: versions, tombstones, first valid_from, current version and state, sources."""
    open_no = F.when(F.col("valid_to").isNull(), F.col("version_no"))
    return versions.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_deleted"), F.lit(1))).alias("tombstones"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(open_no).alias("current_version_no"),
        F.max_by("is_deleted", open_no).alias("currently_deleted"),
        F.countDistinct("source_id").alias("sources"),
    )


def asset_live_intervals(versions: DataFrame) -> DataFrame:
    """Maximal intervals during which each asset existed (live versions merged).

    Overlapping or touching live intervals merge; live_to is null if unbounded.
    Intervals are sorted by start; one starts a new island when it begins after
    every earlier interval has ended.
    """
    far = F.lit(9_223_372_036_854_775_807)
    live = versions.filter(
        ~F.col("is_deleted") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    ).select(
        "asset_id",
        F.unix_micros("valid_from").alias("_from"),
        F.coalesce(F.unix_micros("valid_to"), far).alias("_to"),
        _time_bucket("valid_from").alias("_bucket"),
    )
    order = ["_from", "_to"]
    reach = with_running_max_before(live, _KEYS, "_bucket", order, "_to", "_reach")
    starts = reach.withColumn(
        "_start",
        F.when(F.col("_reach").isNull() | (F.col("_from") > F.col("_reach")), F.lit(1)).otherwise(F.lit(0)),
    )
    islands = with_running_sum(starts, _KEYS, "_bucket", order, "_start", "_island")
    merged = islands.groupBy("asset_id", "_island").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    return merged.select(
        "asset_id",
        F.timestamp_micros("_from").alias("live_from"),
        F.when(F.col("_to") == far, F.lit(None).cast("timestamp"))
        .otherwise(F.timestamp_micros("_to"))
        .alias("live_to"),
    )


# The invariants of a sound history, as the names a failed check reports.
HISTORY_CHECKS = ("inverted", "several_open", "not_contiguous", "double_tombstone", "numbering")



def asset_history_check(versions: DataFrame) -> DataFrame:
    """Every (asset_id, version_no, failed_check) that breaks a history invariant.

    inverted: valid_to before valid_from.  several_open: one of several open
    versions of an asset.  not_contiguous: a following version exists and this
    one's valid_to is null or differs from its valid_from.  double_tombstone: a
    tombstone right after a tombstone.  numbering: the first version_no is not
    1, or one is not the previous plus one.  Versions are ordered by version_no.
    """
    is_open = F.col("valid_to").isNull()
    open_counts = versions.groupBy("asset_id").agg(F.count(F.when(is_open, F.lit(1))).alias("_open"))
    rows = versions.select(
        "asset_id", "version_no", "valid_from", "valid_to", "is_deleted",
        F.floor(F.col("version_no") / VERSION_BUCKET_SIZE).cast("long").alias("_bucket"),
    ).join(open_counts, "asset_id")
    order = ["version_no", "valid_from"]
    rows = with_neighbours(
        rows, _KEYS, "_bucket", order,
        previous=["version_no", "is_deleted"], following=["version_no", "valid_from"],
        prev_prefix="_p_", next_prefix="_n_",
    )
    prev_no = F.col("_p_version_no")
    checks = {
        "inverted": ~is_open & (F.col("valid_to") < F.col("valid_from")),
        "several_open": is_open & (F.col("_open") > 1),
        "not_contiguous": F.col("_n_version_no").isNotNull()
        & (is_open | ~F.col("valid_to").eqNullSafe(F.col("_n_valid_from"))),
        "double_tombstone": F.col("is_deleted") & F.coalesce(F.col("_p_is_deleted"), F.lit(False)),
        "numbering": F.when(prev_no.isNull(), F.col("version_no") != 1).otherwise(
            F.col("version_no") != prev_no + 1
        ),
    }
    flagged = rows.select(
        "asset_id",
        "version_no",
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]).alias("_checks"),
    )
    return flagged.select(
        "asset_id", "version_no", F.explode(F.filter("_checks", lambda x: x.isNotNull())).alias("failed_check")
    )


EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(versions: DataFrame) -> DataFrame:
    """Each version as one JSON object with all eleven fields, nulls kept.

    Times are ISO-8601 UTC with six fractional digits.  Columns: asset_id,
    version_no, json_text.  Write with :func:`marketlake.plans.jobs.write_json_lines`.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": EXPORT_TIME_FORMAT}
    return versions.select(
        "asset_id",
        "version_no",
        F.to_json(F.struct(*VERSION_COLUMNS), options).alias("json_text"),
    )


def attribute_changes(versions: DataFrame) -> DataFrame:
    """Per asset and attribute key, each change between consecutive live versions.

    Live versions of an asset are taken in version_no order; each one after
    the first is compared with the live version before it.  One row per key
    whose value differs (a key present on one side only counts, and null
    equals null): asset_id, attr_key, version_no and changed_at (the newer
    version's number and valid_from), old_value and new_value (null when the
    key is absent on that side).  Tombstones are skipped, so a revival is
    compared with the version before the deletion.
    """
    live = versions.filter(~F.col("is_deleted")).select(
        "asset_id",
        "version_no",
        "valid_from",
        F.coalesce(F.col("attributes"), F.create_map().cast(ASSET_VERSIONS["attributes"].dataType)).alias("_attrs"),
        F.floor(F.col("version_no") / VERSION_BUCKET_SIZE).cast("long").alias("_bucket"),
    )
    paired = with_previous(live, _KEYS, "_bucket", ["version_no"], ["version_no", "_attrs"], "_p_")
    paired = paired.filter(F.col("_p_version_no").isNotNull())
    old, new = F.col("_p__attrs"), F.col("_attrs")
    keys = F.array_distinct(F.concat(F.map_keys(old), F.map_keys(new)))
    rows = paired.select("asset_id", "version_no", "valid_from", old.alias("_old"), new.alias("_new"), F.explode(keys).alias("attr_key"))
    k = F.col("attr_key")
    in_old = F.array_contains(F.map_keys(F.col("_old")), k)
    in_new = F.array_contains(F.map_keys(F.col("_new")), k)
    old_value = F.when(in_old, F.element_at(F.col("_old"), k))
    new_value = F.when(in_new, F.element_at(F.col("_new"), k))
    changed = (in_old != in_new) | ~old_value.eqNullSafe(new_value)
    return rows.filter(changed).select(
        "asset_id",
        "attr_key",
        "version_no",
        F.col("valid_from").alias("changed_at"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )


def asset_history_repair(versions: DataFrame) -> DataFrame:
    """The history as one gapless sequence of versions per asset.

    Versions are taken in order of ``valid_from``, then ``version_no``.  A
    tombstone right after a tombstone goes; the others are numbered from 1, and
    each ends where the next begins.  A sound history comes back unchanged.
    """
    order = ["valid_from", "version_no"]
    dated = versions.select(*VERSION_COLUMNS).withColumn("_day", _time_bucket("valid_from"))
    marked = with_previous(dated, _KEYS, "_day", order, ["is_deleted"], "_prev_")
    again = F.col("is_deleted") & F.coalesce("_prev_is_deleted", F.lit(False))
    kept = marked.filter(~again).withColumn("_one", F.lit(1))
    chained = with_neighbours(kept, _KEYS, "_day", order, following=["valid_from"], running_sums=["_one"])
    return chained.withColumns(
        {"version_no": F.col("_sum__one").cast("int"), "valid_to": F.col("_next_valid_from")}
    ).select(*VERSION_COLUMNS)
