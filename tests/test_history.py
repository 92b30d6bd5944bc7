"""The batch type-2 apply against a one-change-at-a-time model."""

import pytest
from pyspark.sql import functions as F

from marketlake.functions.temporal import VERSION_COLUMNS
from marketlake.operators import assets, history
from marketlake.schemas import ASSET_CHANGES, ASSET_VERSIONS
from marketlake.sources.tables import read_table

from .conftest import normalize_rows, scale_dir, utc
from .history_model import apply_model


def _dicts(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        if d.get("attributes") is not None:
            d["attributes"] = dict(d["attributes"])
        out.append(d)
    return out


def _version_rows(dicts):
    return normalize_rows([tuple(d[c] for c in VERSION_COLUMNS) for d in dicts])


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_apply_matches_model(spark, scale):
    d = scale_dir(scale)
    versions = read_table(spark, d, "asset_versions")
    changes = read_table(spark, d, "asset_changes")
    want, want_rejected = apply_model(_dicts(versions), _dicts(changes))
    got = history.asset_changes_apply(versions, changes)
    assert normalize_rows(got.collect()) == _version_rows(want)
    rejected = history.asset_changes_rejected(versions, changes).select("seq", "reason")
    assert sorted(map(tuple, rejected.collect())) == sorted(want_rejected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rebuild_matches_model(spark, scale):
    changes = read_table(spark, scale_dir(scale), "asset_changes")
    want, _ = apply_model([], _dicts(changes))
    got = history.asset_history_rebuild(changes)
    assert normalize_rows(got.collect()) == _version_rows(want)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_changes_take_their_place_in_time(spark, scale):
    versions = read_table(spark, scale_dir(scale), "asset_versions")
    changes = read_table(spark, scale_dir(scale), "asset_changes")
    stored, incoming = _dicts(versions), _dicts(changes)
    late_seqs = {seq for seq, reason in apply_model(stored, incoming)[1] if reason == "late"}
    late = {c["asset_id"] for c in incoming if c["seq"] in late_seqs}
    assert late
    # Stored versions as changes whose numbers come before all others.
    earlier = sorted((v for v in stored if v["asset_id"] in late), key=lambda v: v["version_no"])
    as_changes = [
        {**v, "seq": i - len(earlier) - 10**9, "op": "delete" if v["is_deleted"] else "upsert", "effective_at": v["valid_from"]}
        for i, v in enumerate(earlier)
    ]
    others, _ = apply_model([v for v in stored if v["asset_id"] not in late], [c for c in incoming if c["asset_id"] not in late])
    rebuilt, _ = apply_model([], as_changes + [c for c in incoming if c["asset_id"] in late])
    got = history.late_changes_backfill(versions, changes)
    assert normalize_rows(got.collect()) == _version_rows(others + rebuilt)


def test_a_late_change_splits_the_version_of_its_time(spark):
    log = [_change(1, "upsert", "a", 1, 1), _change(2, "upsert", "a", 10, 2)]
    stored = history.asset_history_rebuild(spark.createDataFrame(log, ASSET_CHANGES))
    late = spark.createDataFrame([_change(1, "upsert", "a", 5, 3), _change(2, "upsert", "a", 6, 3)], ASSET_CHANGES)
    found = history.late_changes_backfill(stored, late).orderBy("version_no").collect()
    days = [(r.version_no, r.attributes["price"], r.valid_from.day, r.valid_to and r.valid_to.day) for r in found]
    assert days == [(1, "1", 1, 5), (2, "3", 5, 10), (3, "2", 10, None)]


def _change(seq, op, asset, day, price=None, source=None):
    attrs = None if price is None else {"price": str(price)}
    fields = ("S", "crypto", "d", "Global") if op == "upsert" else (None, None, None, None)
    return (seq, op, asset, utc(2026, 1, day), *fields, attrs, source)


# Invented change log: only the price attribute and the source vary.
GOLDEN_LOG = [
    _change(1, "upsert", "a", 1, 1, "p1"),
    _change(2, "upsert", "a", 2, 1, "p2"),
    _change(3, "delete", "a", 3),
    _change(4, "delete", "a", 4),
    _change(5, "upsert", "a", 5, 1, "p2"),
    _change(6, "upsert", "a", 6, 2, "p1"),
    _change(7, "upsert", "a", 6, 3, "p1"),
    _change(8, "delete", "b", 1),
    _change(9, "upsert", "c", 1, 9, "p1"),
    _change(10, "delete", "c", 2),
]

# (asset, version, from day, to day, deleted, price, source)
GOLDEN_HISTORY = [
    ("a", 1, 1, 3, False, "1", "p1"),
    ("a", 2, 3, 5, True, "1", "p1"),
    ("a", 3, 5, 6, False, "1", "p2"),
    ("a", 4, 6, 6, False, "2", "p1"),
    ("a", 5, 6, None, False, "3", "p1"),
    ("c", 1, 1, 2, False, "9", "p1"),
    ("c", 2, 2, None, True, "9", "p1"),
]


def _history(df):
    rows = df.select(
        "asset_id",
        "version_no",
        F.dayofmonth("valid_from"),
        F.dayofmonth("valid_to"),
        "is_deleted",
        F.col("attributes")["price"],
        "source_id",
    ).collect()
    return sorted(tuple(r) for r in rows)


def test_golden_history(spark):
    changes = spark.createDataFrame(GOLDEN_LOG, ASSET_CHANGES)
    table = history.asset_history_rebuild(changes)
    assert _history(table) == GOLDEN_HISTORY
    # Reads on the same history.
    a = table.filter(F.col("asset_id") == "a")
    assert assets.asset_version_as_of(a, utc(2025, 12, 31)).count() == 0
    assert [r.version_no for r in assets.asset_version_as_of(a, utc(2026, 1, 1)).collect()] == [1]
    assert [r.version_no for r in assets.asset_version_as_of(a, utc(2026, 1, 3)).collect()] == [2]
    assert assets.asset_get(a, utc(2026, 1, 3)).count() == 0
    assert [r.version_no for r in assets.asset_get(a, utc(2026, 1, 6)).collect()] == [5]
    c = table.filter(F.col("asset_id") == "c")
    assert [r.version_no for r in assets.asset_current_version(c).collect()] == [2]
    assert assets.asset_get(c).count() == 0
    assert [r.asset_id for r in assets.assets_list(table).collect()] == ["a"]
    # A later change dated before the current version is rejected as late.
    late = spark.createDataFrame([_change(11, "upsert", "a", 4, 7, "p1")], ASSET_CHANGES)
    assert [r.reason for r in history.asset_changes_rejected(table, late).collect()] == ["late"]
    assert _history(history.asset_changes_apply(table, late)) == GOLDEN_HISTORY


@pytest.mark.parametrize("cut", [1, 3, 5, 6, 8])
def test_history_in_two_batches(spark, cut):
    first = spark.createDataFrame(GOLDEN_LOG[:cut], ASSET_CHANGES)
    second = spark.createDataFrame(GOLDEN_LOG[cut:], ASSET_CHANGES)
    table = history.asset_history_rebuild(first)
    table = spark.createDataFrame(table.collect(), ASSET_VERSIONS)
    assert _history(history.asset_changes_apply(table, second)) == GOLDEN_HISTORY


def test_replay_is_a_no_op(spark):
    changes = spark.createDataFrame(GOLDEN_LOG[:6], ASSET_CHANGES)
    table = history.asset_history_rebuild(changes)
    table = spark.createDataFrame(table.collect(), ASSET_VERSIONS)
    again = history.asset_changes_apply(table, changes)
    assert _history(again) == _history(table)


def test_history_invariants_hold_after_apply(spark):
    d = scale_dir("sf0.01")
    rebuilt = history.asset_history_rebuild(read_table(spark, d, "asset_changes"))
    assert history.asset_history_check(rebuilt).count() == 0
    open_per_asset = rebuilt.filter(F.col("valid_to").isNull()).groupBy("asset_id").count()
    assert open_per_asset.filter(F.col("count") != 1).count() == 0


def test_upsert_and_delete_calls(spark):
    from pyspark.sql.types import StructType

    empty = spark.createDataFrame([], ASSET_VERSIONS)
    fields = ["seq", "asset_id", "symbol", "instrument_class", "description", "region_of_origin", "attributes", "source_id"]
    schema = StructType([ASSET_CHANGES[f] for f in fields])
    first = spark.createDataFrame([(1, "a", "S", "crypto", "d", "Global", {"price": "1"}, "p1")], schema)
    table = history.asset_upsert(empty, first, as_of=utc(2026, 1, 1))
    same = spark.createDataFrame([(2, "a", "S", "crypto", "d", "Global", {"price": "1"}, "p2")], schema)
    table = spark.createDataFrame(history.asset_upsert(table, same, as_of=utc(2026, 1, 2)).collect(), ASSET_VERSIONS)
    assert table.count() == 1
    gone = spark.createDataFrame([(3, "a"), (4, "zz")], "seq long, asset_id string")
    table = history.asset_delete(table, gone, as_of=utc(2026, 1, 3))
    rows = sorted(table.collect(), key=lambda r: r.version_no)
    assert [(r.version_no, r.is_deleted, r.source_id, r.attributes["price"]) for r in rows] == [
        (1, False, "p1", "1"), (2, True, "p1", "1")]


def test_attribute_changes_golden(spark):
    def v(no, attrs, deleted=False):
        return ("a", no, "S", "crypto", "d", "Global", attrs, "p1", utc(2026, 1, no), None, deleted)

    rows = [v(1, {"x": "1", "y": "2"}), v(2, {"x": "1", "y": None}), v(3, {"x": "1", "y": None}, True),
            v(4, {"x": "5", "z": "9"}), v(5, None)]
    table = spark.createDataFrame(rows, ASSET_VERSIONS)
    got = sorted((r.version_no, r.attr_key, r.old_value, r.new_value) for r in history.attribute_changes(table).collect())
    assert got == [
        (2, "y", "2", None),
        (4, "x", "1", "5"),
        (4, "y", None, None),
        (4, "z", None, "9"),
        (5, "x", "5", None),
        (5, "z", "9", None),
    ]
