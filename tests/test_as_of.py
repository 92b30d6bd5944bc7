"""Version reads at an instant on a small history whose answers are written out by hand."""

import pytest

from marketlake.functions.temporal import with_visible_version
from marketlake.operators import assets
from marketlake.schemas import ASSET_VERSIONS
from tests.conftest import utc

DAY = [utc(2024, 1, 1 + i) for i in range(30)] + [utc(2024, 12, 1)]


def version(asset, number, start, end, deleted=False):
    return (asset, number, f"{asset}{number}", "fx", None, None, None, "s", DAY[start], None if end is None else DAY[end], deleted)


HISTORY = [
    # Created on day 2, changed on day 5, deleted on day 8, back on day 9.
    version("a", 1, 2, 5),
    version("a", 2, 5, 8),
    version("a", 3, 8, 9, deleted=True),
    version("a", 4, 9, None),
    # Version 2 overlaps version 1, version 3 is inverted, version 4 is empty.
    version("b", 1, 1, 20),
    version("b", 2, 4, 6),
    version("b", 3, 7, 3),
    version("b", 4, 10, 10),
    # Two open versions, the later of which begins first; then nothing.
    version("c", 1, 6, None),
    version("c", 2, 3, 12),
    version("c", 3, 15, None),
    # Deleted for good.
    version("d", 1, 1, 2),
    version("d", 2, 2, None, deleted=True),
]

# What is seen of each asset at each day; None in front is now.
SEEN = {
    "a": {None: 4, 1: None, 2: 1, 4: 1, 5: 2, 7: 2, 8: None, 9: 4, 30: 4},
    "b": {None: None, 0: None, 1: 1, 3: 1, 4: 2, 5: 2, 6: 1, 7: 1, 10: 1, 19: 1, 20: None, 30: None},
    "c": {None: 3, 2: None, 3: 2, 6: 2, 11: 2, 12: 1, 14: 1, 15: 3, 30: 3},
    "d": {None: None, 1: 1, 2: None, 30: None},
    "unknown": {None: None, 5: None},
}


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(HISTORY, ASSET_VERSIONS)


@pytest.mark.parametrize("bucket_days", [1, 7, 30, 4000])
def test_as_of_join_finds_the_visible_version(spark, history, bucket_days):
    rows = [(f"{asset}{day}{copy}", asset, None if day is None else DAY[day]) for asset, days in SEEN.items() for day in days for copy in "xy"]
    probes = spark.createDataFrame(rows, "probe string, asset_id string, as_of timestamp")
    found = with_visible_version(probes, history, "as_of", ["version_no", "symbol"], bucket_days).collect()
    expected = {f"{asset}{day}{copy}": number for asset, days in SEEN.items() for day, number in days.items() for copy in "xy"}
    assert {r["probe"]: r["version_no"] for r in found} == expected and len(found) == len(rows)
    assert all(r["symbol"] == (r["version_no"] and f"{r['asset_id']}{r['version_no']}") for r in found)


def test_reads_at_one_time_agree_with_it(history):
    for day in (1, 5, 8, 12, 30):
        seen = {r["asset_id"]: r["version_no"] for r in assets.asset_get(history, DAY[day]).collect()}
        for asset, days in SEEN.items():
            if day in days:
                assert seen.get(asset) == days[day]
    now = {a: days[None] for a, days in SEEN.items() if days[None]}
    assert {r["asset_id"]: r["version_no"] for r in assets.asset_get(history).collect()} == now
    assert {r["asset_id"] for r in assets.assets_list(history).collect()} == set(now)
    current = {r["asset_id"]: r["version_no"] for r in assets.asset_current_version(history).collect()}
    assert current == {"a": 4, "c": 3, "d": 2}
    as_of = {r["asset_id"]: r["version_no"] for r in assets.asset_version_as_of(history, DAY[8]).collect()}
    assert as_of == {"a": 3, "b": 1, "c": 2, "d": 2}


def test_as_of_join_without_versions_or_rows(spark, history):
    probes = spark.createDataFrame([(1, "a", None), (2, "a", DAY[3])], "probe_id long, asset_id string, as_of timestamp")
    found = assets.assets_as_of_join(probes, history.where("false")).collect()
    assert len(found) == 2 and all(r["version_no"] is None for r in found)
    assert assets.assets_as_of_join(probes.where("false"), history).collect() == []


def test_points_are_read_once(spark, history, tmp_path):
    columns = "asset_id string, data_source_id string, ts timestamp, close double, is_deleted boolean"
    path = str(tmp_path / "points")
    spark.createDataFrame([("a", "p", DAY[3], 1.0, False)], columns).write.parquet(path)
    joined = assets.points_with_asset_version(spark.read.parquet(path), history)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
