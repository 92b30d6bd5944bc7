"""Jobs never overwrite or repeat what is stored."""

import os
import shutil
import time

import pytest

from marketlake.operators import points
from marketlake.plans import jobs
from marketlake.schemas import POINT_BATCHES, PRICE_POINTS

from .conftest import scale_dir, utc


def _tables(spark, folder, batch):
    stored = [("a", "s", utc(2026, 1, 1), utc(2026, 1, 1), False, 1.0, None)]
    if not os.path.exists(f"{folder}/price_points.parquet"):
        spark.createDataFrame(stored, PRICE_POINTS).write.parquet(f"{folder}/price_points.parquet")
    spark.createDataFrame(batch, POINT_BATCHES).write.mode("overwrite").parquet(f"{folder}/point_batches.parquet")


def _row(seq, day, month=1, asset="a"):
    return (seq, asset, "s", utc(2026, month, day), float(seq), None, None)


def test_appends_into_the_stored_table_keep_all_rows(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _tables(spark, tables, [_row(1, 1), _row(2, 2), _row(3, 3, asset=None)])
    before = set(os.listdir(f"{tables}/price_points.parquet"))
    assert jobs.points_append(spark, tables, tables).count() == 1
    assert before <= set(os.listdir(f"{tables}/price_points.parquet"))
    assert jobs.points_append(spark, tables, tables).count() == 0
    _tables(spark, tables, [_row(4, 2), _row(5, 4, 6)])
    assert jobs.points_append(spark, tables, tables).count() == 1
    assert spark.read.schema(PRICE_POINTS).parquet(f"{tables}/price_points.parquet").count() == 3
    assert spark.read.parquet(f"{tables}/null_key_points.parquet").count() == 1


def test_appends_into_another_folder_add_up(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for batch, added in (([_row(1, 2)], 1), ([_row(1, 2)], 0), ([_row(2, 3)], 1)):
        _tables(spark, tables, batch)
        assert jobs.points_append(spark, tables, out).count() == added
    assert spark.read.parquet(f"{out}/price_points.parquet").count() == 2


def test_jobs_refuse_their_own_input(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _tables(spark, tables, [_row(1, 2)])
    for out in (tables, f"{tables}/", f"file://{tables}"):
        with pytest.raises(ValueError, match="overwrite"):
            jobs.points_retract(spark, tables, out)
    assert spark.read.parquet(f"{tables}/price_points.parquet").count() == 1


def test_stored_keys_are_found_when_local_clocks_go_back(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # 06:30 UTC is the second 01:30 of that night in New York.
        at = utc(2025, 11, 2, 6, 30)
        stored = spark.createDataFrame([("a", "s", at, at, False, 1.0, None)], PRICE_POINTS)
        batch = spark.createDataFrame([(1, "a", "s", at, 2.0, None, None)], POINT_BATCHES)
        assert points.points_append(stored, batch, at).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_backfilled_rows_do_not_widen_the_lookup(spark):
    days = [utc(2026, month, 15) for month in range(1, 13)]
    stored = spark.createDataFrame([("a", "s", t, t, False, 1.0, None) for t in days], PRICE_POINTS)
    batch = spark.createDataFrame([_row(1, 15, 1), _row(2, 15, 12)], POINT_BATCHES)
    assert points.stored_near(stored, batch).count() <= 4


def test_append_to_a_table_in_one_file_is_refused_before_writing(spark, tmp_path):
    tables = tmp_path / "tables"
    shutil.copytree(scale_dir("sf0.001"), tables)
    before = sorted((p.name, p.stat().st_size) for p in tables.iterdir())
    with pytest.raises(ValueError, match="single file"):
        jobs.points_append(spark, str(tables), out_dir=str(tables))
    assert sorted((p.name, p.stat().st_size) for p in tables.iterdir()) == before


def test_new_measures_come_back_from_the_written_table(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _tables(spark, folder, [])
    columns = "seq long, asset_id string, data_source_id string, ts timestamp, close double, volume double, market_cap double, trades int"
    rows = [(1, "a", "s", utc(2026, 1, 1), 9.0, None, 5.0, 1), (2, "a", "s", utc(2026, 1, 2), 2.0, None, 6.0, 7)]
    spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{folder}/point_batches.parquet")
    for target in (out, out, folder, folder):
        found = sorted((r.ts.day, r.close, r.market_cap, r.trades) for r in jobs.series_measures(spark, folder, target).collect())
        assert found == [(1, 1.0, None, None), (2, 2.0, 6.0, 7)]
    later = [(3, "a", "s", utc(2026, 1, 3), 3.0, 4.0, 0.5)]
    spark.createDataFrame(later, columns.replace(", market_cap double, trades int", ", spread double")).write.mode("overwrite").parquet(
        f"{folder}/point_batches.parquet"
    )
    found = jobs.series_measures(spark, folder, folder)
    assert set(found.columns[6:]) == {"market_cap", "trades", "spread"}
    assert {(r.ts.day, r.market_cap, r.trades, r.spread) for r in found.collect()} == {(1, None, None, None), (2, 6.0, 7, None), (3, None, None, 0.5)}
