"""Prices known at a time, agreed between providers, or far from the last one, against plain Python versions."""

import math
import tempfile
from datetime import timedelta, timezone
from statistics import median

import numpy as np
import pytest

from marketlake.operators import prices
from marketlake.plans import jobs
from marketlake.schemas import ASOF_PROBES, POINT_BATCHES, PRICE_POINTS
from marketlake.sources.tables import read_table
from marketlake.streaming import jobs as streams

from .conftest import normalize_rows, scale_dir, utc
from .test_streams import _hide_files, _split_input, _undo_last_commit

START = utc(2024, 3, 1)
ODD = [None, math.nan, math.inf, 0.0, -3.0]


def at(hours):
    return None if hours is None else START + timedelta(hours=int(hours))


def random_points(rng, count, span):
    closes = [ODD[rng.integers(len(ODD))] if rng.random() < 0.2 else float(rng.integers(1, 50)) for _ in range(count)]
    return [
        ("ab"[rng.integers(2)], "pqP"[rng.integers(3)], at(t), at(t + rng.integers(0, 90)), bool(rng.random() < 0.1), close, None)
        for t, close in zip(rng.integers(0, span, count), closes)
    ]


def usable(close):
    return close is not None and math.isfinite(close)


@pytest.mark.parametrize("span", [10, 2000])
def test_a_price_counts_once_it_has_arrived(spark, span):
    rng = np.random.default_rng(span)
    rows = random_points(rng, 300, span)
    bulk = [("late", "p", at(h), at(500), False, float(h), None) for h in range(50)]
    asked = [(i, "abcl"[i % 4].replace("l", "late"), at(rng.integers(-5, span + 99)) if i % 7 else None) for i in range(200)]
    out = prices.prices_as_of_join(spark.createDataFrame(asked, ASOF_PROBES), spark.createDataFrame(rows + bulk, PRICE_POINTS))
    expected = []
    for probe, asset, time in asked:
        known = [
            r for r in rows + bulk
            if r[0] == asset and not r[4] and usable(r[5]) and (time is None or max(r[2], r[3]) <= time)
        ]
        best = min(known, key=lambda r: (-r[2].timestamp(), r[3], r[1], r[5]), default=(None,) * 6)
        expected.append((probe, asset, time, best[1], best[2], best[3], best[5]))
    assert normalize_rows(out.collect()) == normalize_rows(expected)


def test_consensus_is_the_median_of_the_days_last_closes(spark, tmp_path):
    rows = [
        (asset, source, at(hours), at(hours), False, close, None)
        for asset, source, hours, close in [
            ("a", "p", 1, 7.0), ("a", "p", 2, 100.0), ("a", "q", 3, 102.0), ("a", "r", 3, 1020.0),
            ("a", "p", 25, 100.0), ("a", "q", 26, 102.0), ("a", "r", 26, math.nan), ("b", "q", 50, None),
            ("a", "consensus", 5, 1.0), ("b", "consensus", 5, 1.0), ("b", "Consensus", 30, 2.0),
        ]
    ]
    spark.createDataFrame(rows, PRICE_POINTS).write.parquet(f"{tmp_path}/price_points.parquet")
    found = jobs.consensus_series(spark, str(tmp_path), f"{tmp_path}/out")
    days = sorted((r.asset_id, r.ts.day, r.close, r.providers) for r in found.collect())
    assert days == [("a", 1, median([100, 102, 1020]), 3), ("a", 2, 101.0, 2), ("b", 2, 2.0, 1)]
    stored = read_table(spark, f"{tmp_path}/out", "price_points")
    assert {(r.data_source_id, r.is_deleted, r.ts.hour) for r in stored.collect()} == {("consensus", False, 0)}


def expected_alerts(stored, incoming, threshold=10):
    """Alerts of one row after the other."""
    last, found = {}, []
    for asset, source, ts, arrived, deleted, close, _ in sorted(
        (r for r in stored if not r[4] and usable(r[5])), key=lambda r: (-r[2].timestamp(), r[3], r[5])
    ):
        last.setdefault((asset, source), (ts, close))
    for seq, asset, source, ts, close in sorted(incoming, key=lambda r: r[0]):
        if ts is None or not usable(close):
            continue
        before = last.get((asset, source))
        if before and ts <= before[0]:
            continue
        last[asset, source] = ts, close
        if before and before[1] and abs((close - before[1]) / before[1] * 100) >= threshold:
            found.append((seq, asset, source, ts, close, *before, round((close - before[1]) / before[1] * 100, 4)))
    return found


def utc_rows(df, columns):
    zoned = lambda v: v.replace(tzinfo=timezone.utc) if hasattr(v, "tzinfo") else v
    return [tuple(map(zoned, r)) for r in df.select(*columns).collect()]


def test_alerts_compare_with_the_last_price(spark, monkeypatch):
    monkeypatch.setattr(prices, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(5)
    stored = random_points(rng, 40, 50)
    incoming = [(i, r[0], r[1], r[2] if i % 9 else None, r[5]) for i, r in enumerate(random_points(rng, 300, 400))]
    incoming += incoming[::5]
    batch = spark.createDataFrame([(*r, None, None) for r in incoming], POINT_BATCHES)
    out = prices.price_alerts(prices.last_prices(spark.createDataFrame(stored, PRICE_POINTS)), batch)
    want = expected_alerts(stored, incoming)
    assert want and normalize_rows(out.collect(), 3) == normalize_rows(want, 3)


def test_alert_stream_neither_loses_nor_repeats(spark):
    tables = scale_dir("odd")
    source, folder, _ = _split_input(spark, tables, "point_batches", "seq", parts=4)
    work = tempfile.mkdtemp(prefix="alerts-")
    run = lambda: streams.price_alerts_stream(spark, tables, work, source, max_files_per_trigger=1)
    restore = _hide_files(folder, 2)
    run()
    restore()
    run()
    _undo_last_commit(work)
    stored = utc_rows(read_table(spark, tables, "price_points"), PRICE_POINTS.names)
    incoming = utc_rows(read_table(spark, tables, "point_batches"), ["seq", "asset_id", "data_source_id", "ts", "close"])
    want = expected_alerts(stored, incoming)
    assert want and normalize_rows(run().collect(), 3) == normalize_rows(want, 3)
