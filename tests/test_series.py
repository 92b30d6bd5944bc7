"""Trend, forecast and series reads on small invented series."""

import math

import pytest
from marketlake.operators import series
from marketlake.schemas import ASSET_PAIRS, PRICE_POINTS

from .conftest import utc

INGESTED = utc(2026, 2, 1)

# Invented closes, one point per day from day 1.
CASES = {
    "rising": [10, 12, 11, 13, 15],
    "falling": [5, 4, 3, 2, 1],
    "constant": [3, 3, 3, 3, 3],
    "zero_start": [0, 1, 2, 3, 4],
    "four_points": [1, 2, 3, 4],
    "one_point": [7],
    "tiny_move": [1000000, 1000000.1],
    "negative_start": [-10, -5],
    "null_start": [None, 2, 4, 6, 8],
    "nan_start": [float("nan"), 2, 4, 6, 8],
}

# asset: (min, max, avg, pct_change, direction, forecast)
EXPECTED = {
    "rising": (10, 15, 12.2, 50, "up", 15.5),
    "falling": (1, 5, 3, -80, "down", 0),
    "constant": (3, 3, 3, 0, "flat", 3),
    "zero_start": (0, 4, 2, None, "flat", 5),
    "four_points": (1, 4, 2.5, 300, "up", None),
    "tiny_move": (1000000, 1000000.1, 1000000.05, 0, "up", None),
    "negative_start": (-10, -5, -7.5, -50, "down", None),
    "null_start": (2, 8, 5, None, "flat", None),
    "nan_start": (2, 8, 5, None, "flat", None),
}


def _points(spark, cases, days=None, source="src"):
    rows = []
    for asset, closes in cases.items():
        for i, c in enumerate(closes):
            day = days[i] if days else i + 1
            c = None if c is None else float(c)
            rows.append((asset, source, utc(2026, 1, day), INGESTED, False, c, 1.0))
    return spark.createDataFrame(rows, PRICE_POINTS)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-6)


def test_trend_and_forecast_golden(spark):
    pts = _points(spark, CASES)
    trend = {r.asset_id: r for r in series.trend_summary(pts).collect()}
    fc = {r.asset_id: r for r in series.forecast_next(pts).collect()}
    assert set(trend) == set(EXPECTED)
    assert set(fc) == {a for a, e in EXPECTED.items() if e[5] is not None}
    for asset, (mn, mx, avg, pct, direction, forecast) in EXPECTED.items():
        t = trend[asset]
        assert (t.min_close, t.max_close) == (mn, mx)
        assert _close(t.avg_close, avg)
        assert _close(t.pct_change, pct)
        assert t.direction == direction
        if forecast is not None:
            assert _close(fc[asset].predicted_next_close, forecast)
            assert fc[asset].points_used == len(CASES[asset])
            assert fc[asset].method == series.FORECAST_METHOD


def test_report_combines_both(spark):
    pts = _points(spark, CASES)
    report = {r.asset_id: r for r in series.series_report(pts).collect()}
    assert set(report) == set(EXPECTED)
    assert _close(report["rising"].predicted_next_close, 15.5)
    assert report["four_points"].points_used is None
    assert report["null_start"].predicted_next_close is None


def test_time_gaps_and_retracted_points_do_not_matter(spark):
    gappy = _points(spark, {"rising": CASES["rising"]}, days=[1, 2, 10, 11, 30])
    retracted = spark.createDataFrame(
        [("rising", "src", utc(2026, 1, 3, 12), INGESTED, True, 999.0, 1.0)], PRICE_POINTS
    )
    for pts in (gappy, _points(spark, {"rising": CASES["rising"]}).unionByName(retracted)):
        t = series.trend_summary(pts).first()
        assert (t.min_close, t.max_close, t.pct_change, t.direction) == (10, 15, 50, "up")
        assert _close(series.forecast_next(pts).first().predicted_next_close, 15.5)


def test_series_range_is_inclusive_with_positions(spark):
    pts = _points(spark, {"rising": CASES["rising"]})
    rows = series.series_range(pts, utc(2026, 1, 2), utc(2026, 1, 4)).orderBy("pos").collect()
    assert [(r.close, r.pos) for r in rows] == [(12, 0), (11, 1), (13, 2)]


def test_positions_cross_bucket_boundaries(spark):
    # Many points of one series inside and across one-minute buckets, with copies.
    rows = []
    for i in range(300):
        ts = utc(2026, 1, 1, 0, i // 7, (i * 11) % 60)
        rows.append(("hot", "src", ts, INGESTED, False, float(i % 13), None))
    rows += rows[:20]
    pts = spark.createDataFrame(rows, PRICE_POINTS)
    got = series.series_load(pts, bucket_seconds=60).orderBy("pos").collect()
    expected = sorted(rows, key=lambda r: (r[2], r[3], r[5]))
    assert [r.pos for r in got] == list(range(len(rows)))
    naive = [(r[2].replace(tzinfo=None), r[5]) for r in expected]
    assert [(r.ts, r.close) for r in got] == naive
    # The forecast from bucket sums equals a direct least-squares fit.
    ys = [r[5] for r in expected]
    n = len(ys)
    mx, my = (n - 1) / 2, sum(ys) / n
    b = sum((x - mx) * (y - my) for x, y in enumerate(ys)) / sum((x - mx) ** 2 for x in range(n))
    want = my + b * (n - mx)
    for width in (1, 60, 3600):
        got_fc = series.forecast_next(pts, bucket_seconds=width).first().predicted_next_close
        assert _close(got_fc, round(want, 6))


def test_latest_point_keeps_null_close(spark):
    pts = _points(spark, {"x": [1, 2, None]})
    r = series.series_latest_point(pts).first()
    assert r.close is None and r.ts == utc(2026, 1, 3).replace(tzinfo=None)


def test_compare_assets_pairs(spark):
    pts = _points(spark, CASES)
    pairs = spark.createDataFrame(
        [(1, "rising", "one_point", "src"), (2, "rising", "rising", "src"), (3, "rising", None, "src"),
         (4, "nope", "falling", "src")],
        ASSET_PAIRS,
    )
    out = {r.pair_id: r for r in series.compare_assets(pairs, series.trend_summary(pts)).collect()}
    assert out[1].asset_a.direction == "up" and out[1].asset_b is None
    assert out[2].asset_a == out[2].asset_b
    assert out[3].asset_b is None
    assert out[4].asset_a is None and out[4].asset_b.direction == "down"


@pytest.mark.parametrize("bucket_seconds", [60, 86400])
def test_forecast_does_not_depend_on_bucket_width(spark, bucket_seconds):
    pts = _points(spark, CASES)
    base = {r.asset_id: r.predicted_next_close for r in series.forecast_next(pts).collect()}
    other = series.forecast_next(pts, bucket_seconds=bucket_seconds).collect()
    assert {r.asset_id: r.predicted_next_close for r in other} == base


def test_plan_has_no_python_or_cartesian_steps(spark):
    pts = _points(spark, CASES)
    for df in (series.trend_summary(pts), series.forecast_next(pts), series.series_load(pts)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

