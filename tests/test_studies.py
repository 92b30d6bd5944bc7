"""Price studies against plain Python versions on random series, and examples by hand."""

import math
from datetime import timedelta
from statistics import correlation, median

import numpy as np
import pytest

from marketlake.operators import studies
from marketlake.schemas import ASSET_VERSIONS, PRICE_POINTS
from tests.conftest import utc

START = utc(2024, 3, 1)


def point(asset, hours, close, deleted=False, source="p"):
    at = START + timedelta(hours=float(hours))
    return (asset, source, at, at, deleted, close, None)


def table(spark, series, hours=24):
    """Closes in order as one series each, a number of hours apart."""
    rows = [point(name, i * hours, None if c is None else float(c)) for name, closes in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, PRICE_POINTS)


def walks(seed, odd):
    """Random series of several lengths, with odd closes strewn in."""
    rng = np.random.default_rng(seed)
    series = {f"s{n}": (100 + rng.normal(size=n).cumsum()).round(3).tolist() for n in (1, 2, 5, 6, 7, 12, 40, 333)}
    for closes in series.values():
        for i in np.flatnonzero(rng.random(len(closes)) < 0.1):
            closes[i] = odd[rng.integers(len(odd))]
    return series


def test_backtest_fits_earlier_closes_only(spark):
    examples = {"a": [10, 12, 11, 13, 15, 14], "b": [1, 2, 3, 4, 5, 6, 7], "c": [1, 2, 3, 4, 5, None, 7, 8], "d": [None, 1, 2, 3, 4, 5, 6]}
    series = {**walks(1, [0.0, 1e6]), **examples, "cut": [*range(30), None, *range(30)], "nan": [*range(9), math.nan, 5]}
    found = {r[0]: tuple(r)[2:] for r in studies.forecast_backtest(table(spark, series, 5)).collect()}
    expected = {}
    for name, closes in series.items():
        known = next((i for i, c in enumerate(closes) if c is None or math.isnan(c)), len(closes))
        misses = [abs(np.polyval(np.polyfit(range(k), closes[:k], 1), k) - closes[k]) for k in range(5, known)]
        steps = [abs(closes[k - 1] - closes[k]) for k in range(5, known)]
        if misses:
            expected[name] = len(misses), pytest.approx(np.mean(misses), abs=2e-5), pytest.approx(np.mean(steps), abs=2e-6)
    assert found == expected and found["a"] == (1, 1.5, 1.0) and found["b"] == (2, 0.0, 1.0)


@pytest.mark.parametrize("block_points", [5, 7, 50_000])
def test_spikes_are_far_from_the_median_of_neighbours(spark, block_points):
    series = {**walks(2, [0.0, -5.0, 1000.0, None, math.nan]), "hand": [10, 11, 100, 12, 0, 11]}
    found = studies.price_spikes(table(spark, series, 0.25), block_points=block_points).collect()
    expected = []
    for name, closes in series.items():
        kept = [(i, c) for i, c in enumerate(closes) if c is not None and not math.isnan(c)]
        for at, (i, close) in enumerate(kept):
            around = [c for _, c in kept[max(at - 5, 0) : at] + kept[at + 1 : at + 6]]
            if around and median(around) > 0 and not median(around) / 2 <= close <= median(around) * 2:
                expected.append((name, (START + timedelta(hours=i / 4)).replace(tzinfo=None), close, pytest.approx(median(around))))
    assert sorted((r.asset_id, r.ts, r.close, r.neighbour_median) for r in found) == sorted(expected, key=lambda e: e[:3])
    assert [r.close for r in found if r.asset_id == "hand"].count(100.0) == 1


def test_pairs_are_aligned_on_common_days(spark):
    rng = np.random.default_rng(3)
    days = {name: {d: float(c) for d, c in enumerate(rng.normal(50, 5, 60)) if rng.random() < 0.7} for name in "abc"}
    days["a"][7] = days["b"][7] = 0.0
    days["flat"] = dict.fromkeys(range(60), 2.0)
    days["short"] = {0: 1.0, 1: 2.0}
    rows = [point(name, 24 * d + h, c + 9 * (h < 5)) for name, closes in days.items() for d, c in closes.items() for h in (2, 5)]
    asked = [("a", "b"), ("b", "a"), ("a", "c"), ("a", "a"), ("a", "flat"), ("a", "short"), ("a", None), ("a", "unknown"), ("flat", "flat")]
    pairs = spark.createDataFrame([(i, a, b, "p") for i, (a, b) in enumerate(asked)], "pair_id long, asset_id_a string, asset_id_b string, data_source_id string")
    found = {r.pair_id: (r.n_returns, r.correlation) for r in studies.pair_return_correlation(pairs, spark.createDataFrame(rows, PRICE_POINTS)).collect()}
    for i, (a, b) in enumerate(asked):
        one, other = days.get(a, {}), days.get(b, {})
        common = sorted(one.keys() & other.keys())
        steps = [(x, y) for x, y in zip(common, common[1:]) if one[x] and other[x]]
        left, right = ([side[y] / side[x] - 1 for x, y in steps] for side in (one, other))
        varied = len(steps) > 1 and len(set(left)) > 1 and len(set(right)) > 1
        assert found[i] == (len(steps), pytest.approx(correlation(left, right), abs=2e-6) if varied else None)
    assert found[0] == found[1] and found[3][1] == 1.0


def test_class_index_uses_the_version_of_the_day(spark):
    def version(asset, number, kind, cap, start, end=None, deleted=False):
        at = lambda day: None if day is None else START + timedelta(days=day)
        return (asset, number, "S", kind, None, None, {"marketCap": cap}, "s", at(start), at(end), deleted)

    history = [
        version("a", 1, "fx", "1", 0, 2),
        version("a", 2, "bond", "5", 2),
        version("b", 1, "fx", "3.0", 0, 3),
        version("b", 2, "fx", None, 3, None, True),
        version("c", 1, "fx", "many", 1),
        version("late", 1, "fx", "1", 9),
    ]
    closes = {"a": [10, 11, 22], "b": [100, 98, 98, 49], "c": [1, 2, 2], "late": [1, 2], "unknown": [1, 2]}
    out = studies.class_daily_index(table(spark, closes), spark.createDataFrame(history, ASSET_VERSIONS)).collect()
    assert sorted((r.instrument_class, (r.day - START.date()).days, *tuple(r)[3:]) for r in out) == [
        ("bond", 2, 1, 1, 0, 100.0, 100.0),
        ("fx", 1, 3, 2, 1, 36.0, 1.0),
        ("fx", 2, 2, 0, 0, 0.0, 0.0),
    ]
