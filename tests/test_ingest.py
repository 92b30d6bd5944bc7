"""Landed payloads: snapshots to changes, charts to points, and what is set aside."""

import json

from marketlake.operators import ingest
from marketlake.schemas import CHART_PAYLOADS, SNAPSHOT_PAYLOADS

from .conftest import utc

T1, T2 = utc(2026, 1, 1), utc(2026, 1, 2)

# Invented snapshot bodies, some deliberately broken.
SNAPSHOTS = [
    (1, "p1", T1, json.dumps([{"id": "alpha", "symbol": "alp", "name": "Alpha", "market_cap": 1000,
                               "current_price": 2.5, "extra": 1}])),
    (2, "p1", T1, '  [ {"id": "beta", "symbol": "b", "name": "Beta", "market_cap": 36088659973306.0,'
                  ' "circulating_supply": null, "current_price": "7"}, 5, {"id": 3, "symbol": "x", "name": "y"},'
                  ' {"symbol": "z", "name": "w"}, {"id": "gamma", "name": "G"}, {"id": "delta", "symbol": "d"},'
                  ' {"id": "beta", "symbol": "bb", "name": "Beta Two", "market_cap": 1e12}] '),
    (3, "p1", T2, None),
    (4, "p1", T2, '[{"id": "alpha", "symbol": "al'),
    (5, "p1", T2, '{"error": "rate limited"}'),
    (6, "p1", T2, "[]"),
    (7, "p1", T2, '[{"id": "\\u00e5sa", "symbol": "å", "name": "Åsa"}]'),
]


def _snapshots(spark, rows=SNAPSHOTS):
    return spark.createDataFrame(rows, SNAPSHOT_PAYLOADS)


def test_snapshot_changes(spark):
    snaps = _snapshots(spark, SNAPSHOTS + SNAPSHOTS[:1])
    out = {r.asset_id: r for r in ingest.snapshot_ingest(snaps).collect()}
    assert set(out) == {"alpha", "beta", "åsa"}
    a = out["alpha"]
    assert (a.op, a.symbol, a.instrument_class, a.description, a.region_of_origin, a.source_id) == (
        "upsert", "ALP", "crypto", "Alpha", "Global", "p1")
    assert a.attributes == {"marketCap": "1000.0", "circulatingSupply": None, "currentPrice": "2.5"}
    # The later entry of one body wins; text prices are not numbers.
    b = out["beta"]
    assert b.symbol == "BB" and b.description == "Beta Two"
    assert b.attributes == {"marketCap": "1000000000000.0", "circulatingSupply": None, "currentPrice": None}
    assert out["åsa"].symbol == "Å"


def test_snapshot_rejects(spark):
    snaps = _snapshots(spark)
    got = sorted(tuple(r) for r in ingest.snapshot_entries_rejected(snaps).collect())
    assert got == [(2, 1, None, "not_object"), (2, 2, None, "no_id"), (2, 3, None, "no_id"),
                   (2, 4, "gamma", "no_symbol"), (2, 5, "delta", "no_name")]


# Invented chart bodies, some deliberately broken.
CHARTS = [
    (1, "p1", "alpha", T1, json.dumps({"prices": [[1767225600000, 100], [1767312000123, 101.5]],
                                       "total_volumes": [[1, 5]], "market_caps": [[1, 9]]})),
    (2, "p1", "beta", T1, json.dumps({"prices": [[1767225600000, None], [None, 3], [1767312000000]],
                                      "total_volumes": [[1, 1], [2, 2], [3, 3], [4, 4]]})),
    (3, "p1", "gamma", T1, "{}"),
    (4, "p1", "gamma", T1, '{"prices": [[1767225600000, 1'),
    (5, "p1", "gamma", T1, None),
    (6, "p1", "gamma", T1, "[1, 2]"),
    (7, "p1", "gamma", T1, '{"market_caps": []}'),
]


def test_chart_points(spark):
    charts = spark.createDataFrame(CHARTS, CHART_PAYLOADS)
    got = sorted((r.seq, r.pos, r.asset_id, r.ts, r.close, r.volume) for r in ingest.chart_ingest(charts).collect())
    assert got == [
        (1, 0, "alpha", utc(2026, 1, 1).replace(tzinfo=None), 100.0, 5.0),
        (1, 1, "alpha", utc(2026, 1, 2, 0, 0, 0, 123000).replace(tzinfo=None), 101.5, None),
        (2, 0, "beta", utc(2026, 1, 1).replace(tzinfo=None), None, 1.0),
        (2, 2, "beta", utc(2026, 1, 2).replace(tzinfo=None), None, 3.0),
    ]


def test_quarantine(spark):
    snaps = _snapshots(spark)
    charts = spark.createDataFrame(CHARTS, CHART_PAYLOADS)
    got = sorted((r.source_table, r.seq, r.reason) for r in ingest.landed_payloads_quarantine(snaps, charts).collect())
    assert got == [
        ("chart_payloads", 4, "bad_json"),
        ("chart_payloads", 5, "null_body"),
        ("chart_payloads", 6, "wrong_shape"),
        ("snapshot_payloads", 3, "null_body"),
        ("snapshot_payloads", 4, "bad_json"),
        ("snapshot_payloads", 5, "wrong_shape"),
    ]


def test_odd_chart_entries_cost_only_themselves(spark):
    # Invented charts, some deliberately odd.
    bodies = [
        '{"prices":[[1767225600000,"1"],[1767312000000,2],5,[null,3],["x",4]],"total_volumes":[[0,7],[0,"8"]]}',
        '{"prices":[[1767225600000,1]],"prices":[[1767225600000,6]]}',
        '{"prices":[[1767225600000,1]]} trailing',
        '{"prices":[[1767225600000,1]]},0',
        '{"prices":"none"}',
    ]
    charts = spark.createDataFrame([(i, "p", "a", T1, b) for i, b in enumerate(bodies)], CHART_PAYLOADS)
    points = sorted((r.seq, r.pos, r.ts.day, r.close, r.volume) for r in ingest.chart_ingest(charts).collect() if r.seq != 1)
    assert [p[:2] for p in points] == [(0, 0), (0, 1)]
    assert [p[3:] for p in points] == [(None, 7.0), (2.0, None)]
    assert [r.seq for r in ingest.chart_ingest(charts).collect()].count(1) == 1
    refused = ingest.landed_payloads_quarantine(_snapshots(spark, []), charts).collect()
    assert sorted((r.seq, r.reason) for r in refused) == [(2, "bad_json"), (3, "bad_json")]


def test_times_out_of_range_cost_only_their_entries(spark):
    # Invented charts with times in nanoseconds, beyond any range, and before year 1.
    times = ["1767225600000", "1e300", "1767225600000000000", "-1e17", "253402300799999", "253402300800000"]
    entries = lambda end: ",".join(f"[{t},{i}{end}]" for i, t in enumerate(times))
    bodies = [f'{{"prices":[{entries(end)}]}}' for end in ("", ".5")]
    bodies.append('{"prices":[[1e300,1],["x",2],[1767225600000,3]]}')
    charts = spark.createDataFrame([(i, "p", "a", T1, b) for i, b in enumerate(bodies)], CHART_PAYLOADS)
    found = sorted((r.seq, r.pos, r.ts.year) for r in ingest.chart_ingest(charts).collect())
    assert found == [(0, 0, 2026), (0, 4, 9999), (1, 0, 2026), (1, 4, 9999), (2, 2, 2026)]


def test_text_after_a_body_is_refused_whatever_it_is(spark):
    body = '{"prices":[[1767225600000,1]]}'
    charts = spark.createDataFrame([(i, "p", "a", T1, body + end) for i, end in enumerate([",0]x", ",0", ",1]"])], CHART_PAYLOADS)
    assert ingest.chart_ingest(charts).collect() == []
