"""First-write-wins appends, retraction and compaction of price points."""

from pyspark.sql import functions as F

from marketlake.operators import points, providers
from marketlake.operators.series import series_load
from marketlake.schemas import POINT_BATCHES, PRICE_POINTS, PROVIDER_REQUESTS, PROVIDERS, RETRACTIONS

from .conftest import utc

NOW = utc(2026, 3, 1)


def d(day):
    return utc(2026, 1, day)


def _stored(spark):
    return spark.createDataFrame(
        [("a", "s", d(1), d(1), False, 10.0, None), ("a", "s", d(2), d(2), True, 11.0, None)], PRICE_POINTS
    )


def _batch(spark):
    rows = [(1, "a", "s", d(1), 99.0, None, None), (2, "a", "s", d(2), 99.0, None, None),
            (3, "a", "s", d(3), 12.0, None, 5.0), (4, "a", "s", d(3), 13.0, None, None),
            (3, "a", "s", d(3), 12.0, None, 5.0), (5, None, "s", d(4), 1.0, None, None),
            (6, "a", "s", None, 1.0, None, None)]
    return spark.createDataFrame(rows, POINT_BATCHES)


def test_first_write_wins(spark):
    added = points.points_append(_stored(spark), _batch(spark), NOW).collect()
    assert [(r.ts.day, r.close, r.market_cap, r.seq, r.is_deleted) for r in added] == [(3, 12.0, 5.0, 3, False)]
    table = _stored(spark).unionByName(points.points_append(_stored(spark), _batch(spark), NOW).select(*points.POINT_COLUMNS))
    assert [r.close for r in series_load(table).orderBy("pos").collect()] == [10.0, 12.0]
    # Appending the same batch again adds nothing.
    assert points.points_append(table, _batch(spark), NOW).count() == 0


def test_dropped_rows_account_for_every_seq(spark):
    dropped = {r.seq: r.reason for r in points.points_append_dropped(_stored(spark), _batch(spark)).collect()}
    assert dropped == {1: "stored", 2: "stored", 4: "repeat", 5: "null_key", 6: "null_key"}


def test_retract_keeps_rows(spark):
    table = _stored(spark).unionByName(points.points_append(_stored(spark), _batch(spark), NOW).select(*points.POINT_COLUMNS))
    req = spark.createDataFrame(
        [(1, "a", "s", d(1), NOW, None), (2, "a", "s", d(9), NOW, "x"), (3, "a", "s", d(1), NOW, None)], RETRACTIONS
    )
    out = points.points_retract(table, req)
    assert out.count() == 3
    assert [r.close for r in series_load(out).collect()] == [12.0]
    assert sorted(map(tuple, points.points_retract(out, req).collect())) == sorted(map(tuple, out.collect()))


def test_compact_and_key_check(spark):
    rows = [("a", "s", d(1), d(5), False, 2.0, None), ("a", "s", d(1), d(3), False, None, None),
            ("a", "s", d(1), d(3), True, 1.0, None), ("a", "s", d(2), d(2), False, 4.0, None),
            ("a", "s", d(2), d(2), False, 4.0, None)]
    table = spark.createDataFrame(rows, PRICE_POINTS)
    compact = {r.ts.day: r for r in points.price_points_compact(table).collect()}
    assert compact[1].close is None and compact[1].is_deleted and compact[1].ingested_at.day == 3
    assert compact[2].close == 4.0 and not compact[2].is_deleted
    check = {r.ts.day: r for r in points.points_key_check(table).collect()}
    assert (check[1].n_rows, check[1].distinct_closes, check[1].any_retracted) == (3, 2, True)
    assert (check[2].n_rows, check[2].distinct_closes, check[2].any_retracted) == (2, 1, False)


def test_register_known_source_changes_nothing(spark):
    stored = spark.createDataFrame([("p1", "One", "api", "https://one.example", d(1))], PROVIDERS)
    req = spark.createDataFrame(
        [(1, "p1", "Renamed", "api", None), (2, "p2", "Two", "", None), (3, "p2", "Later", "api", "u"),
         (4, "P1", None, "api", None)],
        PROVIDER_REQUESTS,
    )
    out = {r.data_source_id: r for r in providers.source_register(stored, req, NOW).collect()}
    assert out["p1"].name == "One"
    assert (out["p2"].name, out["p2"].source_type, out["p2"].base_url) == ("Two", "", None)
    assert out["P1"].name is None and set(out) == {"p1", "p2", "P1"}
    again = providers.source_register(providers.source_register(stored, req, NOW), req, NOW)
    assert again.count() == 3
    assert again.filter(F.col("registered_at") == F.lit(NOW)).count() == 2
