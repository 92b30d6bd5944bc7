"""Random change logs: the batch apply equals one-at-a-time application."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions.temporal import VERSION_COLUMNS
from marketlake.operators import assets, history
from marketlake.schemas import ASSET_CHANGES, ASSET_VERSIONS

from .conftest import normalize_rows, utc
from .history_model import apply_model

START = utc(2026, 1, 1)

change = st.tuples(
    st.sampled_from(["upsert", "upsert", "delete", "Upsert"]),
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=0, max_value=6),  # day offset: ties at one instant happen
    st.sampled_from(["1", "2"]),  # price attribute: equal upserts happen
    st.sampled_from(["p1", "p2"]),
)


def _rows(log):
    rows = []
    for seq, (op, asset, day, price, source) in enumerate(log, start=1):
        at = START + timedelta(days=day, hours=seq % 3)
        if op == "delete":
            rows.append((seq, op, asset, at, None, None, None, None, None, None))
        else:
            rows.append((seq, op, asset, at, "S", "crypto", "d", "Global", {"price": price}, source))
    return rows


def _dicts(rows):
    keys = [f.name for f in ASSET_CHANGES.fields]
    return [dict(zip(keys, r)) for r in rows]


def _expected(rows):
    want, _ = apply_model([], _dicts(rows))
    return normalize_rows([tuple(d[c] for c in VERSION_COLUMNS) for d in want])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(change, min_size=1, max_size=14))
def test_random_logs_match_model(spark, log):
    rows = _rows(log)
    changes = spark.createDataFrame(rows, ASSET_CHANGES)
    got = history.asset_history_rebuild(changes)
    table = got.collect()
    assert normalize_rows(table) == _expected(rows)
    # One open version per asset, contiguous intervals, at most one row per as-of read.
    df = spark.createDataFrame(table, ASSET_VERSIONS)
    assert history.asset_history_check(df).count() == 0
    for day in range(8):
        snap = assets.asset_version_as_of(df, START + timedelta(days=day, hours=1))
        assert snap.groupBy("asset_id").count().filter(F.col("count") > 1).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(change, min_size=2, max_size=12), cut_day=st.integers(min_value=1, max_value=6))
def test_time_ordered_pieces_match_one_batch(spark, log, cut_day):
    rows = _rows(log)
    cut = START + timedelta(days=cut_day)
    early = [r for r in rows if r[3] < cut]
    late = [r for r in rows if r[3] >= cut]
    first = history.asset_history_rebuild(spark.createDataFrame(early, ASSET_CHANGES))
    first = spark.createDataFrame(first.collect(), ASSET_VERSIONS)
    both = history.asset_changes_apply(first, spark.createDataFrame(late, ASSET_CHANGES))
    assert normalize_rows(both.collect()) == _expected(rows)
