"""The full load: a rerun on its own output changes nothing, exports round-trip."""

import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from marketlake.operators import history, ingest
from marketlake.plans import jobs, load
from marketlake.sources.tables import read_table

from .conftest import normalize_rows, scale_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rerun_changes_nothing(spark, scale):
    d = scale_dir(scale)
    first_out = tempfile.mkdtemp(prefix="load-1-")
    first = {r.table_name: r for r in load.full_load(spark, d, out_dir=first_out).collect()}
    assert set(first) == set(load.TABLE_NAMES)
    for name, r in first.items():
        assert r.rows_before == read_table(spark, d, name).count()
        assert r.rows_after >= r.rows_before
    second_out = tempfile.mkdtemp(prefix="load-2-")
    second = load.full_load(spark, first_out, out_dir=second_out, payloads_dir=d).collect()
    for r in second:
        assert r.rows_after == r.rows_before == first[r.table_name].rows_after
    for name in load.TABLE_NAMES:
        a = read_table(spark, first_out, name).collect()
        b = read_table(spark, second_out, name).collect()
        assert normalize_rows(a) == normalize_rows(b)


def test_restart_leaves_written_tables_and_writes_the_same_elsewhere(spark):
    d = scale_dir("odd")
    out = tempfile.mkdtemp(prefix="load-restart-")
    load.full_load(spark, d, out_dir=out)
    before = {n: normalize_rows(read_table(spark, out, n).collect()) for n in load.TABLE_NAMES}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        load.full_load(spark, d, out_dir=out)
    again = tempfile.mkdtemp(prefix="load-restart-")
    load.full_load(spark, d, out_dir=again)
    for n in load.TABLE_NAMES:
        for folder in (out, again):
            assert normalize_rows(read_table(spark, folder, n).collect()) == before[n]


def test_load_parts_agree_with_operators(spark):
    d = scale_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="load-parts-")
    load.full_load(spark, d, out_dir=out)
    changes = ingest.snapshot_ingest(read_table(spark, d, "snapshot_payloads"))
    want = history.asset_changes_apply(read_table(spark, d, "asset_versions"), changes)
    got = read_table(spark, out, "asset_versions")
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())


def _parse_time(text):
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


def test_export_json_round_trip(spark):
    d = scale_dir("odd")
    out = tempfile.mkdtemp(prefix="export-")
    rows = jobs.export_json(spark, d, out_dir=out).collect()
    versions = {(r.asset_id, r.version_no): r for r in read_table(spark, d, "asset_versions").collect()}
    assert len(rows) == len(versions)
    for r in rows:
        obj = json.loads(r.json_text)
        assert len(obj) == 11
        v = versions[(r.asset_id, r.version_no)]
        for key in ("asset_id", "version_no", "symbol", "instrument_class", "description",
                    "region_of_origin", "source_id", "is_deleted"):
            assert obj[key] == v[key]
        assert obj["attributes"] == (None if v.attributes is None else dict(v.attributes))
        assert len(obj["valid_from"].split(".")[1]) in (7, 12)
        assert _parse_time(obj["valid_from"]) == v.valid_from.replace(tzinfo=timezone.utc)
        if v.valid_to is None:
            assert obj["valid_to"] is None
        else:
            assert _parse_time(obj["valid_to"]) == v.valid_to.replace(tzinfo=timezone.utc)
    lines = spark.read.text(f"{out}/asset_versions.jsonl").collect()
    assert sorted(json.loads(x.value)["asset_id"] for x in lines) == sorted(r.asset_id for r in rows)
