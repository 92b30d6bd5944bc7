"""Physical plans: no Python evaluation or pair-producing joins; filters reach the scan."""

import pytest

from marketlake.plans import jobs

from .conftest import scale_dir

READ_JOBS = [
    "trend_summary", "trend_summary_range", "forecast_next", "forecast_next_range", "series_report",
    "compare_assets", "listed_trend_summary", "series_latest_point", "series_catalog", "series_load",
    "series_range", "assets_list", "assets_deleted", "asset_current_version", "asset_version_as_of",
    "asset_get", "asset_versions_since", "asset_changes_between", "attribute_timeline",
    "assets_as_of_join", "points_with_asset_version", "asset_history_stats", "asset_live_intervals",
    "asset_history_check", "asset_changes_rejected", "sources_list", "source_get", "source_activity",
    "points_append_dropped", "points_key_check", "points_ingested_between", "points_orphans",
    "snapshot_ingest", "chart_ingest",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_or_pairwise_steps(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.fixture(autouse=True)
def full_scan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _scan_lines(plan):
    return [ln for ln in plan.splitlines() if "FileScan parquet" in ln or "Scan parquet" in ln]


def test_time_range_reaches_the_scan(spark):
    plan = _plan(jobs.series_range(spark, scale_dir("sf0.01")))
    scans = _scan_lines(plan)
    assert any("GreaterThanOrEqual(ts," in s and "LessThanOrEqual(ts," in s for s in scans), scans


def test_ingestion_window_reaches_the_scan(spark):
    plan = _plan(jobs.points_ingested_between(spark, scale_dir("sf0.01")))
    assert any("GreaterThanOrEqual(ingested_at," in s and "LessThan(ingested_at," in s for s in _scan_lines(plan))


def test_provider_id_reaches_the_scan(spark):
    plan = _plan(jobs.source_get(spark, scale_dir("sf0.01")))
    assert any("EqualTo(data_source_id,orbitfeed)" in s for s in _scan_lines(plan))


def test_catalog_reads_only_needed_columns(spark):
    scans = _scan_lines(_plan(jobs.series_catalog(spark, scale_dir("sf0.01"))))
    assert scans and all("close" not in s and "volume" not in s for s in scans)


def test_open_versions_filter_reaches_the_scan(spark):
    plan = _plan(jobs.asset_current_version(spark, scale_dir("sf0.01")))
    scans = _scan_lines(plan)
    assert scans and all("IsNull(valid_to)" in s for s in scans)


def test_load_counts_have_no_pairwise_join(spark, tmp_path):
    from marketlake.plans import load

    plan = _plan(load.full_load(spark, scale_dir("odd"), out_dir=str(tmp_path / "out")))
    for op in FORBIDDEN:
        assert op not in plan, op
