"""The command-line runner lists and runs jobs."""

from marketlake.__main__ import main, registry

from .conftest import scale_dir


def test_registry_has_every_kind_of_job():
    names = set(registry())
    assert {"trend_summary", "full_load", "points_stream_append", "asset_changes_apply"} <= names


def test_list_prints_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "trend_summary" in out and "series_daily_bars" in out


def test_run_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "bars")
    assert main(["run", "series_daily_bars", scale_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_an_error():
    assert main(["run", "no_such_job", "x"]) == 2


def test_parameters_reach_the_job(spark, tmp_path, capsys):
    out = str(tmp_path / "range")
    bounds = ["--set", "start=2025-03-01", "--set", "end=2025-03-02T12:00:00+00:00"]
    assert main(["run", "series_range", scale_dir("sf0.001"), *bounds, "--out", out]) == 0
    found = {str(r["ts"])[:10] for r in spark.read.parquet(out).select("ts").collect()}
    assert found == {"2025-03-01", "2025-03-02"}
    for wrong in ("begin=2025-03-01", "start", "start=soon"):
        assert main(["run", "series_range", scale_dir("sf0.001"), "--set", wrong]) == 2
