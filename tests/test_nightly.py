"""The nightly run over all incoming logs."""

import os

from marketlake.plans import jobs

from .conftest import scale_dir, spark_rows


def test_second_night_with_the_same_logs_changes_nothing(spark, tmp_path):
    tables_dir, first, second = scale_dir("odd"), tmp_path / "first", tmp_path / "second"
    report = spark_rows(jobs.nightly_update(spark, tables_dir, str(first)))
    assert report
    for log in ("asset_changes", "point_batches", "retractions"):
        os.symlink(f"{tables_dir}/{log}.parquet", first / f"{log}.parquet")
    assert spark_rows(jobs.nightly_update(spark, str(first), str(second))) == report
    listed = {r["asset_id"] for r in jobs.assets_list(spark, str(first)).collect()}
    assert {r[0] for r in report} <= listed
    for table in ("asset_versions", "price_points", "asset_changes_rejected", "points_append_dropped"):
        assert (first / f"{table}.parquet").is_dir()
