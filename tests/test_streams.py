"""Stream jobs end equal to their batch jobs, across stops and replays."""

import glob
import os
import tempfile

import pytest

from marketlake.operators import history, points, series
from marketlake.plans import load, params
from marketlake.sources.tables import read_table
from marketlake.streaming import jobs as streams

from .conftest import normalize_rows, scale_dir


def _split_input(spark, tables_dir, name, order_col, parts):
    """Copy one table into a folder of ``parts`` files in ``order_col`` order."""
    root = tempfile.mkdtemp(prefix="stream-input-")
    df = read_table(spark, tables_dir, name)
    rows = df.orderBy(order_col).collect()
    folder = f"{root}/{name}.parquet"
    os.makedirs(folder)
    size = max(1, -(-len(rows) // parts))
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{root}/part{i}")
        (path,) = glob.glob(f"{root}/part{i}/*.parquet")
        os.rename(path, f"{folder}/{i:05d}.parquet")
    return root, folder, len(chunks)


def _hide_files(folder, keep):
    """Move all but the first ``keep`` input files aside; returns a function that restores them."""
    names = sorted(os.listdir(folder))
    aside = tempfile.mkdtemp(prefix="stream-later-")
    for n in names[keep:]:
        os.rename(f"{folder}/{n}", f"{aside}/{n}")

    def restore():
        for n in sorted(os.listdir(aside)):
            os.rename(f"{aside}/{n}", f"{folder}/{n}")

    return restore


def _undo_last_commit(work, checkpoint="checkpoint"):
    """Forget that the last micro-batch finished, as if the job died before committing."""
    commits = sorted(glob.glob(f"{work}/{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


STREAMS = {
    "points_stream_append": ("point_batches", "seq"),
    "asset_changes_stream": ("asset_changes", "seq"),
    "retractions_stream_apply": ("retractions", "requested_at"),
    "trend_summary_stream": ("price_points", "ingested_at"),
    "forecast_next_stream": ("price_points", "ingested_at"),
}


def _batch_result(spark, name, d):
    stored = read_table(spark, d, "price_points")
    if name == "points_stream_append":
        return points.points_append(stored, read_table(spark, d, "point_batches"), params.BATCH_TIME)
    if name == "asset_changes_stream":
        return history.asset_changes_apply(read_table(spark, d, "asset_versions"), read_table(spark, d, "asset_changes"))
    if name == "retractions_stream_apply":
        return points.points_retract(stored, read_table(spark, d, "retractions"))
    if name == "trend_summary_stream":
        return series.trend_summary(stored)
    return series.forecast_next(stored)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_survives_stop_and_replay(spark, name):
    d = scale_dir("odd")
    table, order = STREAMS[name]
    src, folder, n_files = _split_input(spark, d, table, order, parts=4)
    run = getattr(streams, name)
    work = tempfile.mkdtemp(prefix="stream-work-")
    restore = _hide_files(folder, 2)
    run(spark, d, work_dir=work, source_dir=src, max_files_per_trigger=1).collect()
    restore()
    run(spark, d, work_dir=work, source_dir=src, max_files_per_trigger=1).collect()
    _undo_last_commit(work)
    got = run(spark, d, work_dir=work, source_dir=src, max_files_per_trigger=1)
    want = _batch_result(spark, name, d)
    assert normalize_rows(got.collect()) == normalize_rows(want.collect())
    assert n_files == 4


def test_payload_stream_equals_full_load(spark):
    d = scale_dir("sf0.01")
    got = streams.payload_stream_load(spark, d, work_dir=tempfile.mkdtemp(prefix="payload-stream-"))
    want = load.full_load(spark, d, out_dir=tempfile.mkdtemp(prefix="full-load-"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
