"""Stream jobs: each takes (spark, tables_dir, ...) and returns its final table.

``tables_dir`` holds the stored tables read at the start; the streamed input
table is read from ``source_dir`` (default: the same folder), file by file.
``work_dir`` holds the checkpoint and the per-batch outputs: pass the same
folder again to resume a stopped stream.  Each job runs the stream until all
available input is processed, then returns the final table read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ranking import BUCKET, DEFAULT_BUCKET_SECONDS, time_bucket
from marketlake.functions.series import live_points
from marketlake.operators import history, ingest, points, prices, providers, series
from marketlake.plans import params
from marketlake.plans.io import write_parquet
from marketlake.plans.load import TABLE_NAMES, _row_counts
from marketlake.schemas import ASSET_VERSIONS, POINT_KEY, TABLES
from marketlake.sources.tables import read_table
from marketlake.streaming.common import (
    BATCH,
    BatchFolder,
    asset_state_bucket,
    day_number,
    distinct_values,
    result_dir,
    run_to_end,
    start_batches,
    stream_table,
    work_dir_for,
)

KEY = list(POINT_KEY)
SERIES = ["asset_id", "data_source_id"]
# Batch number of state taken from the stored tables, before any micro-batch.
STORED_BATCH = -1


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def points_stream_append(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    batch_time=params.BATCH_TIME,
) -> DataFrame:
    """Append incoming points as they arrive; returns every row the stream added.

    Each micro-batch appends with first-arrival-wins against the stored keys
    and the keys earlier micro-batches added; rows with a null key are set aside.
    """
    work = work_dir_for(spark, "points_stream_append", work_dir)
    stored = read_table(spark, tables_dir, "price_points")
    schema = points.points_append(stored, _empty(spark, "point_batches"), batch_time).select(
        "*", day_number().alias("_day")
    ).schema
    added = BatchFolder(spark, f"{work}/price_points_added", schema, partition_by=["_day"])
    null_keys = BatchFolder(spark, f"{work}/null_key_points", TABLES["point_batches"])

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = _added_near(added, batch, batch_id)
        known = stored.select(*KEY).unionByName(earlier)
        out = points.points_append(known, batch, batch_time)
        added.write(out.withColumn("_day", day_number()), batch_id)
        null_key = F.col("asset_id").isNull() | F.col("data_source_id").isNull() | F.col("ts").isNull()
        null_keys.write(batch.filter(null_key), batch_id)

    source = stream_table(spark, source_dir or tables_dir, "point_batches", max_files_per_trigger)
    run_to_end(start_batches(source, process, f"{work}/checkpoint", "points_stream_append"))
    return added.read().drop(BATCH, "_day")


def _added_near(added: BatchFolder, batch: DataFrame, batch_id: int) -> DataFrame:
    """Keys added by earlier micro-batches on the days this batch covers (folder-pruned)."""
    days = distinct_values(batch.filter(F.col("ts").isNotNull()).select(day_number().alias("_day")), "_day")
    earlier = added.read(before=batch_id)
    return earlier.filter(F.col("_day").isin(days) if days else F.lit(False)).select(*KEY)


def retractions_stream_apply(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply retraction requests as they arrive; returns the resulting points table.

    Each micro-batch records the distinct keys it requests, without touching
    the stored table; the points table is the stored rows left-joined to all
    recorded keys, flagged where they match, and written at the end.
    """
    work = work_dir_for(spark, "retractions_stream_apply", work_dir)
    stored = read_table(spark, tables_dir, "price_points")
    hits = BatchFolder(spark, f"{work}/retracted_keys", stored.select(*KEY).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        hits.write(batch.select(*KEY).distinct(), batch_id)

    source = stream_table(spark, source_dir or tables_dir, "retractions", max_files_per_trigger)
    run_to_end(start_batches(source, process, f"{work}/checkpoint", "retractions_stream_apply"))
    table = points.points_retract(stored, hits.read())
    return write_parquet(table, f"{result_dir(work)}/price_points.parquet", KEY)


def asset_changes_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the asset change log as it arrives; returns the final history.

    Changes take effect in (effective_at, seq) order, not arrival order: each
    micro-batch re-applies, for the assets it touches, every change received
    so far to the history read at the start.  Lateness is measured against that
    starting history.  The final table takes each asset's rows from the last
    micro-batch that touched it.
    """
    work = work_dir_for(spark, "asset_changes_stream", work_dir)
    versions = read_table(spark, tables_dir, "asset_versions")
    log_schema = _empty(spark, "asset_changes").select("*", asset_state_bucket().alias("_part")).schema
    log = BatchFolder(spark, f"{work}/asset_changes", log_schema, partition_by=["_part"])
    hist = BatchFolder(spark, f"{work}/asset_history", ASSET_VERSIONS)
    rejected_schema = history.asset_changes_rejected(versions, _empty(spark, "asset_changes")).schema
    rejected = BatchFolder(spark, f"{work}/asset_changes_rejected", rejected_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_part", asset_state_bucket())
        log.write(batch, batch_id)
        touched = batch.select("asset_id").distinct()
        parts = distinct_values(batch, "_part")
        so_far = (
            log.read(before=batch_id + 1)
            .filter(F.col("_part").isin(parts))
            .join(touched, "asset_id", "left_semi")
            .drop(BATCH, "_part")
        )
        batch = batch.drop("_part")
        base = versions.join(touched, "asset_id", "left_semi")
        hist.write(history.asset_changes_apply(base, so_far), batch_id)
        rejected.write(history.asset_changes_rejected(base, batch), batch_id)

    source = stream_table(spark, source_dir or tables_dir, "asset_changes", max_files_per_trigger)
    run_to_end(start_batches(source, process, f"{work}/checkpoint", "asset_changes_stream"))
    final = _merge_history(versions, hist)
    out = result_dir(work)
    write_parquet(rejected.read().drop(BATCH).dropDuplicates(["seq"]), f"{out}/rejected.parquet")
    return write_parquet(final, f"{out}/asset_versions.parquet", ["asset_id", "version_no"])


def _merge_history(versions: DataFrame, hist: BatchFolder) -> DataFrame:
    """Stored history, with every re-applied asset's rows from its last micro-batch."""
    rewritten = hist.latest(["asset_id"])
    ever = hist.read().select("asset_id").distinct()
    kept = versions.join(ever, "asset_id", "left_anti")
    return kept.unionByName(rewritten.select(*versions.columns))


def trend_summary_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain trend summaries as points arrive; returns the final summary table.

    A streaming aggregate keeps per-series counts, extremes, sums and the
    first and last closes in series order in its state store; late points
    simply update them.  Each micro-batch writes the series it changed.
    """
    work = work_dir_for(spark, "trend_summary_stream", work_dir)
    source = stream_table(spark, source_dir or tables_dir, "price_points", max_files_per_trigger)
    agg = series.trend_aggregates(live_points(source))
    changed = BatchFolder(spark, f"{work}/series_aggregates", agg.schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        changed.write(batch, batch_id)

    query = start_batches(agg, process, f"{work}/checkpoint", "trend_summary_stream", "update")
    run_to_end(query)
    final = series.finish_trend(changed.latest(SERIES))
    return write_parquet(final, f"{result_dir(work)}/trend_summary.parquet")


def forecast_next_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maintain next-close forecasts as points arrive; returns the final forecasts.

    Live points are kept by time bucket.  A micro-batch recomputes the bucket
    sums of only the (series, bucket) pairs it touched, so a late point shifts
    positions through the bucket offsets without rereading the series.
    """
    work = work_dir_for(spark, "forecast_next_stream", work_dir)
    source = stream_table(spark, source_dir or tables_dir, "price_points", max_files_per_trigger)
    row_cols = [*SERIES, "ts", "ingested_at", "close", "volume"]
    rows_schema = live_points(_empty(spark, "price_points")).select(
        *row_cols, time_bucket("ts", bucket_seconds).alias(BUCKET), day_number().alias("_day")
    ).schema
    rows = BatchFolder(spark, f"{work}/live_points", rows_schema, partition_by=["_day"])
    stats_schema = series.bucket_stats(_empty(spark, "price_points"), bucket_seconds).schema
    buckets = BatchFolder(spark, f"{work}/bucket_sums", stats_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        live = live_points(batch).select(
            *row_cols, time_bucket("ts", bucket_seconds).alias(BUCKET), day_number().alias("_day")
        )
        rows.write(live, batch_id)
        touched = live.select(*SERIES, BUCKET).distinct()
        days = distinct_values(live, "_day")
        so_far = (
            rows.read(before=batch_id + 1)
            .filter(F.col("_day").isin(days) if days else F.lit(False))
            .join(touched, [*SERIES, BUCKET], "left_semi")
        )
        buckets.write(series.bucket_stats(so_far.select(*row_cols), bucket_seconds), batch_id)

    run_to_end(start_batches(source, process, f"{work}/checkpoint", "forecast_next_stream"))
    final = series.forecast_from_buckets(buckets.latest([*SERIES, BUCKET]))
    return write_parquet(final, f"{result_dir(work)}/forecast_next.parquet")


def price_alerts_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold_pct: float = prices.DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Watch incoming prices and write an alert for each that is far from its series' last one.

    The last prices start from the stored points.  Each micro-batch writes its alerts
    and the new last prices of the series it touched; a later one reads only the
    parts of the state that hold its series.  Returns all alerts.
    """
    work = work_dir_for(spark, "price_alerts_stream", work_dir)
    start = prices.last_prices(read_table(spark, tables_dir, "price_points"))
    state_schema = start.select("*", asset_state_bucket().alias("_part")).schema
    last = BatchFolder(spark, f"{work}/last_prices", state_schema, partition_by=["_part"])
    alerts_schema = prices.price_alerts(start, _empty(spark, "point_batches")).schema
    alerts = BatchFolder(spark, f"{work}/price_alerts", alerts_schema)
    last.write(start.withColumn("_part", asset_state_bucket()), STORED_BATCH)

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = distinct_values(batch.select(asset_state_bucket().alias("_part")), "_part")
        known = last.read(before=batch_id).filter(F.col("_part").isin(parts) if parts else F.lit(False))
        known = known.join(batch.select(*SERIES).distinct(), SERIES, "left_semi")
        # Of the prices written for a series, the last has the latest time.
        known = known.groupBy(*SERIES).agg(F.max(F.struct("ts", "close")).alias("_p")).select(*SERIES, "_p.*")
        alerts.write(prices.price_alerts(known, batch, threshold_pct), batch_id)
        last.write(prices.next_last_prices(known, batch).withColumn("_part", asset_state_bucket()), batch_id)

    source = stream_table(spark, source_dir or tables_dir, "point_batches", max_files_per_trigger)
    run_to_end(start_batches(source, process, f"{work}/checkpoint", "price_alerts_stream"))
    return alerts.read().drop(BATCH)


def payload_stream_load(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    batch_time=params.BATCH_TIME,
) -> DataFrame:
    """The full load as two streams of landed payloads; returns per-table row counts.

    Snapshot micro-batches keep their valid entries and re-apply, for the
    assets they touch, every entry so far to the history read at the start.
    Chart micro-batches append their points with first-arrival-wins against
    the stored keys and those added earlier.  Providers are registered once.
    Quarantined payloads and rejected entries are written per micro-batch.
    """
    work = work_dir_for(spark, "payload_stream_load", work_dir)
    inputs = source_dir or tables_dir
    stored = {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}
    versions, stored_points = stored["asset_versions"], stored["price_points"]

    new_providers = providers.source_register(
        stored["providers"], read_table(spark, inputs, "provider_requests"), batch_time
    )
    empty_snap, empty_chart = _empty(spark, "snapshot_payloads"), _empty(spark, "chart_payloads")
    rejects_schema = ingest.snapshot_entries_rejected(empty_snap).schema
    quarantine_schema = ingest.landed_payloads_quarantine(empty_snap, empty_chart).schema
    late_schema = history.asset_changes_rejected(versions, _empty(spark, "asset_changes")).schema
    entries_schema = ingest.snapshot_entries(empty_snap).select("*", asset_state_bucket().alias("_part")).schema
    entries = BatchFolder(spark, f"{work}/snapshot_entries", entries_schema, partition_by=["_part"])
    entry_rejects = BatchFolder(spark, f"{work}/snapshot_entries_rejected", rejects_schema)
    hist = BatchFolder(spark, f"{work}/asset_history", ASSET_VERSIONS)
    late = BatchFolder(spark, f"{work}/asset_changes_rejected", late_schema)
    snap_quarantine = BatchFolder(spark, f"{work}/quarantine_snapshots", quarantine_schema)
    chart_quarantine = BatchFolder(spark, f"{work}/quarantine_charts", quarantine_schema)

    def process_snapshots(batch: DataFrame, batch_id: int) -> None:
        found = ingest.snapshot_entries(batch)
        valid = found.filter(F.col("reason").isNull()).withColumn("_part", asset_state_bucket())
        entries.write(valid, batch_id)
        parts = distinct_values(valid, "_part")
        entry_rejects.write(ingest.snapshot_entries_rejected(batch), batch_id)
        snap_quarantine.write(ingest.landed_payloads_quarantine(batch, empty_chart), batch_id)
        touched = found.filter(F.col("reason").isNull()).select("asset_id").distinct()
        so_far = (
            entries.read(before=batch_id + 1)
            .filter(F.col("_part").isin(parts) if parts else F.lit(False))
            .join(touched, "asset_id", "left_semi")
            .drop(BATCH, "_part")
        )
        changes = ingest.changes_from_entries(so_far)
        base = versions.join(touched, "asset_id", "left_semi")
        hist.write(history.asset_changes_apply(base, changes), batch_id)
        late.write(history.asset_changes_rejected(base, changes), batch_id)

    chart_schema = points.points_append(stored_points, _chart_batch(empty_chart), batch_time, "_arrival").select(
        "*", day_number().alias("_day")
    ).schema
    added = BatchFolder(spark, f"{work}/price_points_added", chart_schema, partition_by=["_day"])

    def process_charts(batch: DataFrame, batch_id: int) -> None:
        chart_batch = _chart_batch(batch)
        known = stored_points.select(*KEY).unionByName(_added_near(added, chart_batch, batch_id))
        out = points.points_append(known, chart_batch, batch_time, "_arrival")
        added.write(out.withColumn("_day", day_number()), batch_id)
        chart_quarantine.write(ingest.landed_payloads_quarantine(empty_snap, batch), batch_id)

    snaps = stream_table(spark, inputs, "snapshot_payloads", max_files_per_trigger)
    charts = stream_table(spark, inputs, "chart_payloads", max_files_per_trigger)
    # The two streams keep separate state, so they run side by side.
    running = [
        start_batches(snaps, process_snapshots, f"{work}/checkpoint_snapshots", "snapshot_payloads"),
        start_batches(charts, process_charts, f"{work}/checkpoint_charts", "chart_payloads"),
    ]
    for query in running:
        run_to_end(query)

    final = {
        "providers": new_providers,
        "asset_versions": _merge_history(versions, hist),
        "price_points": stored_points.select(*points.POINT_COLUMNS).unionByName(
            added.read().select(*points.POINT_COLUMNS)
        ),
    }
    out = result_dir(work)
    written = {
        name: write_parquet(df, f"{out}/{name}.parquet") for name, df in final.items()
    }
    quarantine = snap_quarantine.read().unionByName(chart_quarantine.read()).drop(BATCH)
    write_parquet(quarantine.dropDuplicates(["source_table", "seq"]), f"{out}/landed_payloads_quarantine.parquet")
    write_parquet(entry_rejects.read().drop(BATCH).dropDuplicates(["seq", "pos"]), f"{out}/snapshot_entries_rejected.parquet")
    write_parquet(late.latest(["asset_id"]).dropDuplicates(["seq"]), f"{out}/asset_changes_rejected.parquet")
    return _row_counts(stored, written)


def _chart_batch(charts: DataFrame) -> DataFrame:
    return ingest.chart_ingest(charts).select(
        *KEY, "close", "volume", "seq", F.struct("seq", "pos").alias("_arrival")
    )
