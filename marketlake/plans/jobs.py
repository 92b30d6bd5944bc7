"""Jobs over whole tables: each takes (spark, tables_dir, ...) and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per table.  Read-only reports
return their result lazily.  Jobs whose purpose is to write a table write it
under ``out_dir`` (a new folder under the session's checkpoint folder when not
given) and return it read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import assets, history, ingest, points, prices, providers, series, studies
from marketlake.plans import params
from marketlake.plans.io import (
    append_parquet,
    is_file,
    output_dir,
    read_if_written,
    same_folder,
    write_json_lines,
    write_parquet,
)
from marketlake.session import new_work_dir
from marketlake.sources.tables import read_growing_table, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- series analytics


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend summary of every price series over all its live points."""
    return series.trend_summary(_t(spark, tables_dir, "price_points"))


def trend_summary_range(
    spark: SparkSession, tables_dir: str, start=params.WINDOW_START, end=params.WINDOW_END
) -> DataFrame:
    """Trend summary of every series over the live points with start <= ts <= end."""
    return series.trend_summary(_t(spark, tables_dir, "price_points"), start, end)


def forecast_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear next-close forecast of every series with five or more live points."""
    return series.forecast_next(_t(spark, tables_dir, "price_points"))


def forecast_next_range(
    spark: SparkSession, tables_dir: str, start=params.WINDOW_START, end=params.WINDOW_END
) -> DataFrame:
    """Next-close forecast from the live points inside an inclusive window."""
    return series.forecast_next(_t(spark, tables_dir, "price_points"), start, end)


def series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend summary and forecast side by side, one row per summarised series."""
    return series.series_report(_t(spark, tables_dir, "price_points"))


def compare_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-by-side trend summaries for every requested pair of instruments."""
    trend = series.trend_summary(_t(spark, tables_dir, "price_points"))
    return series.compare_assets(_t(spark, tables_dir, "asset_pairs"), trend)


def listed_trend_summary(spark: SparkSession, tables_dir: str, instrument_class=None) -> DataFrame:
    """Trend summaries of the instruments listed now, with symbol and class."""
    trend = series.trend_summary(_t(spark, tables_dir, "price_points"))
    listed = assets.assets_list(_t(spark, tables_dir, "asset_versions"), instrument_class)
    return series.listed_trend_summary(trend, listed)


def series_latest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest live point of every series."""
    return series.series_latest_point(_t(spark, tables_dir, "price_points"))


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of series: live and retracted counts, span, last ingestion."""
    return series.series_catalog(_t(spark, tables_dir, "price_points"))


def series_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live point with its position in its series."""
    return series.series_load(_t(spark, tables_dir, "price_points"))


def series_range(
    spark: SparkSession, tables_dir: str, start=params.WINDOW_START, end=params.WINDOW_END
) -> DataFrame:
    """Live points inside an inclusive time range, with their positions."""
    return series.series_range(_t(spark, tables_dir, "price_points"), start, end)


def series_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open/high/low/close bars of every series."""
    return series.series_daily_bars(_t(spark, tables_dir, "price_points"))


def series_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day returns of every series' daily close."""
    return series.series_daily_returns(_t(spark, tables_dir, "price_points"))


def series_volatility(
    spark: SparkSession, tables_dir: str, window_days: int = series.DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Standard deviation of every series' daily returns over a trailing window of days."""
    return series.series_volatility(_t(spark, tables_dir, "price_points"), window_days)


def provider_close_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far providers disagree on each instrument's daily close."""
    return series.provider_close_spread(_t(spark, tables_dir, "price_points"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that the next-close forecast would have made on each series' own history."""
    return studies.forecast_backtest(_t(spark, tables_dir, "price_points"))


def price_spikes(
    spark: SparkSession, tables_dir: str, span: int = studies.DEFAULT_SPAN, factor: float = studies.DEFAULT_FACTOR
) -> DataFrame:
    """Live prices far out of line with their neighbours in the series."""
    return studies.price_spikes(_t(spark, tables_dir, "price_points"), span, factor)


def pair_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of each requested pair of instruments move together."""
    return studies.pair_return_correlation(_t(spark, tables_dir, "asset_pairs"), _t(spark, tables_dir, "price_points"))


def class_daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily index of returns per provider and instrument class, by the class and size of the day."""
    return studies.class_daily_index(_t(spark, tables_dir, "price_points"), _t(spark, tables_dir, "asset_versions"))


def points_gap_report(
    spark: SparkSession, tables_dir: str, min_gap_seconds: int = series.DEFAULT_MIN_GAP_SECONDS
) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` without live points, per series."""
    return series.points_gap_report(_t(spark, tables_dir, "price_points"), min_gap_seconds)


# ---------------------------------------------------------------- asset history reads


def assets_list(spark: SparkSession, tables_dir: str, instrument_class=None) -> DataFrame:
    """Instruments that exist now, optionally of one class."""
    return assets.assets_list(_t(spark, tables_dir, "asset_versions"), instrument_class)


def assets_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments whose current version is a tombstone."""
    return assets.assets_deleted(_t(spark, tables_dir, "asset_versions"))


def asset_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's open version, tombstones included."""
    return assets.asset_current_version(_t(spark, tables_dir, "asset_versions"))


def asset_version_as_of(spark: SparkSession, tables_dir: str, at=params.AS_OF) -> DataFrame:
    """Point-in-time snapshot of the whole dimension, tombstones included."""
    return assets.asset_version_as_of(_t(spark, tables_dir, "asset_versions"), at)


def asset_get(spark: SparkSession, tables_dir: str, at=params.AS_OF) -> DataFrame:
    """Visible assets at ``at`` (current ones when ``at`` is None), deleted ones hidden."""
    return assets.asset_get(_t(spark, tables_dir, "asset_versions"), at)


def class_snapshot_counts(spark: SparkSession, tables_dir: str, at=params.AS_OF) -> DataFrame:
    """Live and deleted asset counts per instrument class at ``at``."""
    return assets.class_snapshot_counts(_t(spark, tables_dir, "asset_versions"), at)


def asset_versions_since(spark: SparkSession, tables_dir: str, since=params.FEED_SINCE) -> DataFrame:
    """Versions that started or ended at or after ``since``."""
    return assets.asset_versions_since(_t(spark, tables_dir, "asset_versions"), since)


def asset_changes_between(
    spark: SparkSession, tables_dir: str, t1=params.CHANGES_FROM, t2=params.CHANGES_TO
) -> DataFrame:
    """Instruments added, removed or changed between two instants."""
    return assets.asset_changes_between(_t(spark, tables_dir, "asset_versions"), t1, t2)


def attribute_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute values of every live version with their validity intervals."""
    return assets.attribute_timeline(_t(spark, tables_dir, "asset_versions"))


def assets_as_of_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every probe with the visible asset version at its time."""
    return assets.assets_as_of_join(
        _t(spark, tables_dir, "asof_probes"), _t(spark, tables_dir, "asset_versions")
    )


def prices_as_of_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every probe with the newest price that had reached the warehouse by its time."""
    return prices.prices_as_of_join(_t(spark, tables_dir, "asof_probes"), _t(spark, tables_dir, "price_points"))


def points_with_asset_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live price point with the asset version visible at its time."""
    return assets.points_with_asset_version(
        _t(spark, tables_dir, "price_points"), _t(spark, tables_dir, "asset_versions")
    )


def asset_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History profile of every instrument."""
    return history.asset_history_stats(_t(spark, tables_dir, "asset_versions"))


def asset_live_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal intervals during which each instrument existed."""
    return history.asset_live_intervals(_t(spark, tables_dir, "asset_versions"))


def attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and attribute key, each value change between consecutive live versions."""
    return history.attribute_changes(_t(spark, tables_dir, "asset_versions"))


def asset_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report: every version breaking a history invariant."""
    return history.asset_history_check(_t(spark, tables_dir, "asset_versions"))


def export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the asset history as JSON lines; returns (asset_id, version_no, json_text).

    Writes ``<out>/asset_versions.jsonl/`` (text files, one object per line)
    and ``<out>/export.parquet`` (the keyed rows).
    """
    out = output_dir(spark, "export_json", out_dir, tables_dir)
    rows = history.export_json(_t(spark, tables_dir, "asset_versions"))
    written = write_parquet(rows, f"{out}/export.parquet")
    write_json_lines(written, "json_text", f"{out}/asset_versions.jsonl")
    return written


# ---------------------------------------------------------------- asset history writes


def asset_changes_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming changes that cannot be applied, with the reason."""
    return history.asset_changes_rejected(
        _t(spark, tables_dir, "asset_versions"), _t(spark, tables_dir, "asset_changes")
    )


def asset_changes_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change log to the stored history; write the new table and the rejects."""
    out = output_dir(spark, "asset_changes_apply", out_dir, tables_dir)
    versions = _t(spark, tables_dir, "asset_versions")
    changes = _t(spark, tables_dir, "asset_changes")
    write_parquet(history.asset_changes_rejected(versions, changes), f"{out}/asset_changes_rejected.parquet")
    return write_parquet(
        history.asset_changes_apply(versions, changes),
        f"{out}/asset_versions.parquet",
        ["asset_id", "version_no"],
    )


def late_changes_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change log, late changes included, and write the new history.

    Changes with an unknown operation are written aside.
    """
    out = output_dir(spark, "late_changes_backfill", out_dir, tables_dir)
    versions = _t(spark, tables_dir, "asset_versions")
    changes = _t(spark, tables_dir, "asset_changes")
    aside = history.asset_changes_rejected(versions, changes).filter(F.col("reason") == "bad_op")
    write_parquet(aside, f"{out}/asset_changes_rejected.parquet")
    table = history.late_changes_backfill(versions, changes)
    return write_parquet(table, f"{out}/asset_versions.parquet", ["asset_id", "version_no"])


def asset_history_rebuild(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole history from the change log alone and write it."""
    out = output_dir(spark, "asset_history_rebuild", out_dir, tables_dir)
    rebuilt = history.asset_history_rebuild(_t(spark, tables_dir, "asset_changes"), spark)
    return write_parquet(rebuilt, f"{out}/asset_versions.parquet", ["asset_id", "version_no"])


def asset_history_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the stored history into one gapless sequence per asset and write it."""
    out = output_dir(spark, "asset_history_repair", out_dir, tables_dir)
    repaired = history.asset_history_repair(_t(spark, tables_dir, "asset_versions"))
    return write_parquet(repaired, f"{out}/asset_versions.parquet", ["asset_id", "version_no"])


# ---------------------------------------------------------------- providers


def sources_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered provider."""
    return providers.sources_list(_t(spark, tables_dir, "providers"))


def source_get(spark: SparkSession, tables_dir: str, data_source_id=params.SOURCE_ID) -> DataFrame:
    """One provider's record."""
    return providers.source_get(_t(spark, tables_dir, "providers"), data_source_id)


def source_register(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_time=params.BATCH_TIME
) -> DataFrame:
    """Register new providers from the requests and write the providers table."""
    out = output_dir(spark, "source_register", out_dir, tables_dir)
    table = providers.source_register(
        _t(spark, tables_dir, "providers"), _t(spark, tables_dir, "provider_requests"), batch_time
    )
    return write_parquet(table.coalesce(1), f"{out}/providers.parquet")


def source_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provenance overview per provider."""
    return providers.source_activity(
        _t(spark, tables_dir, "providers"),
        _t(spark, tables_dir, "price_points"),
        _t(spark, tables_dir, "asset_versions"),
    )


# ---------------------------------------------------------------- points


def points_append(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_time=params.BATCH_TIME
) -> DataFrame:
    """Append the new point batch: writes only the added rows, and the null-key rows aside.

    Added rows become new files of ``<out>/price_points.parquet``, which may be
    the stored table itself.  Files already there are never rewritten, and their
    keys count as stored, so a repeated batch adds nothing.  Returns the added
    rows.

    A table stored as one file cannot take new ones: the job then ends with an error
    before it writes anything.
    """
    out = output_dir(spark, "points_append", out_dir)
    if is_file(spark, f"{out}/price_points.parquet"):
        raise ValueError(f"{out}/price_points.parquet is a single file; store the table as a folder to append to it")
    stored = _t(spark, tables_dir, "price_points")
    batch = read_growing_table(spark, [tables_dir], "point_batches")
    null_key = F.col("asset_id").isNull() | F.col("data_source_id").isNull() | F.col("ts").isNull()
    aside = batch.filter(null_key).dropDuplicates(["seq"])
    if out_dir:
        stored = stored.unionByName(read_if_written(spark, f"{out}/price_points.parquet", stored.schema))
        known = read_if_written(spark, f"{out}/null_key_points.parquet", batch.schema)
        aside = aside.join(known.select("seq"), "seq", "left_anti").select(*batch.columns)
    # Written to a folder of its own first: the append must not read what it adds.
    work = new_work_dir(spark, "points_append_rows")
    added = write_parquet(points.points_append(stored, batch, batch_time), f"{work}/added", ["asset_id", "data_source_id", "ts"])
    append_parquet(write_parquet(aside, f"{work}/aside"), f"{out}/null_key_points.parquet")
    append_parquet(added, f"{out}/price_points.parquet")
    return added


def series_measures(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_time=params.BATCH_TIME
) -> DataFrame:
    """Append the new point batch, then read every live point back with all measures.

    Measures that the batch has beside close and volume, such as ``market_cap``, are
    stored under their own names.  Points of files without one have null there, and a
    key stored before is never filled in.
    """
    out = output_dir(spark, "series_measures", out_dir)
    points_append(spark, tables_dir, out, batch_time)
    folders = [tables_dir] if same_folder(out, tables_dir) else [tables_dir, out]
    table = read_growing_table(spark, folders, "price_points").filter(~F.col("is_deleted"))
    keys = ["asset_id", "data_source_id", "ts", "ingested_at", "close", "volume"]
    return table.select(*keys, *[c for c in table.columns if c not in (*keys, "is_deleted", "seq")])


def consensus_series(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_time=params.BATCH_TIME
) -> DataFrame:
    """Write one agreed daily series per instrument, as points of a provider of its own."""
    out = output_dir(spark, "consensus_series", out_dir, tables_dir)
    agreed = prices.consensus_series(_t(spark, tables_dir, "price_points"), batch_time)
    written = write_parquet(agreed, f"{out}/price_points.parquet", ["asset_id", "ts"])
    return written.select("asset_id", "data_source_id", "ts", "close", "providers")


def points_append_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incoming point row the append does not add, with the reason."""
    return points.points_append_dropped(
        _t(spark, tables_dir, "price_points"), _t(spark, tables_dir, "point_batches")
    )


def points_retract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the retraction requests and write the new points table."""
    out = output_dir(spark, "points_retract", out_dir, tables_dir)
    table = points.points_retract(
        _t(spark, tables_dir, "price_points"), _t(spark, tables_dir, "retractions")
    )
    return write_parquet(table, f"{out}/price_points.parquet", ["asset_id", "data_source_id", "ts"])


def points_daily_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_time=params.BATCH_TIME
) -> DataFrame:
    """Append the point batch, apply retractions, write the next points table."""
    out = output_dir(spark, "points_daily_refresh", out_dir, tables_dir)
    table = points.points_daily_refresh(
        _t(spark, tables_dir, "price_points"),
        _t(spark, tables_dir, "point_batches"),
        _t(spark, tables_dir, "retractions"),
        batch_time,
    )
    return write_parquet(table, f"{out}/price_points.parquet", ["asset_id", "data_source_id", "ts"])


def price_points_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse the points to one row per key and write the compacted table."""
    out = output_dir(spark, "price_points_compact", out_dir, tables_dir)
    table = points.price_points_compact(_t(spark, tables_dir, "price_points"))
    return write_parquet(table, f"{out}/price_points.parquet", ["asset_id", "data_source_id", "ts"])


def price_restatements(spark: SparkSession, tables_dir: str, batch_time=params.BATCH_TIME) -> DataFrame:
    """Stored prices for which the new batch holds another, later close."""
    return points.price_restatements(
        _t(spark, tables_dir, "price_points"), _t(spark, tables_dir, "point_batches"), batch_time
    )


def points_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report: point keys held by more than one stored row."""
    return points.points_key_check(_t(spark, tables_dir, "price_points"))


def points_ingested_between(
    spark: SparkSession, tables_dir: str, lo=params.INGESTED_FROM, hi=params.INGESTED_TO
) -> DataFrame:
    """Points ingested in [lo, hi), for incremental downstream copies."""
    return points.points_ingested_between(_t(spark, tables_dir, "price_points"), lo, hi)


def provider_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion lag per provider and day of ingestion, with the count of late points."""
    return points.provider_freshness(_t(spark, tables_dir, "price_points"))


def points_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose provider is unregistered or whose asset has no version."""
    return points.points_orphans(
        _t(spark, tables_dir, "price_points"),
        _t(spark, tables_dir, "providers"),
        _t(spark, tables_dir, "asset_versions"),
    )


def nightly_update(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_time=params.BATCH_TIME
) -> DataFrame:
    """Apply all incoming asset changes, points and retractions; report every listed instrument's series.

    Writes the next ``asset_versions`` and ``price_points`` tables, and beside
    them the changes and points that could not be applied.  The report, trend and
    forecast with the current symbol and class, is computed from the new tables.
    """
    out = output_dir(spark, "nightly_update", out_dir, tables_dir)
    versions = asset_changes_apply(spark, tables_dir, out)
    write_parquet(points_append_dropped(spark, tables_dir), f"{out}/points_append_dropped.parquet")
    refreshed = points_daily_refresh(spark, tables_dir, out, batch_time)
    listed = assets.assets_list(versions).select("asset_id", "symbol", "instrument_class")
    report = series.series_report(refreshed)
    named = [c for c in report.columns if c not in ("asset_id", "data_source_id")]
    return report.join(listed, "asset_id").select("asset_id", "data_source_id", "symbol", "instrument_class", *named)


# ---------------------------------------------------------------- payloads


def landed_payloads_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payload rows whose body cannot be loaded; written to a quarantine folder."""
    out = output_dir(spark, "landed_payloads_quarantine", out_dir, tables_dir)
    rows = ingest.landed_payloads_quarantine(
        _t(spark, tables_dir, "snapshot_payloads"), _t(spark, tables_dir, "chart_payloads")
    )
    return write_parquet(rows, f"{out}/landed_payloads_quarantine.parquet")


def snapshot_entries_rejected(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot entries without a text id, symbol or name; written to a folder."""
    out = output_dir(spark, "snapshot_entries_rejected", out_dir, tables_dir)
    rows = ingest.snapshot_entries_rejected(_t(spark, tables_dir, "snapshot_payloads"))
    return write_parquet(rows, f"{out}/snapshot_entries_rejected.parquet")


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset upsert changes from the landed snapshots."""
    return ingest.snapshot_ingest(_t(spark, tables_dir, "snapshot_payloads"))


def chart_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price points flattened from the landed charts."""
    return ingest.chart_ingest(_t(spark, tables_dir, "chart_payloads"))
