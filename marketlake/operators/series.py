"""Price series reads and analytics over every series in one job.

A series is the live points of one (asset_id, data_source_id) in series order
(see :mod:`marketlake.functions.series`).

* ``trend_summary`` is a plain grouped aggregate: ``min_by``/``max_by`` on the
  order key give the first and last close without sorting, and partial
  aggregation runs before the shuffle, so a hot series costs no more than any
  other.
* ``forecast_next`` fits close on row position.  Positions come from
  time buckets (:mod:`marketlake.functions.ranking`), so no series is sorted
  in one task; the least-squares sums are combined from per-bucket sums.
* ``series_load`` / ``series_range`` give every live point its position.
* ``series_daily_bars`` rolls points up to daily open/high/low/close bars, and
  ``points_gap_report`` lists long stretches without points in each feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ordered import with_next, with_previous
from marketlake.functions.ranking import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    LOCAL_POS,
    OFFSET,
    bucket_offsets,
    with_local_positions,
    with_positions,
)
from marketlake.functions.series import live_points, order_columns, order_key, within
from marketlake.schemas import SERIES_KEY

KEYS = list(SERIES_KEY)

TREND_COLUMNS = [
    "asset_id",
    "data_source_id",
    "period_start",
    "period_end",
    "min_close",
    "max_close",
    "avg_close",
    "pct_change",
    "direction",
]

FORECAST_COLUMNS = [
    "asset_id",
    "data_source_id",
    "method",
    "points_used",
    "last_close",
    "predicted_next_close",
]

# Name of the forecast method, reported in every forecast row.  The fit uses
# every live point of the series, not only recent ones, and ignores time gaps:
# only positions count.  It is a naive trend line, not investment advice.
FORECAST_METHOD = "linear_regression_on_recent_closes"

TREND_MIN_POINTS = 2
FORECAST_MIN_POINTS = 5


def finish_trend(agg: DataFrame, with_forecast: bool = False) -> DataFrame:
    """From per-series aggregates (_n, _n_close, _first, _last, …) to trend rows.

    With ``with_forecast``, also the three forecast columns, null where the
    series cannot be forecast.
    """
    change = F.try_divide(F.col("_last") - F.col("_first"), F.col("_first")) * F.lit(100.0)
    cols = [
        F.col("asset_id"),
        F.col("data_source_id"),
        F.col("period_start"),
        F.col("period_end"),
        F.round("_min", 6).alias("min_close"),
        F.round("_max", 6).alias("max_close"),
        F.round("_avg", 6).alias("avg_close"),
        F.round("_change", 4).alias("pct_change"),
        F.when(F.col("_change") > 0, F.lit("up"))
        .when(F.col("_change") < 0, F.lit("down"))
        .otherwise(F.lit("flat"))
        .alias("direction"),
    ]
    if with_forecast:
        fc = _forecastable()
        cols += [
            F.when(fc, F.col("_n").cast("long")).alias("points_used"),
            F.when(fc, F.round("_last", 6)).alias("last_close"),
            F.when(fc, F.round("_predicted", 6)).alias("predicted_next_close"),
        ]
    return (
        agg.filter((F.col("_n") >= TREND_MIN_POINTS) & (F.col("_n_close") >= 1))
        .withColumn("_change", change)
        .select(*cols)
    )


def trend_summary(points: DataFrame, start=None, end=None) -> DataFrame:
    """Per series: period, min/max/mean close, first-to-last % change, direction.

    Uses the live points with ``start <= ts <= end`` (each bound optional).  A
    series needs at least two such points and one non-null close.  The change
    is ``(last - first) / first * 100`` on the first and last rows' closes,
    null if either is null or first is 0; direction follows its sign.
    """
    return finish_trend(trend_aggregates(live_points(points).filter(within("ts", start, end))))


def trend_aggregates(live: DataFrame) -> DataFrame:
    """Mergeable per-series aggregates of live points; also a streaming aggregate."""
    key = order_key()
    return live.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("close").alias("_n_close"),
        F.min("ts").alias("period_start"),
        F.max("ts").alias("period_end"),
        F.min("close").alias("_min"),
        F.max("close").alias("_max"),
        F.avg("close").alias("_avg"),
        F.min_by("close", key).alias("_first"),
        F.max_by("close", key).alias("_last"),
    )


def bucket_stats(live: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per (series, time bucket) sums for the trend and the position fit."""
    local = with_local_positions(live, KEYS, "ts", order_columns(), bucket_seconds)
    key = order_key()
    return local.groupBy(*KEYS, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("close").alias("_n_close"),
        F.sum("close").alias("_sum_y"),
        F.sum(F.col(LOCAL_POS) * F.col("close")).alias("_sum_ly"),
        F.min("ts").alias("_ts_min"),
        F.max("ts").alias("_ts_max"),
        F.min("close").alias("_min"),
        F.max("close").alias("_max"),
        F.min_by("close", key).alias("_first"),
        F.max_by("close", key).alias("_last"),
    )


def forecast_from_buckets(buckets: DataFrame) -> DataFrame:
    """Forecast rows from :func:`bucket_stats` output (one row per series and bucket)."""
    return _fit(_series_stats(buckets)).filter(_forecastable()).select(*_forecast_columns())


def _series_stats(buckets: DataFrame) -> DataFrame:
    """Combine bucket sums into per-series sums, with Σ(x·y) over global positions."""
    with_off = bucket_offsets(buckets, KEYS, "_n")
    return with_off.groupBy(*KEYS).agg(
        F.sum("_n").alias("_n"),
        F.sum("_n_close").alias("_n_close"),
        F.sum("_sum_y").alias("_sum_y"),
        F.sum(F.col(OFFSET) * F.col("_sum_y") + F.col("_sum_ly")).alias("_sum_xy"),
        F.min("_ts_min").alias("period_start"),
        F.max("_ts_max").alias("period_end"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.min_by("_first", BUCKET).alias("_first"),
        F.max_by("_last", BUCKET).alias("_last"),
    )


def _fit(stats: DataFrame) -> DataFrame:
    """Least-squares line of close on position x = 0..n-1, evaluated at x = n.

    With x̄ = (n-1)/2 and Σ(x-x̄)² = n(n²-1)/12 known exactly, the slope is
    (Σxy - x̄Σy) / Σ(x-x̄)² and the prediction ȳ + slope·(n - x̄).
    """
    n = F.col("_n").cast("double")
    mean_x = (n - 1.0) / 2.0
    sxx = n * (n * n - 1.0) / 12.0
    slope = (F.col("_sum_xy") - mean_x * F.col("_sum_y")) / sxx
    predicted = F.col("_sum_y") / n + slope * (n - mean_x)
    return stats.withColumn("_predicted", predicted)


def _forecast_columns() -> list[Column]:
    return [
        F.col("asset_id"),
        F.col("data_source_id"),
        F.lit(FORECAST_METHOD).alias("method"),
        F.col("_n").cast("long").alias("points_used"),
        F.round("_last", 6).alias("last_close"),
        F.round("_predicted", 6).alias("predicted_next_close"),
    ]


def _forecastable() -> Column:
    return (F.col("_n") >= FORECAST_MIN_POINTS) & (F.col("_n_close") == F.col("_n"))


def forecast_next(
    points: DataFrame, start=None, end=None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per series with at least five live points, all with a close: next-close forecast.

    Fits ``close = a + b·x`` by ordinary least squares on position x in series
    order and predicts ``a + b·n``.  Only live points with
    ``start <= ts <= end`` count (bounds optional).
    """
    live = live_points(points).filter(within("ts", start, end))
    return forecast_from_buckets(bucket_stats(live, bucket_seconds))


def series_report(points: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trend summary plus next-close forecast per series, from one pass.

    One row per trend_summary row; points_used, last_close and
    predicted_next_close are null where no forecast exists.  Both come from the
    same bucket sums, so the points are shuffled once.
    """
    stats = _fit(_series_stats(bucket_stats(live_points(points), bucket_seconds)))
    stats = stats.withColumn("_avg", F.col("_sum_y") / F.col("_n_close"))
    return finish_trend(stats, with_forecast=True)


def compare_assets(pairs: DataFrame, trend: DataFrame) -> DataFrame:
    """Side-by-side trend summaries for each requested pair on one provider.

    ``trend`` is the output of :func:`trend_summary`.  ``asset_a`` and
    ``asset_b`` are structs of its nine columns, null where the series has no
    summary.  Nothing is aligned in time and no difference is computed.
    """
    sides = trend.select(
        F.col("asset_id").alias("_asset"),
        F.col("data_source_id").alias("_source"),
        F.struct(*TREND_COLUMNS).alias("_trend"),
    )
    a = sides.withColumnRenamed("_trend", "asset_a").withColumnRenamed("_asset", "_a").withColumnRenamed("_source", "_sa")
    b = sides.withColumnRenamed("_trend", "asset_b").withColumnRenamed("_asset", "_b").withColumnRenamed("_source", "_sb")
    out = pairs.join(
        a, (pairs["asset_id_a"] == a["_a"]) & (pairs["data_source_id"] == a["_sa"]), "left"
    )
    out = out.join(b, (out["asset_id_b"] == b["_b"]) & (out["data_source_id"] == b["_sb"]), "left")
    return out.select("pair_id", "data_source_id", "asset_a", "asset_b")


def listed_trend_summary(trend: DataFrame, listed: DataFrame) -> DataFrame:
    """Trend rows of instruments listed now, with their current symbol and class.

    ``listed`` is the output of :func:`marketlake.operators.assets.assets_list`.
    """
    return trend.join(listed.select("asset_id", "symbol", "instrument_class"), "asset_id").select(
        *TREND_COLUMNS, "symbol", "instrument_class"
    )


def series_latest_point(points: DataFrame) -> DataFrame:
    """The newest live point of every series (a null close is returned as it is)."""
    latest = F.max_by(F.struct("ts", "close", "volume", "ingested_at"), order_key())
    return (
        live_points(points)
        .groupBy(*KEYS)
        .agg(latest.alias("_p"))
        .select(*KEYS, "_p.ts", "_p.close", "_p.volume", "_p.ingested_at")
    )


def series_catalog(points: DataFrame) -> DataFrame:
    """Per series: live and retracted point counts, live time span, last ingestion."""
    live = ~F.col("is_deleted")
    return points.groupBy(*KEYS).agg(
        F.count(F.when(live, F.lit(1))).alias("live_points"),
        F.count(F.when(~live, F.lit(1))).alias("retracted_points"),
        F.min(F.when(live, F.col("ts"))).alias("first_ts"),
        F.max(F.when(live, F.col("ts"))).alias("last_ts"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def series_range(
    points: DataFrame, start=None, end=None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Live points with ``start <= ts <= end`` and their 0-based position in series order."""
    live = live_points(points).filter(within("ts", start, end))
    ranked = with_positions(live, KEYS, "ts", order_columns(), "pos", bucket_seconds)
    return ranked.select(*KEYS, "ts", "close", "volume", "ingested_at", "pos")


def series_load(points: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """All live points with their position: the input of the trend and forecast jobs."""
    return series_range(points, None, None, bucket_seconds)




def series_daily_bars(points: DataFrame) -> DataFrame:
    """Daily open/high/low/close bars of every series (UTC days).

    Per (asset_id, data_source_id, day) over live points: open and close are
    the closes of the day's first and last rows in series order (null if that
    close is null), high and low the extreme non-null closes, volume the sum of
    non-null volumes, n_points the row count.  The key includes the day, so a
    hot series spreads over its days, and partial aggregation runs before the
    shuffle.
    """
    key = order_key()
    return (
        live_points(points)
        .withColumn("day", F.to_date("ts"))
        .groupBy(*KEYS, "day")
        .agg(
            F.min_by("close", key).alias("open"),
            F.max("close").alias("high"),
            F.min("close").alias("low"),
            F.max_by("close", key).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_points"),
        )
    )


# Gaps longer than this between consecutive live points are reported: three days.
DEFAULT_MIN_GAP_SECONDS = 3 * 86_400


def points_gap_report(points: DataFrame, min_gap_seconds: int = DEFAULT_MIN_GAP_SECONDS) -> DataFrame:
    """Stretches without live points longer than ``min_gap_seconds``, per series.

    One row per pair of consecutive distinct live timestamps of a series more
    than ``min_gap_seconds`` apart: gap_start, gap_end and gap_seconds.  The
    next timestamp comes from per-day windows carried across days
    (:mod:`marketlake.functions.ordered`), so a hot series is not sorted in one task.
    """
    stamps = (
        live_points(points)
        .select(*KEYS, "ts")
        .distinct()
        .withColumn("_day", F.floor(F.unix_micros("ts") / F.lit(86_400 * 1_000_000)).cast("long"))
    )
    paired = with_next(stamps, KEYS, "_day", ["ts"], ["ts"], "_next_")
    gap = F.unix_micros("_next_ts") - F.unix_micros("ts")
    return paired.filter(F.col("_next_ts").isNotNull() & (gap > F.lit(int(min_gap_seconds) * 1_000_000))).select(
        *KEYS,
        F.col("ts").alias("gap_start"),
        F.col("_next_ts").alias("gap_end"),
        (gap / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


def series_daily_returns(points: DataFrame) -> DataFrame:
    """Day-over-day return of every series' daily close.

    One row per daily bar (see :func:`series_daily_bars`) that has an earlier
    bar in its series: day, close, prev_day and prev_close (the nearest earlier
    day with a bar) and daily_return = close / prev_close - 1, null when
    either close is null or prev_close is 0.  The previous bar comes from
    monthly buckets carried across months, not a window over the series.
    """
    bars = series_daily_bars(points).select(
        *KEYS,
        "day",
        "close",
        F.date_trunc("month", F.col("day").cast("timestamp")).alias("_month"),
    )
    paired = with_previous(bars, KEYS, "_month", ["day"], ["day", "close"], "_prev_")
    ret = F.try_divide(F.col("close"), F.col("_prev_close")) - F.lit(1.0)
    return paired.filter(F.col("_prev_day").isNotNull()).select(
        *KEYS,
        "day",
        "close",
        F.col("_prev_day").alias("prev_day"),
        F.col("_prev_close").alias("prev_close"),
        F.when(F.col("_prev_close") != 0, ret).alias("daily_return"),
    )


# Calendar days over which volatility is measured.
DEFAULT_WINDOW_DAYS = 30


def day_closes(points: DataFrame) -> DataFrame:
    """(asset_id, data_source_id, day, close): the last finite live close of each series and UTC day."""
    finite = live_points(points).filter(F.abs("close") < float("inf"))
    last = F.max_by("close", F.struct("ts", "ingested_at", "close"))
    return finite.groupBy(*KEYS, F.to_date("ts").alias("day")).agg(last.alias("close"))


def day_returns(points: DataFrame) -> DataFrame:
    """(asset_id, data_source_id, day, return_pct) for each series and day with a close.

    A return compares with the nearest earlier day that has a close; it is null
    without one or if that close is 0.  The windows run over one row per day, so a
    series with very many points costs no more than any other.
    """
    before = F.lag("close").over(Window.partitionBy(*KEYS).orderBy("day"))
    return day_closes(points).select(*KEYS, "day", (F.try_divide(F.col("close") - before, before) * 100).alias("return_pct"))


def series_volatility(points: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Standard deviation of daily returns, in percent, over the ``window_days`` days up to each day.

    One row per series and day with a close, see :func:`day_returns`.
    ``volatility_pct`` is null with fewer than two returns.
    """
    trailing = Window.partitionBy(*KEYS).orderBy(F.unix_date("day")).rangeBetween(1 - window_days, Window.currentRow)
    return day_returns(points).select(
        *KEYS,
        "day",
        F.count("return_pct").over(trailing).alias("n_returns"),
        F.round(F.stddev_samp("return_pct").over(trailing), 4).alias("volatility_pct"),
    )


def provider_close_spread(points: DataFrame) -> DataFrame:
    """How far providers disagree on an instrument's close, per UTC day that several of them price.

    ``spread_pct`` is relative to the lowest close and null unless that is above
    0.  Among providers with the same close the first id in code point order is named.
    """
    lowest, highest = F.col("min_close"), F.col("max_close")
    return (
        day_closes(points)
        .groupBy("asset_id", "day")
        .agg(
            F.count(F.lit(1)).alias("providers"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min(F.struct("close", "data_source_id"))["data_source_id"].alias("lowest_source"),
            F.min(F.struct(-F.col("close"), "data_source_id"))["data_source_id"].alias("highest_source"),
        )
        .filter(F.col("providers") >= 2)
        .withColumn("spread_pct", F.when(lowest > 0, F.round((highest - lowest) / lowest * 100, 4)))
    )
