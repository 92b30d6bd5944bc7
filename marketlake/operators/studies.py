"""Studies of price series: forecast errors, odd prices, co-movement and class indexes.

None of them puts a whole series into one task: windows run over time buckets or
over blocks of successive positions, and what a bucket needs from its neighbours
is carried or copied over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ordered import with_neighbours
from marketlake.functions.ranking import DEFAULT_BUCKET_SECONDS, with_positions
from marketlake.functions.series import live_points, order_columns
from marketlake.functions.temporal import with_visible_version
from marketlake.operators.assets import NUMBER_PATTERN
from marketlake.operators.series import FORECAST_MIN_POINTS, KEYS, day_closes, day_returns

# Neighbours on either side that a price is compared with, and how far off it may be.
DEFAULT_SPAN, DEFAULT_FACTOR = 5, 2.0

# Successive points of a series that are compared in one task.
BLOCK_POINTS = 50_000


def forecast_backtest(points: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """How far the next-close forecast would have missed each later close of its series.

    For every position from the fifth on, the line is fitted to the closes before it
    alone, from running sums that are carried across days.  ``naive_mean_abs_error`` is
    the error of repeating the last close.  Only the points before a series' first null
    close count; series without a forecast are left out.
    """
    ranked = with_positions(live_points(points), KEYS, "ts", order_columns(), "pos", bucket_seconds)
    rows = ranked.select(
        *KEYS,
        F.floor(F.unix_micros("ts") / 86_400_000_000).alias("day"),
        "pos",
        "close",
        (F.col("pos") * F.col("close")).alias("moment"),
        F.col("close").isNull().cast("long").alias("missing"),
    )
    sums = ["close", "moment", "missing"]
    runs = with_neighbours(rows, KEYS, "day", ["pos"], previous=["close"], running_sums=sums)
    # The line through positions 0 to n - 1, at n.
    n, close = F.col("pos").cast("double"), F.col("close")
    total, moment = F.col("_sum_close") - close, F.col("_sum_moment") - F.col("moment")
    slope = (moment - (n - 1) / 2 * total) / (n * (n * n - 1) / 12)
    forecast = total / n + slope * (n + 1) / 2
    tested = runs.filter((F.col("_sum_missing") == 0) & (F.col("pos") >= FORECAST_MIN_POINTS))
    return tested.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.round(F.avg(F.abs(forecast - close)), 6).alias("mean_abs_error"),
        F.round(F.avg(F.abs(F.col("_prev_close") - close)), 6).alias("naive_mean_abs_error"),
    )


def price_spikes(
    points: DataFrame, span: int = DEFAULT_SPAN, factor: float = DEFAULT_FACTOR, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Live prices below the median of their neighbours by ``factor``, or above it.

    Neighbours are the ``span`` prices before and after in series order; points without
    a close are skipped, and where the median is not above 0 nothing is reported.  A
    series is cut into blocks of successive points, each of which also gets the nearest
    points of the blocks beside it.
    """
    if block_points < span:
        raise ValueError("a block must hold all neighbours of a point on one side")
    priced = live_points(points).filter(F.col("close").isNotNull())
    ranked = with_positions(priced, KEYS, "ts", order_columns(), "pos").select(*KEYS, "ts", "ingested_at", "close", "pos")
    block, place = F.floor(F.col("pos") / block_points), F.col("pos") % block_points
    near = F.array_compact(
        F.array(block, F.when(place < span, block - 1), F.when(place >= block_points - span, block + 1))
    )
    lent = ranked.withColumn("_own", block).withColumn("_block", F.explode(near))
    around = Window.partitionBy(*KEYS, "_block").orderBy("pos")
    closes = F.array_sort(
        F.concat(
            F.collect_list("close").over(around.rowsBetween(-span, -1)),
            F.collect_list("close").over(around.rowsBetween(1, span)),
        )
    )
    middle = (F.size("_closes") - 1) / 2
    median = (F.get("_closes", F.floor(middle).cast("int")) + F.get("_closes", F.ceil(middle).cast("int"))) / 2
    found = lent.withColumn("_closes", closes).filter("_own = _block").withColumn("neighbour_median", median)
    usual = F.col("neighbour_median")
    off = (F.col("close") < usual / factor) | (F.col("close") > usual * factor)
    return found.filter((usual > 0) & off).select(*KEYS, "ts", "ingested_at", "close", "neighbour_median")


def pair_return_correlation(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Pearson correlation of the daily returns of each pair of instruments on one provider.

    Only days on which both have a close count, and a return compares with the previous
    such day; it is left out if either close was 0 then.  Every pair gives a row;
    ``correlation`` is null with fewer than two returns or if one side's are all equal.
    Only series that a pair names are read on, as one row per day.
    """
    named = pairs.select("data_source_id", F.explode(F.array("asset_id_a", "asset_id_b")).alias("asset_id")).distinct()
    closes = day_closes(points.join(named, KEYS, "left_semi"))

    def side(name: str) -> DataFrame:
        return closes.select(F.col("asset_id").alias(f"asset_id_{name}"), "data_source_id", "day", F.col("close").alias(name))

    days = pairs.join(side("a"), ["asset_id_a", "data_source_id"]).join(side("b"), ["asset_id_b", "data_source_id", "day"])
    by_day = Window.partitionBy("pair_id").orderBy("day")
    before = {name: F.lag(name).over(by_day) for name in "ab"}
    counts = (before["a"] != 0) & (before["b"] != 0)
    returns = days.select("pair_id", *[F.when(counts, F.try_divide(F.col(s) - before[s], before[s])).alias(s) for s in "ab"])
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    together = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = returns.dropna().groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("n_returns"), F.when(varied, F.round(together, 6)).alias("correlation")
    )
    return pairs.select("pair_id").join(found, "pair_id", "left").select(
        "pair_id", F.coalesce("n_returns", F.lit(0)).cast("long").alias("n_returns"), "correlation"
    )


def class_daily_index(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Mean and market-cap-weighted daily return of each provider's instruments, by class.

    Class and market cap are those of the asset version visible at the start of the
    day, so later versions never change an earlier day; returns of assets not visible
    then are left out.  Only members with a market cap above 0 enter the weighted mean.
    """
    cap = F.col("attributes")["marketCap"]
    cap = F.when(cap.rlike(NUMBER_PATTERN), cap.try_cast("double"))
    sized = versions.withColumn("market_cap", F.when(cap > 0, cap))
    returns = day_returns(points).filter(F.col("return_pct").isNotNull()).withColumn("_at", F.col("day").cast("timestamp"))
    members = with_visible_version(returns, sized, "_at", ["instrument_class", "market_cap"])
    change, weight = F.col("return_pct"), F.col("market_cap")
    return (
        members.filter(F.col("instrument_class").isNotNull())
        .groupBy("data_source_id", "instrument_class", "day")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.round(F.avg(change), 4).alias("mean_return_pct"),
            F.round(F.try_divide(F.sum(weight * change), F.sum(weight)), 4).alias("cap_weighted_return_pct"),
        )
    )
