"""Mix sources of documents to target weights.

Sizes are summed per source and shared out by weight.  A source's repetition
rate is its target over its size; each of its documents is taken floor(rate)
times, and once more if a draw seeded by its id falls under the remaining
fraction, so reruns take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import staged


def weigh_in_turn(sources: DataFrame, weights: Sequence[float], source: str = "source") -> DataFrame:
    """Add ``weight``: the given weights dealt in turn over sources in code point order, null last.

    ``sources`` has one row per source, which one task orders.
    """
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", dealt)


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` and ``rate`` to sources with ``source_size`` and ``weight``.

    The targets add up to ``share`` times all sizes.  None exceeds
    ``most_repeats`` times its source's size; what a full source cannot take
    goes to the others by weight.  If every source is full, the sum stays below
    the share.  A source of size 0 has target 0 and rate 0.
    """
    full = F.col("source_size") * float(most_repeats)
    sources = sources.withColumn("_full", full).withColumn("_fills_at", full / F.col("weight"))
    order = Window.orderBy("_fills_at", "weight").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # The level at which all sources from this one on share what the fuller ones leave.
    before = F.coalesce(F.sum("_full").over(order), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * float(share) - before) / weight_left
    leveled = sources.withColumn("_level", level)
    found = F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything)
    target = F.least(F.col("_full"), F.coalesce(found * F.col("weight"), F.col("_full")))
    return (
        leveled.withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .drop("_full", "_fills_at", "_level")
    )


def draw(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def with_copies(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """Add each document's ``source_size``, ``target`` and number of ``copies``.

    ``targets`` comes from :func:`source_targets`; it is written first, so that
    Spark broadcasts it only if it is small.  Documents without a source form a
    source of their own.  Rows that repeat an id, or have none, share a draw.
    Columns of ``docs`` with the names of the added ones give way to them.
    """
    rates = staged(targets.select(F.col(source).alias("_source"), "source_size", "target", F.col("rate").alias("_rate")), "mix-rates")
    whole = F.floor("_rate")
    copies = whole + (draw(F.col(key), seed) < F.col("_rate") - whole).cast("int")
    docs = docs.drop("source_size", "target", "copies")
    return (
        docs.join(rates, docs[source].eqNullSafe(rates["_source"]))
        .withColumn("copies", copies.cast("int"))
        .drop("_source", "_rate")
    )


def repeat_rows(docs: DataFrame) -> DataFrame:
    """One row per copy; documents with no copies go."""
    columns = [c for c in docs.columns if c != "copies"]
    taken = docs.where(F.col("copies") > 0)
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float,
    most_repeats: float,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with copies, sources weighed in turn; a ``copies`` column is not yet applied."""
    sources = docs.groupBy("source").agg(F.sum(size).cast("long").alias("source_size"))
    targets = source_targets(weigh_in_turn(sources, weights), share, most_repeats)
    return with_copies(docs, targets, seed=seed)
