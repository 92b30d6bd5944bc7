"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import jobs, line_dedup, mixing, packing, quality_rules, simhash
from marketlake.llm.staging import staged
from marketlake.llm.tokens import tokenizer_file
from marketlake.llm.words import word_count


# Columns that stages work on.  All others are set aside, so that no name clashes.
WORKED_ON = ("doc_id", "text", "source")


def with_others_aside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to the columns that stages work on, with the others as they were."""
    others = [c for c in docs.columns if c not in WORKED_ON]
    aside = F.struct(F.lit(None).alias("_none"), *others).alias("_others")
    done = step(docs.select(*WORKED_ON, aside))
    return done.select(*[F.col(c if c in WORKED_ON else f"_others.`{c}`").alias(c) for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = jobs.trusted_ids(spark, sf_dir)
    return with_others_aside(docs, lambda d: quality_rules.judged(d, trusted).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; ``n_chars`` follows the text."""

    def cut(found: DataFrame) -> DataFrame:
        lines = line_dedup.drop_repeated_lines(found)
        length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
        return lines.withColumn("_others", F.col("_others").withField("n_chars", length.cast("long")))

    return with_others_aside(docs, cut)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that their sources meet their targets."""

    def repeated(found: DataFrame) -> DataFrame:
        size = word_count(F.col("text"))
        return mixing.repeat_rows(mixing.mix(found, size, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_MOST))

    return with_others_aside(docs, repeated)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file(), jobs.PACKED_END, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again for the next."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
