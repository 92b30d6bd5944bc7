"""The operators of this package applied to whole tables.

Each job takes (spark, tables_dir) and reads ``<table>.parquet`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    fill_middle,
    line_dedup,
    mixing,
    packing,
    quality_model,
    quality_rules,
    set_join,
    simhash,
    token_files,
    vector_search,
    whitening,
)
from marketlake.llm.tokens import tokenizer_file
from marketlake.llm.words import word_count
from marketlake.session import new_work_dir

MIX_WEIGHTS, MIX_SHARE, MIX_MOST = (3, 1, 2), 1.5, 2
SHINGLE_WORDS, FINGERPRINT_BITS, SHARED_PERCENT = 3, 2, 85
SEQUENCE_TOKENS, PACKED_END, STORED_END = 2048, 1, 2
NEIGHBOURS, QUERY_STEP = 20, 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: 150 % of all words, none more than twice."""
    docs = table(spark, tables_dir, "documents")
    sized = mixing.staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = mixing.mix(sized, F.col("size"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    judged = quality_rules.judged(table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))
    return judged.select("doc_id", "counts.*", "base_failed", "kept", "trust")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a model that learns from heuristics' votes."""
    return quality_model.scored(table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and list where each document lies."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(), STORED_END)
    return token_files.token_spans(spark, path)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_file(), PACKED_END, SEQUENCE_TOKENS, with_ids=False)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_set_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document among those that share 85 % of their three-word shingles, and whether it stays."""
    return set_join.near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, SHARED_PERCENT)


def document_fill_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text restored from it."""
    found = fill_middle.rearranged(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main components of every vector, scaled to unit variance."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))
