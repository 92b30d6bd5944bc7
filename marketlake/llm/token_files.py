"""Token ids of documents in ORC files, in document order.

ORC keeps integers run-length encoded in stripes that tasks read in parallel,
with row indexes and a Bloom filter on ``doc_id``, so that a lookup skips the
stripes and row groups that cannot hold an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tokens import word_ids

STORED = "doc_id long, token_ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write rows in ascending ``doc_id`` order to ``path``.

    A null text is empty; rows without an id come first.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            found = [encoder.text_bytes(text) + end for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "token_ids"])

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, STORED)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, token_ids) as stored; filters on ``doc_id`` reach the files' indexes."""
    return spark.read.schema(STORED).orc(path)


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    @F.pandas_udf("long")
    def crc32(lists: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(ids.astype("<u4").tobytes()) for ids in lists], dtype="int64")

    rows = read_token_files(spark, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
        F.col("_metadata.file_name").alias("file"),
    )
    # One row per file: where it begins in the order of ids.
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begins"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(begins, "file")
        .select("doc_id", (F.col("begins") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
