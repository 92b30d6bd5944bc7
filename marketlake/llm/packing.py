"""Pack documents into training sequences with lexically related neighbours.

Each window starts with a seed document, and the unused documents that match it
best by BM25 fill it in that order.  The last one is cut where the window ends,
and its rest is the next seed.

The inverted index is made of shards.  Documents are put in an order in which
those that share their rarest words lie side by side, and each task packs its
part of that order by itself, one shard after another.  So the work grows with
the corpus and not with its square, and nothing but counts of bounded size
leaves the executors.  The best match in the whole corpus is found if it lies in
the seed's shard, as near copies do; among documents that are no closer to one
another than any others, a seed gets the best of its shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.term_lists import TermLists
from marketlake.llm.tokens import word_ids

SHARD_DOCUMENTS = 1024

# The last documents of a shard are matched again with those of the next one.
KEPT_DOCUMENTS = 64

# Tokens that one task packs.
TASK_TOKENS = 16_000_000

K1, B = 1.2, 0.75

# How strongly rare words decide which documents lie side by side.
RARITY_POWER = 10

# An order key that more documents share is dealt out over the whole corpus.
SHARED_KEY = 256
MOST_SHARED_KEYS = 100_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def order_numbers(vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """A priority for each token id, and a random number from 0 on for each priority.

    A document's first priority is that of one of its tokens, chosen at random but
    alike for all documents, with rare tokens ahead: two documents have it in
    common as often as their tokens are alike.  The ids of a trained tokenizer rise
    from frequent tokens to rare ones.
    """
    random = np.random.default_rng(0)
    race = random.exponential(size=vocabulary) / np.log(np.arange(vocabulary) + 2.0) ** RARITY_POWER
    priority = np.empty(vocabulary, "i8")
    priority[np.argsort(race)] = np.arange(vocabulary)
    return priority, random.permutation(vocabulary)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, vocabulary: int) -> DataFrame:
    """(doc_id, place, size, ids): the place in the order of alike documents, and ids as bytes with ``end_id``."""
    kind = id_kind(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        priority, spread = order_numbers(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            places, sizes, found = [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.frombuffer(encoder.text_bytes(text) + end, "<u4")
                ranks = priority[ids]
                first = ranks.min()
                second = ranks[ranks > first].min(initial=vocabulary - 1)
                places.append(spread[first] * vocabulary + second)
                sizes.append(len(ids))
                found.append(ids.astype(kind).tobytes())
            columns = [pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "place", "size", "ids"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(encode, "doc_id long, place long, size long, ids binary")


def id_kind(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def term_rarity(documents: DataFrame, vocabulary: int) -> tuple[np.ndarray, float, int]:
    """BM25's inverse document frequency of every token id, the mean document length and the number of documents."""
    kind = id_kind(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary + 2, dtype="i8")
        for batch in batches:
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_buffer(), kind)
                seen = np.zeros(vocabulary, dtype=bool)
                seen[ids] = True
                found[:vocabulary] += seen
                found[vocabulary:] += (1, len(ids))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "n"])

    # One row per token id of the vocabulary at most.
    rows = documents.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    totals = np.zeros(vocabulary + 2)
    for term, n in rows:
        totals[term] = n
    found, (docs, tokens) = totals[:vocabulary], totals[vocabulary:]
    return np.log1p((docs - found + 0.5) / (found + 0.5)), tokens / max(docs, 1), int(docs)


class Shard(TermLists):
    """Inverted index of some documents with their BM25 weights.

    ``rarity`` has the inverse document frequency of each term in the whole corpus.
    """

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in documents])
        flat = np.concatenate([np.sort(d) for d in documents])
        owners = np.repeat(np.arange(len(documents)), lengths)
        first = np.flatnonzero((np.diff(flat, prepend=flat[:1]) != 0) | (np.diff(owners, prepend=-1) != 0))
        times = np.diff(first, append=len(flat))
        terms, owners = flat[first], owners[first]
        norm = K1 * (1 - B + B * lengths / mean_length)
        weights = (rarity[terms] * times * (K1 + 1) / (times + norm[owners])).astype("f4")
        super().__init__(terms, owners, weights, len(documents))


class Document:
    """A tokenized document and how many of its ids have been packed."""

    __slots__ = ("doc_id", "ids", "start")

    def __init__(self, doc_id: int | None, ids: np.ndarray):
        self.doc_id, self.ids, self.start = doc_id, ids, 0


class Packer:
    """Fills windows of ``size`` tokens from shards that come one after another.

    Of equal matches the first in the shard is taken.  A text that a window already
    holds joins it again only when the shard has no other left.  So that this is
    rare, a text joins each window as soon as it has more copies than windows are left.
    """

    def __init__(self, size: int, rarity: np.ndarray, mean_length: float):
        self.size, self.rarity, self.mean_length = size, rarity, mean_length
        self.sequence, self.filled = 0, 0

    def fill(self, documents: list[Document], keep: int = 0) -> Iterator[tuple]:
        """Pack documents until ``keep`` are left, which stay in the list, a part-packed one first."""
        index = Shard([d.ids for d in documents], self.rarity, self.mean_length)
        scores = index.scores() if len(documents) > 1 else np.zeros((1, 1))
        texts: dict[bytes, list[int]] = {}
        copies = [texts.setdefault(d.ids.tobytes(), []) for d in documents]
        for i, same in enumerate(copies):
            same.append(i)
        repeated = sorted((same for same in texts.values() if len(same) > 1), key=len, reverse=True)
        # Added to the scores: used documents never match, texts of the window only at last.
        closed = np.zeros(len(documents))
        held: list[int] = []
        left, seed, now = len(documents), 0, 0
        tokens = sum(len(d.ids) - d.start for d in documents)
        while left > keep:
            document = documents[now]
            length = min(len(document.ids) - document.start, self.size - self.filled)
            yield document, document.start, length, self.sequence, self.filled
            document.start += length
            self.filled += length
            tokens -= length
            if len(copies[now]) > 1:
                closed[copies[now]] -= 1e9
                held.append(now)
            used = document.start == len(document.ids)
            if used:
                closed[now] = -np.inf
                left -= 1
            if self.filled == self.size:
                self.sequence, self.filled = self.sequence + 1, 0
                for i in held:
                    closed[copies[i]] += 1e9
                held.clear()
                for same in repeated:
                    if len(same) * self.size <= tokens:
                        break
                    unused = [i for i in same if np.isfinite(closed[i])]
                    closed[unused] = 1e6 if len(unused) * self.size > tokens else 0
                if used:
                    now = int(np.argmax(closed))
                seed = now
            else:
                now = int(np.argmax(scores[seed] + closed))
        rest = [d for d in documents if d.start < len(d.ids)]
        documents[:] = sorted(rest, key=lambda d: d.start == 0)


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens.

    Every token of every row, and ``end_id`` after it, lies in one piece:
    doc_id, start in the document, length, CRC-32 of its ids, the document's
    doc_tokens, sequence_id, offset in the sequence and, with ``with_ids``, the
    token_ids.  Offsets run without gaps; only the last sequence of each task can be
    short and is to be padded to ``window``.  Null and empty texts hold only
    ``end_id``; rows that repeat are packed as often as they come, in different
    sequences as far as there are other texts to fill these.  Other columns are
    left out.
    """
    vocabulary = max(word_ids(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    documents = staged(tokenized(docs, tokenizer, end_id, vocabulary), "packing-tokens")
    rarity, mean_length, count = term_rarity(documents, vocabulary)
    kind = id_kind(vocabulary)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words remembered while encoding are of no more use, and take much memory.
        word_ids.cache_clear()
        packer = Packer(window, rarity, mean_length)
        first = TaskContext.get().partitionId() << 33
        waiting: list[Document] = []
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                waiting.append(Document(doc_id, np.frombuffer(ids, kind)))
                if len(waiting) == SHARD_DOCUMENTS:
                    yield pieces(packer.fill(waiting, KEPT_DOCUMENTS), first, with_ids)
        if waiting:
            yield pieces(packer.fill(waiting), first, with_ids)

    tasks = max(1, round(count * mean_length / TASK_TOKENS))
    ordered = in_order(documents, count).repartitionByRange(tasks, "place", "doc_id", "size")
    sorted_ = ordered.sortWithinPartitions("place", "doc_id", "size").select("doc_id", "ids")
    return sorted_.mapInArrow(fill, PIECE + ", token_ids array<int>" * with_ids)


def in_order(documents: DataFrame, count: int) -> DataFrame:
    """Documents with a random place if more than a shard can mix with others share theirs."""
    most = max(SHARED_KEY, count // MOST_SHARED_KEYS)
    # At most MOST_SHARED_KEYS rows, as each stands for more than that part of all documents.
    shared = documents.groupBy("place").count().where(F.col("count") > most).select("place", F.lit(True).alias("shared"))
    end = documents.agg(F.max("place")).first()[0] or 0
    dealt = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(end + 1))
    numbered = documents.withColumn("dealt", dealt).join(F.broadcast(shared), "place", "left")
    return numbered.withColumn("place", F.when(F.col("shared"), F.col("dealt")).otherwise(F.col("place")))


def pieces(found: Iterable[tuple], first: int, with_ids: bool) -> pa.RecordBatch:
    """Rows of the result; sequences of different tasks are numbered from different ``first`` ones."""
    rows, parts = [], []
    for document, start, length, sequence, offset in found:
        part = document.ids[start : start + length].astype("<u4")
        rows.append((document.doc_id, start, length, crc32(part), len(document.ids), first + sequence, offset))
        parts.append(part)
    names = [column.split()[0] for column in PIECE.split(", ")]
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(names)
    if with_ids:
        ends = pa.array(np.cumsum([0, *map(len, parts)]), type=pa.int32())
        flat = np.concatenate([np.empty(0, "<u4"), *parts]).view("<i4")
        columns.append(pa.ListArray.from_arrays(ends, pa.array(flat)))
    return pa.RecordBatch.from_arrays(columns, names + ["token_ids"] * with_ids)
