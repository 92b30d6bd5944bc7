"""Near-duplicate documents by a set similarity join along chosen paths.

A document is the set of its word shingles.  In each of several trees, documents
branch by minwise tokens: those that share the smallest of their shingles, under
one of many hash orders, go the same way.  A node with few documents compares
them all with each other, on their full sets.  A larger one chooses further hash
orders, as many as a pair at the threshold needs to stay together in one branch
on average.  Nodes that do not shrink are compared in pairs of blocks.

Two documents with similarity s begin a tree together with probability s, so of
pairs at 0.85 five trees lose fewer than one in ten thousand where no node is large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.staging import staged
from marketlake.llm.term_lists import TermLists

TREES = 5
ORDERS = 16
LEVELS = 3

# Documents that one task compares with each other.
NODE_DOCUMENTS = 1024

_RANDOM = np.random.default_rng(11)


def _odd(*size: int) -> np.ndarray:
    return _RANDOM.integers(0, 1 << 63, size, dtype="u8") * np.uint64(2) + np.uint64(1)


# Random multipliers and a random number for each byte; upper-case ASCII letters have those of lower-case ones.
_MIX, _PLACES, _ORDERS, _BYTES = _odd(2), _odd(64), _odd(ORDERS), _odd(256)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _mixed(values: np.ndarray) -> np.ndarray:
    for factor in _MIX:
        values = (values ^ (values >> np.uint64(31))) * factor
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; the whole sequence is one if there are fewer words."""
    letters = np.frombuffer((text or "").encode(), "u1")
    inside = np.concatenate([[False], ~_SPACE[letters], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, "u8")
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    factors = _PLACES[place % 64] * (2 * (place // 64) + 1).astype("u8")
    found = _mixed(np.add.reduceat(_BYTES[letters[inside[1:-1]]] * factors, starts) + lengths.astype("u8"))
    size = min(words, len(found))
    shingles = np.zeros(len(found) - size + 1, "u8")
    for i in range(size):
        shingles = _mixed(shingles + found[i : len(found) - size + 1 + i])
    return np.unique(shingles)


def with_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, text_set, minima, shingles) of every row.

    ``text_set`` is a digest of the set, null for an empty one, ``minima`` has its
    smallest shingle in each hash order, and ``shingles`` holds it as 32-bit hashes.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            minima = [[(s * order).min().view("i8") for order in _ORDERS] if len(s) else None for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array(minima, pa.list_(pa.int64())),
                pa.array([np.unique((s >> np.uint64(32)).astype("u4")).tobytes() for s in sets], pa.binary()),
            ]
            names = ["doc_id", "n_shingles", "text_set", "minima", "shingles"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = "doc_id long, n_shingles long, text_set binary, minima array<long>, shingles binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, kinds)


def _branch(order: Column) -> Column:
    """The path of a document that follows its smallest shingle in a hash order."""
    return F.xxhash64("path", order, F.element_at("minima", (order + 1).cast("int")))


def branches(members: DataFrame, similarity: float) -> DataFrame:
    """Members of a node in its children, by one hash order or two: 1 / similarity on average."""
    chosen = F.pmod(F.xxhash64("path"), F.lit(ORDERS))
    second = F.pmod(chosen + 1 + F.pmod(F.xxhash64("path", F.lit(1)), F.lit(ORDERS - 1)), F.lit(ORDERS))
    both = F.pmod(F.xxhash64("path", F.lit(2)), F.lit(1000)) < round(1000 / similarity) - 1000
    paths = F.when(both, F.array(_branch(chosen), _branch(second))).otherwise(F.array(_branch(chosen)))
    return members.select("node", "text_set", "minima", F.explode(paths).alias("path"))


def counted(members: DataFrame) -> DataFrame:
    """Members of nodes that hold at least two, with the node's size; of equal nodes only one is left."""
    mark = F.xxhash64("text_set")
    nodes = members.groupBy("path").agg(
        F.count("*").alias("size"), F.bit_xor(mark).alias("mark"), F.sum(F.shiftright(mark, 20)).alias("sum")
    )
    different = nodes.where("size > 1").groupBy("size", "mark", "sum").agg(F.min("path").alias("path"))
    return members.join(different.select("path", "size"), "path")


def small_nodes(classes: DataFrame, similarity: float) -> DataFrame:
    """(node, text_set, path): documents that are compared with all others of their path."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    start = classes.select("node", "text_set", "minima", trees).withColumn("path", F.xxhash64("tree", F.lit("tree")))
    members = start.withColumn("path", _branch(F.col("tree"))).drop("tree")
    found = []
    for level in range(LEVELS):
        members = staged(counted(members), "chosen-paths")
        found.append(members.where(F.col("size") <= NODE_DOCUMENTS).select("node", "text_set", "path"))
        large = members.where(F.col("size") > NODE_DOCUMENTS)
        if large.isEmpty():
            break
        members = branches(large, similarity) if level < LEVELS - 1 else large
    else:
        # Each document's block meets every block of its node.
        blocks = F.ceil(F.col("size") / (NODE_DOCUMENTS // 2))
        block = F.pmod(F.xxhash64("text_set", F.lit("block")), blocks)
        pairs = members.where(F.col("size") > NODE_DOCUMENTS).withColumn("block", block)
        pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        path = F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other"))
        found.append(pairs.select("node", "text_set", path.alias("path")))
    paths = found[0]
    for more in found[1:]:
        paths = paths.union(more)
    return paths


def set_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or over others.

    Sets are linked if 100 * intersection >= percent * union.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = TermLists(np.concatenate(sets), owners, np.ones(len(owners), "f4"), len(sets)).scores().round().astype("i8")
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    first = np.arange(len(sets))
    while True:
        reached = np.where(linked, first, len(sets)).min(axis=1)
        reached = np.minimum(reached, reached[reached])
        if (reached == first).all():
            return first
        first = reached


def links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of one path, enough to connect all that are linked."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, nodes, sets = None, [], []

        def found() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                first = set_groups(sets, percent)
                far, ids = np.flatnonzero(first != np.arange(len(first))), np.array(nodes)
                yield pa.RecordBatch.from_arrays([pa.array(ids[first[far]]), pa.array(ids[far])], ["a", "b"])

        for batch in batches:
            for mine, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("path", "node", "shingles"))):
                if mine != path:
                    yield from found()
                    path, nodes, sets = mine, [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, "u4"))
        yield from found()

    together = members.select("path", "node", "shingles").repartition("path").sortWithinPartitions("path", "node")
    return together.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their shingle sets share at least ``percent`` % of their
    union.  ``component_id`` is the smallest ``doc_id`` reachable, the document itself
    included, and ``kept`` marks the rows that have it.  Null, empty and blank texts
    are linked with nothing.  Rows that repeat an id count as one document; rows
    without one join their text's component but never name it, and stay where no
    row with an id is near.  Other columns are left out.
    """
    found = staged(with_sets(docs, words), "shingle-sets")
    classes = found.where("text_set IS NOT NULL").groupBy("text_set").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("minima").alias("minima")
    )
    classes = staged(classes.where("node IS NOT NULL"), "shingle-classes")
    paths = small_nodes(classes, percent / 100)
    sets = found.select(F.col("doc_id").alias("node"), "text_set", "shingles")
    joined = connected_components(staged(links(paths.join(sets, ["node", "text_set"]), percent), "set-links"))
    known = classes.join(joined, "node", "left").select("text_set", "copies", F.coalesce("component", "node").alias("reached"), "node")
    known = known.where("copies > 1 OR reached <> node").select("text_set", "reached")
    component = F.coalesce("reached", "doc_id")
    return found.join(known, "text_set", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
