"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within a few differing bits are linked.  Distinct fingerprints are
dealt into shards so that any two within the distance meet in at least one: the
64 bits are cut into eight bytes, and a shard holds the fingerprints that agree
on all but ``bits`` of the bytes.  Each shard has a BK-tree, a tree whose
children are keyed by their distance to the parent, so that a search follows
only edges near its own distance.  With two bits, the fingerprints of a shard
differ in two bytes at most, so a tree has at most 65,536 nodes at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.staging import staged


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: the bits set in over half the shingles' hashes.

    Words are lower-cased in A-Z.  Fewer words than a shingle form one; a text
    without words has fingerprint 0.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    size = min(shingle, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0) > len(hashes)).view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def bk_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Positions of fingerprints within ``radius`` bits of each other, enough to connect them.

    Each fingerprint searches the tree of those before it, then joins it.
    """
    links, children, group = [], [{} for _ in prints], list(range(len(prints)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in range(1, len(prints)):
        waiting = [0]
        while waiting:
            j = waiting.pop()
            apart = (prints[i] ^ prints[j]).bit_count()
            if apart <= radius and top(i) != top(j):
                group[top(i)] = top(j)
                links.append((i, j))
            edges = children[j]
            waiting += [edges[d] for d in range(apart - radius, apart + radius + 1) if d in edges]
        j = 0
        while (apart := (prints[i] ^ prints[j]).bit_count()) in children[j]:
            j = children[j][apart]
        children[j][apart] = i
    return links


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints at most ``bits`` bits apart.

    ``prints`` has ``fingerprint`` and ``node``.  Links that add nothing to the
    components of a shard are left out.
    """
    masks = []
    for free in combinations(range(8), bits):
        mask = sum(0xFF << 8 * i for i in range(8) if i not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = F.array(
        *[F.struct(F.lit(i).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(masks)]
    )
    members = (
        prints.select(F.explode(shards).alias("shard"), F.struct("fingerprint", "node").alias("member"))
        .groupBy("shard")
        .agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("members.fingerprint").alias("prints"), F.col("members.node").alias("nodes"))
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(prints: pd.Series, nodes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"a": int(n[i]), "b": int(n[j])} for i, j in bk_links([int(x) & (1 << 64) - 1 for x in p], bits)]
                for p, n in zip(prints, nodes)
            ]
        )

    return members.select(F.explode(links("prints", "nodes")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``bits`` bits apart, the document itself included.  Null, empty and
    blank texts share fingerprint 0.  Rows without an id join their
    fingerprint's component but never name it; a component in which no row has
    an id has none.
    """
    found = staged(with_fingerprints(docs, shingle), "fingerprints")
    nodes = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    joined = connected_components(near_links(nodes.where("node IS NOT NULL"), bits))
    components = nodes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with the smallest id of each component only.

    Rows without an id stay, and rows that repeat an id stay or go together.
    """
    copies = near_duplicates(docs, shingle, bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
