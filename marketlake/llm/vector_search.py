"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into shards.  In each shard every dimension has its rows
sorted by value.  Queries read these lists from both ends, many queries at a
time, and score the rows they meet with one matrix product.  A query stops once
even a row with the next value of every list could not beat its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16384
QUERY_ROWS = 16384

# So many queries read the lists together, and score so many rows at once at most.
TOGETHER = 256
SCORED_ROWS = 4096

FOUND = "query_id long, vec_id long, score long"


def floored(vector: Column, scale: float) -> Column:
    """floor(scale * x) of each component x; null if the vector or any component is null or not finite."""
    doubles = vector.cast("array<double>")
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(doubles, lambda x: F.floor(x * F.lit(float(scale))).cast("double")))


class SortedLists:
    """The rows of one shard, sorted in every dimension, and kept in the order in which these lists come to them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        rising = np.argsort(rows, axis=0, kind="stable")
        self.sorted = np.take_along_axis(rows, rising, axis=0)
        place = np.arange(len(ids))
        from_end = np.minimum(place, place[::-1])
        depths = np.full(len(ids), len(ids))
        for column in rising.T:
            depths[column] = np.minimum(depths[column], from_end)
        met = np.argsort(depths, kind="stable")
        self.ids, self.rows, self.depths = ids[met], rows[met], depths[met]

    def best(self, query_id: np.ndarray | int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own; ties go to smaller ids.

        Takes one query, or many as rows; then the results have a row for each.  Where
        there are fewer than k rows, the scores end with -inf.
        """
        own, queries = np.ravel(query_id), np.atleast_2d(query)
        rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
        ids, scores = np.zeros((len(own), k), "i8"), np.full((len(own), k), -np.inf)
        reading, start, step = np.arange(len(own)), 0, 4 * k
        while len(reading) and start < len(self.ids):
            found = queries[reading] @ self.rows[start : start + step].T
            at, row = np.nonzero(found >= scores[reading, -1:])
            new_ids, new_scores, at = self.ids[start + row], found[at, row], reading[at]
            better = (new_scores > scores[at, -1]) | (new_ids < ids[at, -1])
            better &= new_ids != own[at]
            self._merge((ids, scores), reading, at[better], (new_ids[better], new_scores[better]))
            start, step = start + step, min(4 * step, SCORED_ROWS)
            if start < len(self.ids):
                # No row that is still to come scores more than this.
                depth = self.depths[start]
                limits = rising[reading] @ self.sorted[-1 - depth] + falling[reading] @ self.sorted[depth]
                reading = reading[scores[reading, -1] <= limits]
        shape = (*np.shape(query_id), k)
        return ids.reshape(shape), scores.reshape(shape)

    @staticmethod
    def _merge(best: tuple[np.ndarray, ...], reading: np.ndarray, at: np.ndarray, new: tuple[np.ndarray, ...]) -> None:
        """Put ids and scores of new rows, each for the query ``at``, among the best of the queries ``reading``."""
        k = best[0].shape[1]
        at = np.concatenate([np.repeat(reading, k), at])
        ids, scores = (np.concatenate([old[reading].ravel(), more]) for old, more in zip(best, new))
        order = np.lexsort((ids, -scores, at))
        at = at[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        order, place = order[rank < k], (at[rank < k], rank[rank < k])
        best[0][place], best[1][place] = ids[order], scores[order]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 64.0) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; components are taken as
    floor(scale * x).  Returns query_id, rank (from 1), vec_id and score, ties to
    the smaller vec_id; a query with fewer candidates gets them all.  Rows with
    the query's own id are no candidates.  Null vectors, vectors with null or
    non-finite components and rows without an id take no part, and only vectors
    of the query's length are compared.  Scores are exact below 2**53.
    """

    def ready(df: DataFrame) -> DataFrame:
        slim = df.select(F.col("vec_id").cast("long").alias("vec_id"), floored(F.col("embedding"), scale).alias("vector"))
        return slim.where("vec_id IS NOT NULL AND size(vector) > 0").withColumn("length", F.size("vector"))

    rows, asked = ready(vectors), ready(queries)
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))

    def dealt(df: DataFrame, parts: int, name: str, other: str, others: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(name, own).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["length", "shard", "block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.empty(0, dtype="i8"),) * 3]
        if len(left) and len(right):
            lists = SortedLists(left.column("vec_id").to_numpy(), _matrix(left))
            query_ids, asked_for = right.column("vec_id").to_numpy(), _matrix(right)
            for at in range(0, len(right), TOGETHER):
                own = query_ids[at : at + TOGETHER]
                ids, scores = lists.best(own, asked_for[at : at + TOGETHER], k)
                real = scores > -np.inf
                out.append((np.repeat(own, real.sum(axis=1)), ids[real], scores[real].astype("i8")))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out)))))

    found = (
        dealt(rows, shards, "shard", "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, blocks, "block", "shard", shards).groupBy(*keys))
        .applyInArrow(search, FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
