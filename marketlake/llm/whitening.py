"""Whiten embeddings: project them on their main components and scale these to unit variance.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X.  Each step multiplies X by a direction v, and its transpose by the
result u, in one pass over the data, and makes both orthogonal to all earlier
ones.  The singular value decomposition of the small bidiagonal matrix then gives
the components and deviations.  There are as many steps as dimensions, so that a
variance which several components share is found as often as it occurs.

As the steps need only products of X with itself, each task first replaces its rows of
X by the triangular factor of their QR decomposition, which has the same products and
at most as many rows as dimensions.  So the vectors are read a few times, not once a step.

Only the small vectors v and their coefficients are kept.  A task rebuilds its part
of every u from them, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.vector_search import floored

BLOCK_ROWS = 4096

# A task takes about so many vectors, or the triangular factors of so many tasks.
TASK_ROWS = 16384
TASK_FACTORS = 64

# Below this part of the whole variation a direction counts as constant.
NEGLIGIBLE = 1e-12


class Whitening(NamedTuple):
    """A fitted whitening: component vectors are columns, ``variances`` fall."""

    scale: float
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ self.components / np.sqrt(self.variances)


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, x): components as floor(scale * c).

    Vectors that are null, or hold null or non-finite components, are left out, and so
    are those of another length than most (of equally many, than the longer ones).
    """
    found = vectors.select("vec_id", floored(F.col("embedding"), scale).cast("array<long>").alias("x")).where("size(x) > 0")
    length = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("x") == (length["length"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Each distinct x once, many to a row, as the bytes of a matrix."""

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = _matrix(batch.column("x").slice(at, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([rows.tobytes()])], ["rows", "x"])

    return vectors.select("x").distinct().mapInArrow(block, "rows long, x binary")


def factors(blocks: DataFrame, mean: np.ndarray) -> DataFrame:
    """Triangular factors R of the centred blocks, one for each partition.

    For the rows X of a partition, (X a)'(X b) = (R a)'(R b) for any a and b.
    """

    def factor(rows: Iterable[Row]) -> Iterator[tuple[int, bytearray]]:
        found = np.zeros((0, len(mean)))
        for row in rows:
            found = np.linalg.qr(np.concatenate([found, _block(row, "i8") - mean]), mode="r")
        if len(found):
            yield len(found), bytearray(found.tobytes())

    return blocks.sparkSession.createDataFrame(blocks.rdd.mapPartitions(factor), "rows long, x binary")


def _block(row: Row, kind: str) -> np.ndarray:
    return np.frombuffer(row["x"], kind).reshape(row["rows"], -1)


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "i8") -> np.ndarray:
    """The sum of ``part`` over all blocks, added up on the executors as far as they are many."""
    return blocks.rdd.map(lambda row: part(_block(row, kind))).treeReduce(np.add)


class Bidiagonal:
    """Singular values and right singular vectors of a matrix known by its products.

    ``product(directions, triangle, held)`` takes the directions so far as columns,
    the triangular matrix with X @ directions = U @ triangle for all but the last,
    and how much of the last u is in X times the last direction.  It returns, joined,
    U' u, u' u and X' u for the rest u.
    """

    def __init__(self, product: Callable[[np.ndarray, np.ndarray, float], np.ndarray], length: int):
        random = np.random.default_rng(1)
        self.directions = np.zeros((length, length))
        triangle, back = np.zeros((length, length)), np.zeros((length, length))
        self.small = np.zeros((length, length))
        held, following = 0.0, random.normal(size=length)
        for step in range(length):
            v = self.orthogonal(following, step)
            self.directions[:, step] = v / np.linalg.norm(v)
            found = product(self.directions[:, : step + 1], triangle[:step, :step], held)
            mixed, square, turned = found[:step], found[step], found[step + 1 :]
            # Take out what is left of earlier u.
            turned = turned - back[:, :step] @ mixed
            size = np.sqrt(max(square - mixed @ mixed, 0.0))
            triangle[:step, step] = mixed
            if step:
                triangle[step - 1, step] += held
                self.small[step - 1, step] = held
            following, held = np.zeros(length), 0.0
            triangle[step, step] = 1.0
            if size > NEGLIGIBLE:
                triangle[step, step] = self.small[step, step] = size
                back[:, step] = turned / size
                following = self.orthogonal(back[:, step], step + 1)
                held = np.linalg.norm(following)
            if held <= NEGLIGIBLE:
                # All that these directions reach is known; go on from a new one.
                following, held = random.normal(size=length), 0.0

    def orthogonal(self, vector: np.ndarray, step: int) -> np.ndarray:
        """``vector`` without its parts along the first ``step`` directions."""
        known = self.directions[:, :step]
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
        return vector

    def best(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest singular values and their vectors as columns."""
        _, values, right = np.linalg.svd(self.small)
        return values[:count], self.directions @ right[:count].T


def fit(vectors: DataFrame, components: int, scale: float) -> tuple[Whitening | None, float]:
    """The whitening of the distinct vectors of :func:`whole_vectors`, and its error.

    The error is the largest difference between the covariance of the whitened vectors
    and the identity.  There are fewer components if the vectors vary in fewer
    directions; without any variation there is no whitening.
    """
    blocks = staged(in_blocks(vectors), "whitening-vectors")
    count = blocks.agg(F.sum("rows")).first()[0]
    if not count:
        return None, 0.0
    tasks = math.ceil(count / TASK_ROWS)
    blocks = blocks.coalesce(tasks)
    sums = summed(blocks, lambda x: x.sum(axis=0))
    mean = sums / count
    condensed = staged(factors(blocks, mean).repartition(math.ceil(tasks / TASK_FACTORS)), "whitening-factors")
    total = float(summed(condensed, lambda x: np.square(x).sum(), "f8"))
    if not total:
        return None, 0.0
    norm = np.sqrt(total)

    def product(directions: np.ndarray, triangle: np.ndarray, held: float) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = x / norm
            images = rows @ directions
            earlier = np.linalg.solve(triangle.T, images[:, :-1].T) if len(triangle) else np.zeros((0, len(x)))
            u = images[:, -1] - (held * earlier[-1] if len(triangle) else 0.0)
            return np.concatenate([earlier @ u, [u @ u], rows.T @ u])

        return summed(condensed, part, "f8")

    values, found = Bidiagonal(product, len(mean)).best(components)
    varying = values > NEGLIGIBLE * 1e3
    model = Whitening(scale, count, sums, found[:, varying], values[varying] ** 2 * total / count, total / count)

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.whitened(x)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    size = len(model.variances)
    first, second = np.split(summed(blocks, moments) / count, [size])
    return model, float(np.abs(second.reshape(size, size) - np.outer(first, first) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    Components are numbered from 1 on by falling variance, of which ``explained`` is
    the part of each.  ``n`` is the number of distinct vectors that the whitening is
    fitted to, ``deviation`` the exact sum over dimensions of (n * x - sum of all x) ** 2,
    null if it exceeds a long.  Repeated rows and ids are whitened as often as they
    come.  See :func:`whole_vectors` for rows left out and :func:`fit` for missing
    components; other columns are left out.
    """
    kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = whole_vectors(vectors, scale)
    model, error = fit(whole, components, scale)
    if model is None:
        return vectors.sparkSession.createDataFrame([], kinds)
    size = len(model.variances)
    explained = model.variances / model.total_variance

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            apart = model.count * x - model.sums
            fits = np.square(apart.astype("f8")).sum(axis=1) < 2.0**63
            rows = np.repeat(np.arange(len(x)), size)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, size + 1, dtype="i4"), len(x))),
                pa.array(np.full(len(rows), model.count)),
                pa.array(np.square(apart).sum(axis=1)[rows], mask=~fits[rows]),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [kind.split()[0] for kind in kinds.split(", ")])

    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, kinds)
