"""Whitened embeddings: the leading directions of spread, each scaled to a variance of one.

The covariance is gathered in one pass over the distinct vectors. Its eigenvalues
are found by spectrum slicing. In an LDLᵀ factorisation of the covariance less s
times the identity, as many pivots are positive as eigenvalues exceed s. Such counts
isolate the k-th greatest eigenvalue, Rayleigh quotient iteration then converges to
it cubically, and two more counts certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

COMPONENTS = 4
#: Vectors are compared and fitted as whole multiples of 1 / SCALE.
SCALE = 256
#: Vectors that are multiplied at once.
ROWS_AT_ONCE = 4096
#: Eigenvalues below this share of the greatest are rounding errors: there is no spread in their direction.
NO_SPREAD = 1e-13
LONG = 2**63


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of an LDLᵀ factorisation."""
    rest = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    above = 0
    for k in range(len(rest)):
        pivot = rest[k, k] if abs(rest[k, k]) > least else -least
        above += pivot > 0
        column = rest[k + 1 :, k] / pivot
        rest[k + 1 :, k + 1 :] -= np.outer(column, rest[k, k + 1 :])
    return above


def _without(vector: np.ndarray, known: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in known:
            vector = vector - (other @ vector) * other
    return vector / np.linalg.norm(vector)


def _solved(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        return np.linalg.solve(shifted, vector)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
        return np.linalg.solve(shifted + np.finfo(float).eps * np.abs(matrix).max() * np.eye(len(matrix)), vector)


def leading(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Fewer than ``wanted`` are returned if the others are zero. Of equal eigenvalues
    any orthogonal vectors are returned.
    """
    size = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0  # no eigenvalue is greater
    values, vectors, random = [], [], np.random.default_rng(0)
    if not size:
        return np.zeros(0), np.zeros((0, len(matrix)))
    scaled, tight = matrix / size, 16 * len(matrix) * np.finfo(float).eps
    for k in range(min(wanted, len(matrix))):
        low, high = 0.0, 1.0 + tight
        while True:
            # narrow down to this eigenvalue alone, or to as few as rounding lets us tell apart
            while high - low > tight and (count_above(scaled, low) > k + 1 or count_above(scaled, high) < k or high - low > 0.01 * high):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(scaled, middle) > k else (low, middle)
            value, vector = (low + high) / 2, _without(random.normal(size=len(matrix)), vectors)
            for _ in range(2):
                vector = _without(_solved(scaled, value, vector), vectors)
            for _ in range(8):
                value = float(vector @ scaled @ vector)
                error = np.linalg.norm(scaled @ vector - value * vector)
                if error <= tight:
                    break
                vector = _without(_solved(scaled, value, vector), vectors)
            value = float(vector @ scaled @ vector)
            if count_above(scaled, value - 2 * tight) > k >= count_above(scaled, value + 2 * tight):
                break
            if high - low <= tight:
                raise ArithmeticError(f"eigenvalue {k + 1} can't be told from its neighbours")
            middle = (low + high) / 2  # the iteration went to a neighbour: come closer first
            low, high = (middle, high) if count_above(scaled, middle) > k else (low, middle)
        if value <= NO_SPREAD * (values[0] if values else 1.0):
            break
        values.append(value)
        vectors.append(vector)
    return np.array(values) * size, np.array(vectors).reshape(len(values), len(matrix))


def _quantised(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a list column that are whole vectors of finite numbers, as multiples of 1 / SCALE, and which they are."""
    rows = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
    lists = lists.filter(lists.is_valid())
    width = int(lists.offsets[1].as_py() - lists.offsets[0].as_py()) if len(lists) else 0
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), width)  # a null becomes NaN
    good = np.isfinite(values).all(axis=1)
    return np.floor(SCALE * values[good]).astype(np.int64), rows[good]


@dataclass(frozen=True)
class Whitener:
    """What was learned from ``n`` distinct vectors: their sum, and per component its direction, variance and share of all."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean. The mean's whole part is taken off before the rest, so large values lose no digits."""
        whole, rest = np.divmod(self.total, self.n)
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - total) squared per row, null if it doesn't fit into a long."""
        bound = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.total).max(initial=0))
        if bound**2 * max(1, x.shape[1]) < LONG:
            return ((self.n * x - self.total) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * a - b) ** 2 for a, b in zip(row, self.total.tolist(), strict=True)) for row in x.tolist()]
        return [value if value < LONG else None for value in exact]


def _vectors(table: DataFrame, width: int) -> DataFrame:
    return table.where(F.size("embedding") == width)


def _summed(distinct: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``part`` gives for batches of the vectors ``x``: an array of at most the vectors' width squared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            lists = batch.column(0)
            x = lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 0), np.int64)
            for at in range(0, len(x), ROWS_AT_ONCE):
                total = total + part(x[at : at + ROWS_AT_ONCE])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = distinct.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell")
    return np.array([r.value for r in cells.collect()])


def _covariance(distinct: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of the ``n`` rows that ``centred`` makes of the vectors; what is left of their mean is taken off."""

    def part(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        return np.vstack([rows.sum(axis=0), rows.T @ rows])

    values = _summed(distinct, part, "double")
    width = int(np.sqrt(len(values)))  # of width * (width + 1) values
    rest, products = values[:width], values[width:].reshape(width, width)
    return products / n - np.outer(rest, rest) / n**2


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitener | None, int]:
    """Learn from the distinct vectors of ``embedding``; returns the whitener, if there are any, and the vectors' width.

    Nulls and vectors that hold a null or a number that isn't finite are left out. If
    vectors differ in width, those of the most frequent width count, of equal ones the greatest.
    """
    widths = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None, 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = _quantised(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([lists], ["x"])

    distinct = saved(_vectors(vectors, widths.width).select("embedding").mapInArrow(run, "x array<long>").distinct(), "whitening")
    sums = _summed(distinct, lambda x: np.r_[len(x), x.sum(axis=0)], "long")
    if not len(sums):
        return None, widths.width
    none = np.zeros(0)
    start = Whitener(int(sums[0]), sums[1:], none, none, none)
    covariance = _covariance(distinct, start.n, start.centred)
    variances, directions = leading((covariance + covariance.T) / 2, components)
    learned = replace(start, directions=directions, variances=variances, explained=variances / max(np.trace(covariance), np.finfo(float).tiny))
    if len(variances):
        error = _covariance(distinct, start.n, learned.whitened) - np.eye(len(variances))
        learned = replace(learned, identity_error=float(np.abs(error).max()))
    return learned, widths.width


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row per vector and component: ``vec_id``, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Vectors that :func:`fitted` leaves out have no rows, and there are only as many
    components as directions in which the vectors differ. Repeated rows are repeated,
    and other columns are ignored.
    """
    learned, width = fitted(vectors, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if learned is None or not len(learned.variances):
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(learned.variances)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                x, rows = _quantised(some.column(1))
                each = pa.array(np.repeat(np.arange(len(x)), count))
                columns = [
                    some.column(0).take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), learned.n)),
                    pa.array(learned.deviations(x), pa.int64()).take(each),
                    pa.array(learned.whitened(x).ravel()),
                    pa.array(np.tile(learned.explained, len(x))),
                    pa.array(np.full(len(each), learned.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return _vectors(vectors, width).selectExpr("cast(vec_id as long) vec_id", "embedding").mapInArrow(run, schema)
