"""Whitening of embeddings with eigenvectors found by contour integration (FEAST).

The covariance of all distinct vectors is summed up on the executors, centred
before multiplying. Its eigenvalues are cut into intervals by counting signs
of pivots (inertia). Per interval, quadrature along a circle in the complex
plane solves shifted systems, which projects random vectors onto the
eigenvectors inside; Rayleigh-Ritz extracts them, and the inertia tells
whether one is missing. Only sums whose size depends on the dimension reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lineage import cut_lineage
from ..sources import read_table

NODES = 8
EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of the shifted matrix."""
    rest = matrix - shift * np.eye(len(matrix))
    least = EPS * max(1e-300, np.abs(matrix).max())
    above = 0
    while len(rest):
        at = int(np.abs(np.diag(rest)).argmax())  # the largest pivot first keeps the rest small
        rest[[0, at]] = rest[[at, 0]]
        rest[:, [0, at]] = rest[:, [at, 0]]
        pivot = rest[0, 0] if abs(rest[0, 0]) > least else -least
        above += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:]) / pivot
    return above


def intervals(matrix: np.ndarray, wanted: int, most: int = 8) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that together hold at least the ``wanted`` largest non-zero eigenvalues."""
    top = np.abs(matrix).sum(axis=1).max() * (1 + 1e-6)
    floor = top * len(matrix) * EPS * 8
    open_parts, found = [(floor, top, count_above(matrix, floor))], []
    while open_parts and sum(part[2] for part in found) < wanted:
        low, high, inside = open_parts.pop()
        if not inside:
            continue
        if inside <= most or high - low < 1e-9 * top:  # equal eigenvalues stay together
            found.append((low, high, inside))
            continue
        middle = (low + high) / 2
        upper = count_above(matrix, middle) - sum(part[2] for part in found)
        open_parts += [(low, middle, inside - upper), (middle, high, upper)]
    return found


def project(matrix: np.ndarray, low: float, high: float, inside: int, rounds: int = 40) -> np.ndarray:
    """Orthonormal eigenvectors of all eigenvalues in an interval."""
    size = min(len(matrix), 2 * inside + 8)
    basis = np.random.default_rng(0).standard_normal((len(matrix), size))
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(NODES) + 0.5) / NODES  # the lower half mirrors the upper one
    scale = np.abs(matrix).sum(axis=1).max()
    for _ in range(rounds):
        filtered = np.zeros_like(basis)
        for turn in np.exp(1j * angles):
            shifted = (centre + radius * turn) * np.eye(len(matrix)) - matrix
            filtered += (radius * turn * np.linalg.solve(shifted, basis)).real / NODES
        frame = np.linalg.qr(filtered)[0]
        values, mixed = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ mixed
        own = (values > low) & (values <= high)
        off = np.linalg.norm(matrix @ basis[:, own] - basis[:, own] * values[own], axis=0)
        if own.sum() == inside and off.max(initial=0) <= 64 * EPS * scale:
            return basis[:, own]
    if own.sum() < inside:
        raise ArithmeticError(f"found {own.sum()} of {inside} eigenvectors between {low} and {high}")
    return basis[:, own]


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest non-zero eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns."""
    parts = [project(matrix, *part) for part in intervals(matrix, wanted)] if matrix.any() else []
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    frame = np.linalg.qr(np.hstack(parts))[0]
    values, mixed = np.linalg.eigh(frame.T @ matrix @ frame)
    order = np.argsort(-values)[:wanted]
    return values[order], frame @ mixed[:, order]


def added_up(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(block)`` over all blocks of vectors, a table of ``kind``, added up on the executors."""

    def numbers(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(numbers(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, own in zip(batch.column(0).to_pylist(), numbers(batch.column(1))):
                totals[row] = totals.get(row, 0) + own
        if totals:
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(totals), pa.int32()), "sums": list(totals.values())})

    schema = f"row int, sums array<{kind}>"
    sums = vectors.select(column).mapInArrow(partial, schema).repartition("row").mapInArrow(add, schema)
    return np.array([r.sums for r in sorted(sums.collect())])  # as many rows as dimensions at most


@dataclass
class Whitening:
    """What :func:`fit_whitening` learns: counts, sums and eigenpairs of the distinct vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` on the components, each with variance one."""
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, column: str, components: int = 16) -> Whitening | None:
    """Learn from every distinct vector once; ``column`` holds arrays of longs of one length.

    Components whose eigenvalue is zero are left out, since nothing varies
    along them. Without vectors there is nothing to learn.
    """
    fit = cut_lineage(vectors.select(column).distinct())
    sums = added_up(fit, column, lambda x: np.append(len(x), x.sum(axis=0))[None], "long")
    if not len(sums):
        return None
    n, total = int(sums[0, 0]), sums[0, 1:]
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = added_up(fit, column, products, "double") / n
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    model = Whitening(n, total, values, axes, float(np.trace(covariance)), 0.0)
    if len(values):
        def spread(x: np.ndarray) -> np.ndarray:
            white = model.apply(x)
            return np.vstack([white.T @ white, white.sum(axis=0)])

        moments = added_up(fit, column, spread, "double") / n
        model.identity_error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    return model


def whitened(x: Column, model: Whitening) -> Column:
    """A column with the whitened vector, an array of doubles."""

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        return pa.array(list(model.apply(rows)), pa.list_(pa.float64())) if len(rows) else pa.array([], pa.list_(pa.float64()))

    return apply(x)


def deviation(x: Column, model: Whitening) -> Column:
    """The squared distance of ``n`` times the vector from the sum of all, exact; null where a long can't hold it."""

    @F.arrow_udf("long")
    def measure(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        off = rows * model.n - model.sums
        exact = (off.astype(float)**2).sum(axis=1) < 9e18
        return pa.array((off * off).sum(axis=1), pa.int64(), mask=~exact)

    return measure(x)


def whole_vectors(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is complete: with entries, all of them finite, and as long as most others (ties: the longest)."""
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    kept = table.where((F.size(column) > 0) & usable)
    length = kept.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size(column) == (length[0] if length else 0))


def embedding_components(spark: SparkSession, tables_dir: str, components: int = 16) -> DataFrame:
    """Every embedding on the leading components, one row each, with how much they explain and how white the result is.

    Entries are taken in steps of 1/64. Rows with unusable vectors are left out.
    """
    table = whole_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    rows = table.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    model = fit_whitening(rows, "x", components)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    scored = rows.select("vec_id", deviation(rows["x"], model).alias("deviation"), whitened(rows["x"], model).alias("white"))
    return (scored.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
