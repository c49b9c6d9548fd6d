"""Whitening of embeddings: rotate vectors onto their principal components, at unit variance.

The covariance is never formed.  It is only applied to a few directions at a
time: each task centres its rows, multiplies them out, and adds up its part, so
a pass over the data returns one small matrix.  A block Jacobi-Davidson
iteration finds the leading eigenvectors from such products.  It solves its
correction equations with a few MINRES steps, all of them in the same passes,
and locks eigenpairs once their residuals reach double precision.

Entries are first rounded down to whole steps and shifted.  Sums of whole
numbers are exact, so the mean is too, and centring loses no digits however
large the shift.

Rows are dropped whose vector is NULL, empty, or holds NULL, NaN or infinite
entries, or entries too large for whole steps in 53 bits.  The most frequent length of the
rest (of equally frequent ones, the longest) sets the dimension; vectors of
another length are dropped as well.  Repeated rows count as often as they occur.
Directions without variance have no component, so equal vectors, a single vector
and an empty table give none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import stored

COMPONENTS = 32
# Whole steps in one unit of an entry, and what is added to their number.
STEPS, SHIFT = 64, 1_000_000
LARGEST = 2.0**52
# Rows that a task multiplies at a time hold about as many numbers.
CHUNK_NUMBERS = 500_000
# MINRES steps for each correction, and the relative residual at which a component is done.
INNER_STEPS, PRECISION = 8, 2.0**-46
MOST_ROUNDS = 200
# Eigenvalues below this share of the largest count as zero.
RANK = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def whole_steps(vector: str) -> Column:
    """A vector in whole steps; NULL where an entry is missing, not finite or too large."""
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS))
    usable = F.forall(vector, lambda v: F.coalesce(
        F.abs(v.cast("double")) * STEPS < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(x, lambda v: v.cast("long") + SHIFT))


@dataclass
class Sums:
    """Number of vectors and exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; whole parts are subtracted as whole numbers."""
        whole = self.sums // self.n
        return (rows - whole.astype(np.int64)) - ((self.sums - whole * self.n) / self.n).astype(float)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Per row, the exact sum of (n x - sum)^2; None where 64 bits do not hold it."""
        near = np.abs(self.centred(rows)).max(axis=1, initial=0) * self.n
        safe = near * near * max(rows.shape[1], 1) < 2.0**62
        off = rows * np.int64(self.n) - self.sums.astype(np.int64)
        out = (off * off).sum(1).astype(object)
        for k in np.flatnonzero(~safe):
            exact = sum((int(v) * self.n - int(s))**2 for v, s in zip(rows[k], self.sums))
            out[k] = exact if exact < 2**63 else None
        return out.tolist()


def matrices(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of a batch as matrices of a bounded size, with their first row's number."""
    vectors = batch.column(column)
    if len(vectors):
        rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        step = max(1, CHUNK_NUMBERS // max(rows.shape[1], 1))
        for start in range(0, len(rows), step):
            yield start, rows[start:start + step]


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray],
           shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``part(rows)`` over all vectors, added up in tasks and then in fewer tasks."""
    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for _, rows in matrices(batch):
                total += part(rows)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["x"])

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1])
        for batch in batches:
            for _, rows in matrices(batch):
                total += rows.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["x"])

    parts = vectors.select("x").mapInArrow(add_rows, "x array<double>")
    fewer = max(1, round(len(vectors.inputFiles())**0.5))
    rows = parts.repartition(fewer).mapInArrow(add_parts, "x array<double>").collect()
    return np.sum([np.array(r.x) for r in rows], axis=0).reshape(shape)


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions that ``new`` adds to an orthonormal basis, orthonormal themselves."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 1e-14] / size[size > 1e-14]
        left, weight, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, weight > 1e-10]
    return new


def corrections(product: Product, found: np.ndarray, values: np.ndarray,
                residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (A - value) t = -residual, all orthogonal to ``found``.

    Each column is an equation of its own; MINRES steps of all columns share
    their passes over the data.
    """
    def off(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    v = off(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.where(beta > 0, beta, 1)
    solution, before = np.zeros_like(v), np.zeros_like(v)
    step, step_before = np.zeros_like(v), np.zeros_like(v)
    c, s, c_before, s_before = (np.ones(v.shape[1]), np.zeros(v.shape[1]),
                                np.ones(v.shape[1]), np.zeros(v.shape[1]))
    left, last = beta.copy(), np.zeros(v.shape[1])
    for _ in range(INNER_STEPS):
        # Lanczos: the next direction, orthogonal to the last two.
        w = off(product(v) - v * values) - before * last
        alpha = (v * w).sum(0)
        w = w - v * alpha
        size = np.linalg.norm(w, axis=0)
        # Rotate the new column of the tridiagonal matrix into triangular form.
        far, near = s_before * last, c_before * last
        upper, diagonal = c * near + s * alpha, c * alpha - s * near
        length = np.hypot(diagonal, size)
        length = np.where(length > 0, length, np.inf)
        c_before, s_before, c, s = c, s, diagonal / length, size / length
        step, step_before = (v - step * upper - step_before * far) / length, step
        solution = solution + step * (c * left)
        left = -s * left
        before, v, last = v, w / np.where(size > 1e-300, size, 1), size
    return off(solution)


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric operator.

    ``product`` applies it to the columns of a matrix.  Fewer than ``wanted``
    come back where the rest of the eigenvalues are zero.
    """
    wanted = min(wanted, size)
    room = min(size, wanted + 8)
    rng = np.random.default_rng(1)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(rng.standard_normal((size, room)), locked)
    applied = product(basis)
    for _ in range(MOST_ROUNDS):
        # The best eigenvectors that the subspace holds.
        inner = basis.T @ applied
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, applied = basis @ turn, applied @ turn
        applied = applied - locked @ (locked.T @ applied)
        residuals = applied - basis * ritz
        largest = max(values.max(initial=0), ritz.max(initial=0))
        done = np.linalg.norm(residuals, axis=0) <= PRECISION * largest
        ready = int(np.argmin(np.r_[done, False]))
        ready = min(ready, wanted - len(values))
        locked = np.c_[locked, basis[:, :ready]]
        values = np.r_[values, ritz[:ready]]
        basis, applied, residuals, ritz = (basis[:, ready:], applied[:, ready:],
                                           residuals[:, ready:], ritz[ready:])
        missing = wanted - len(values)
        if not missing or not basis.shape[1]:
            real = values > RANK * largest
            order = np.argsort(-values[real], kind="stable")
            return values[real][order], locked[:, real][:, order]
        if basis.shape[1] > 3 * room:  # start again from the best directions
            basis, applied = basis[:, :missing + 8], applied[:, :missing + 8]
        ahead = slice(0, missing)
        found = np.c_[locked, basis[:, ahead]]
        new = corrections(product, found, ritz[ahead], residuals[:, ahead])
        new = orthonormal(new, np.c_[locked, basis])
        if not new.shape[1]:
            new = orthonormal(rng.standard_normal((size, missing)), np.c_[locked, basis])
        if new.shape[1]:
            basis, applied = np.c_[basis, new], np.c_[applied, product(new)]
    raise RuntimeError(f"{missing} eigenpairs did not converge in {MOST_ROUNDS} rounds")


@dataclass
class Rotation:
    """The map that takes vectors in whole steps to whitened coordinates."""

    total: Sums
    variances: np.ndarray
    directions: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.total.centred(rows) @ self.directions / np.sqrt(self.variances)


@dataclass
class Whitening:
    """Vectors in whole steps (``x``, beside their other columns) and what whitens them."""

    vectors: DataFrame
    rotation: Rotation
    trace: float

    def identity_error(self) -> float:
        """Largest entry by which the whitened vectors' covariance differs from the identity."""
        turn = self.rotation
        k, n = len(turn.variances), turn.total.n
        mean = summed(self.vectors, lambda rows: turn.project(rows).sum(0)[None], (1, k)) / n

        def products(rows: np.ndarray) -> np.ndarray:
            off = turn.project(rows) - mean
            return off.T @ off

        found = summed(self.vectors, products, (k, k)) / n
        return float(np.abs(found - np.eye(k)).max(initial=0))

    def whitened(self) -> DataFrame:
        """The vectors' other columns with ``whitened`` coordinates and their ``deviation``."""
        kept = [f for f in self.vectors.schema.fields if f.name != "x"]
        names, turn = [f.name for f in kept], self.rotation

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, rows in matrices(batch):
                    out = turn.project(rows)
                    ends = np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c).slice(start, len(rows)) for c in names],
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel())),
                         pa.array(turn.total.deviations(rows), pa.int64())],
                        [*names, "whitened", "deviation"])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
        return self.vectors.mapInArrow(run, f"{schema}, whitened array<double>, deviation long")


def fit(embeddings: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",),
        components: int = COMPONENTS) -> Whitening:
    """Find the leading components of all usable vectors of a table."""
    x = stored(embeddings.select(*keep, whole_steps(vector).alias("x")).where("size(x) > 0"),
               "vectors")
    length = x.groupBy(F.size("x").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).head()
    size, n = (length["size"], length["count"]) if length else (0, 0)
    x = x.where(F.size("x") == size)
    sums = x.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
    total = Sums(max(n, 1), np.array([int(s) for _, s in sorted(map(tuple, sums.collect()))], object))

    def covariance(directions: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            off = total.centred(rows)
            return off.T @ (off @ directions)
        return summed(x, part, directions.shape) / total.n

    squares = summed(x, lambda rows: (total.centred(rows)**2).sum(keepdims=True), (1, 1)) if size else 0
    trace = float(np.sum(squares)) / total.n
    values, directions = (leading_eigenpairs(covariance, size, components) if trace > 0
                          else (np.zeros(0), np.zeros((size, 0))))
    return Whitening(x, Rotation(total, values, directions), trace)


def component_rows(embeddings: DataFrame) -> DataFrame:
    """One row per vector and component, with what the component explains of all variance."""
    fitted = fit(embeddings)
    turn = fitted.rotation
    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in turn.variances])
    return fitted.whitened().select(
        "vec_id", "deviation", F.posexplode("whitened").alias("k", "value")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(turn.total.n).cast("long").alias("n"),
        "deviation", F.col("value").alias("whitened"), F.get(explained, "k").cast("double").alias("explained"),
        F.lit(fitted.identity_error()).alias("identity_error"))
