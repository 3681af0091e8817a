"""Whitening of embeddings: uncorrelated components of variance one.

The covariance of the vectors is summed on the executors; only matrices of
``d x d`` numbers for vectors of length ``d`` reach the driver.  Its leading
eigenvectors are found there by spectrum slicing: the signs of the pivots of
the LDL' factors of a shifted matrix count the eigenvalues above the shift
(Sylvester's law of inertia), which isolates each one in an interval of its own.
Rayleigh quotient iteration converges to it from there, and two more counts,
just below and above it, certify its number.  Counting is done on a tridiagonal
matrix with the same eigenvalues, where the factors are a simple recurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.vectors import finite_vectors, lengths, matrix

COMPONENTS = 16
ROUNDING = 1e-14  # relative to the largest eigenvalue
LEAST_VARIANCE = 1e-12  # relative to the total; components below it are left out


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``(v - mean) @ projection`` has uncorrelated columns of variance one."""

    n: int  # vectors fitted to
    sums: list[int]  # of each dimension
    projection: np.ndarray  # a column for each component
    explained: list[float]  # share of the total variance of each component
    identity_error: float  # largest entry by which the whitened covariance differs from the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums]) if self.n else np.empty(0)


# -- eigenvalues on the driver --------------------------------------------------


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.sqrt(squares.max(initial=0)) + np.finfo(float).tiny)
    count, pivot = 0, 1.0
    for d, below in zip(diagonal - shift, [0.0, *squares]):
        pivot = d - below / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the symmetric matrix ``a``, falling, and their unit vectors as columns.

    Of equal eigenvalues any orthogonal vectors are returned.  The largest
    entry of each vector is positive.
    """
    form = tridiagonal(a)
    bound = np.abs(a).sum(axis=1).max(initial=0) or 1.0
    slack = ROUNDING * bound * len(a)
    values, vectors = np.empty(0), np.empty((len(a), 0))
    for number in range(1, min(k, len(a)) + 1):
        low, high = -bound - slack, bound + slack
        alone = False
        while not alone and high - low > slack:  # equal eigenvalues stay together
            middle = (low + high) / 2
            if count_above(*form, middle) >= number:
                low = middle
            else:
                high = middle
            alone = count_above(*form, low) == number and count_above(*form, high) == number - 1
        shift = (low + high) / 2
        vector, near = np.random.default_rng(number).normal(size=len(a)), False
        for _ in range(200):
            try:
                vector = np.linalg.solve(a - shift * np.eye(len(a)), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                vector = np.linalg.solve(a - (shift + slack) * np.eye(len(a)), vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= vectors @ (vectors.T @ vector)
            vector /= np.linalg.norm(vector)
            value = vector @ a @ vector
            if near:  # one more step has made the vector as exact as can be
                break
            near = np.linalg.norm(a @ vector - value * vector) <= slack and low - slack <= value <= high + slack
            if low <= value <= high:
                shift = value
            else:  # on its way to another eigenvalue: start again from a narrower interval
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(*form, middle) >= number else (low, middle)
                shift = (low + high) / 2
        if not count_above(*form, value + 4 * slack) < number <= count_above(*form, value - 4 * slack):
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        vector *= np.sign(vector[np.abs(vector).argmax()])
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


# -- sums on the executors ------------------------------------------------------


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of the matrices whose rows ``parts(i, row)`` holds, one matrix for each task."""
    kind = parts.schema["row"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            for i, row in zip(batch.column(0).to_pylist(), matrix(batch.column(1))):
                total[i] = total[i] + row if i in total else row
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([r.tolist() for r in total.values()], _list_of(kind))], ["i", "row"]
        )

    rows = parts.repartition("i").mapInArrow(add, parts.schema).collect()
    return np.array([r["row"] for r in sorted(rows)])


def _list_of(kind: str) -> pa.DataType:
    return pa.list_(pa.int64() if kind == "array<bigint>" else pa.float64())


def _matrix_rows(total: np.ndarray | None, kind: str) -> pa.RecordBatch:
    rows = [] if total is None else total.tolist()
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int64()), pa.array(rows, _list_of(kind))], ["i", "row"])


def _count_and_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in filter(len, batches):
        v = matrix(batch.column(0))
        part = np.concatenate([[len(v)], v.sum(axis=0)])[None]
        total = part if total is None else total + part
    yield _matrix_rows(total, "array<bigint>")


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance, with divisor ``n``, of ``vectors(v)``, or of their projection; centred before multiplying."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            v = matrix(batch.column(0)) - mean
            v = v if projection is None else v @ projection
            total = v.T @ v if total is None else total + v.T @ v
        yield _matrix_rows(total, "array<double>")

    return _summed(vectors.select("v").mapInArrow(products, "i long, row array<double>")) / n


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to ``vectors(v)``: whole numbers (``array<long>``), all of one length.

    Sums are exact.  Components without variance are left out, so there can be
    fewer than ``components``; an empty table gives none.
    """
    sums = _summed(vectors.select("v").mapInArrow(_count_and_sums, "i long, row array<long>"))
    if not len(sums):
        return Whitening(0, [], np.empty((0, 0)), [], 0.0)
    n, *sums = sums[0].tolist()
    mean = np.array([s / n for s in sums])
    spread = covariance(vectors, n, mean)
    values, axes = leading_eigenpairs(spread, components)
    real = values > LEAST_VARIANCE * np.trace(spread)
    projection = axes[:, real] / np.sqrt(values[real])
    error = 0.0
    if real.any():
        error = float(np.abs(covariance(vectors, n, mean, projection) - np.eye(real.sum())).max())
    return Whitening(n, sums, projection, (values[real] / np.trace(spread)).tolist() if real.any() else [], error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors(vec_id, v)`` with ``whitened``, an ``array<double>`` of one number for each component."""
    mean, projection = model.mean, model.projection

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            out = (matrix(batch.column(1)) - mean) @ projection
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out.tolist(), pa.list_(pa.float64()))], ["vec_id", "v", "whitened"])

    return vectors.select("vec_id", "v").mapInArrow(run, "vec_id long, v array<long>, whitened array<double>")


def whole_numbers(table: DataFrame, steps: int, offset: int) -> DataFrame:
    """``vec_id, v`` of an embeddings table: each component in ``steps`` steps per unit, plus ``offset``.

    Rows without id and repeated rows stay; for vectors that are left out see
    :func:`metricloom.llm.vectors.finite_vectors`.  Components beyond
    ``2**40`` count as that much.  Vectors of different lengths have no common
    covariance and are an error.
    """
    found = lengths(table)
    if len(found) > 1:
        raise ValueError(f"vectors have different lengths: {found}; whiten each length by itself")
    most = F.lit(float(1 << 40))
    step = lambda c: F.floor(F.least(F.greatest(c, -most), most) * steps) + F.lit(offset).cast("long")
    return finite_vectors(table).select("vec_id", F.transform("v", step).alias("v"))
