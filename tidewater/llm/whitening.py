"""Whitening of embedding vectors by shifted CholeskyQR.

The centred vectors are orthogonalised in a few passes over the data.  Each
pass sums their Gram matrix, factors it and solves against the factor.  The
factors multiply up to R of a QR decomposition.  R is small, and its singular
value decomposition holds the principal components.  Working on R instead of
the covariance keeps directions of little variance accurate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import summed, written

STEPS, OFFSET = 64, 1_000_000  # an entry c counts as floor(64 c) + 1000000
_LARGEST = 2.0**61
_ROWS = 512
_PASSES = 8


def on_grid(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x`` (the entries as packed 64-bit integers) of every usable row.

    Null vectors and those with null, NaN or infinite entries are left out, as
    are entries too large for a 64-bit integer.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for value in batch.column(1):
                entries = np.floor(STEPS * np.array(value.as_py() or [], float))  # a null entry becomes NaN
                usable = len(entries) and (np.abs(entries) < _LARGEST).all()
                packed.append((entries.astype("<i8") + OFFSET).tobytes() if usable else None)
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["key", "x"])
            yield found.filter(found.column("x").is_valid())

    return rows.mapInArrow(pack, rows.select("key", F.lit(b"").alias("x")).schema)


def _matrix(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), "<i8").reshape(len(values), -1)


def column_sums(vectors: DataFrame) -> list[int]:
    """Exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + _matrix(batch.column(0).to_pylist()).sum(0)
        sums = np.atleast_1d(total) if np.ndim(total) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.int64())], ["dimension", "total"])

    found = vectors.mapInArrow(add, "dimension int, total long").groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(row["total"]) for row in found.orderBy("dimension").collect()]


class Centre:
    """Subtracts the mean of ``n`` integer vectors without losing digits to its size."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.near = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.near) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sums)^2, exact; null if it needs more than 64 bits."""
        rough = ((self.centred(x) * self.n) ** 2).sum(1)
        exact = ((self.n * (x - self.near) - self.rest) ** 2).sum(1)
        return [e if r < 9.2e18 else None for r, e in zip(rough.tolist(), exact.tolist(), strict=True)]


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q with Q ``factor`` = ``rows`` for an upper triangular factor, a column at a time."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def orthogonal_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """R of the QR decomposition of the centred vectors.

    The shift keeps the factorisation defined when dimensions depend on each
    other.  Passes end when the Gram matrix is a projection: the identity, but
    for directions without variance, which it takes out of R.
    """
    width = len(centre.near)
    factors: list[np.ndarray] = []
    composed = np.eye(width)
    while True:
        def add(total: np.ndarray, values: list[bytes], factors: tuple = tuple(factors)) -> None:
            rows = centre.centred(_matrix(values))
            for factor in factors:
                rows = solve_triangular(rows, factor)
            total += rows.T @ rows

        gram = summed(vectors, width, width, add, together=_ROWS, slice_rows=8)
        if len(factors) > 1 and (np.abs(gram @ gram - gram).max() < 1e-12 or len(factors) == _PASSES):
            return gram @ composed
        shift = 10 * width * np.finfo(float).eps * max(np.trace(gram), 1e-200)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
        composed = factors[-1] @ composed


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Mean and components are fitted to the ``n`` distinct vectors, so copies
    don't pull them.  ``deviation`` is the vector's exact squared distance from
    the mean, times n squared.  ``explained`` is the component's share of the
    variance.  ``identity_error`` is how far the covariance of all whitened
    distinct vectors is from the identity.  Only vectors of the most common
    length count, the shorter one if two are as common.  Directions without
    variance have no component; so an empty table or equal vectors give no rows.
    """
    rows = written(on_grid(vectors, key, vector), "whitening-vectors")
    kind = rows.select(F.col("key").alias(key)).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = rows.groupBy(F.octet_length("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.octet_length("x") == length["length"])
    distinct = written(rows.select("x").distinct(), "whitening-distinct")
    centre = Centre(distinct.count(), column_sums(distinct))

    n, width = centre.n, len(centre.near)
    _, singular, directions = np.linalg.svd(orthogonal_factor(distinct, centre))
    taken = min(components, int((singular > 1e-11 * max(singular[0], 1e-11)).sum()))
    projection = directions[:taken].T / (singular[:taken] / np.sqrt(n))
    explained = singular[:taken] ** 2 / max((singular**2).sum(), np.finfo(float).tiny)

    def add(total: np.ndarray, values: list[bytes]) -> None:
        found = np.c_[centre.centred(_matrix(values)) @ projection, np.ones(len(values))]
        total += found.T @ found

    second = summed(distinct, taken + 1, taken + 1, add, together=_ROWS) / n
    covariance = second[:taken, :taken] - np.outer(second[taken, :taken], second[taken, :taken])
    error = float(np.abs(covariance - np.eye(taken)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not taken:
                continue
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i8").reshape(-1, width)
            each = pa.array(np.repeat(np.arange(len(x)), taken))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, taken + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                pa.array(centre.deviations(x), pa.int64()).take(each), pa.array((centre.centred(x) @ projection).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
