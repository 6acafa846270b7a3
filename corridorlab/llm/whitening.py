"""Whitening of embeddings: uncorrelated components of unit variance.

Shifted CholeskyQR: the matrix of centred vectors ``A`` is never formed.  Each
pass over the vectors adds up the products of its columns, ``A'A``; the Cholesky
factor ``R`` of that sum makes the columns orthogonal, by a triangular solve for
every vector.  The first pass adds a small shift to the diagonal, so that
rounding cannot break it; two more remove what it left, and the factors are
multiplied.  ``A`` and the small ``R`` share singular values and right singular
vectors: these are the components.

What a task sends has the size of ``R`` whatever the number of vectors.

Defined results: vectors that are null or hold null or non-finite entries are
left out, and so are those of another length than most; repeated vectors count
as often as they occur; a component without variance has no whitened value; a
table without usable vectors gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: Entries are read as whole numbers of this fraction, moved by ``OFFSET``.
STEPS = 1024
OFFSET = 100_000
_PASSES = 3
#: Share of the largest eigenvalue below which a component has no variance.
_NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """``count`` and ``sums`` of the fitted vectors, exact; ``components`` are
    the columns of a matrix, ``variances`` theirs, in falling order."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scales(self) -> np.ndarray:
        """What to divide each component by; not a number without variance."""
        return np.sqrt(np.where(self.variances > _NO_VARIANCE * self.variances.max(initial=0), self.variances, np.nan))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vectors have only finite entries and the usual length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.where((F.size(column) > 0) & F.forall(column, finite))
    usual = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(column) == (usual["n"] if usual else 0))


def _whole(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(-1, size) + OFFSET


def _added(vectors: DataFrame, column: str, part: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of every batch, added up: first in each task, then row by row."""

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch.column(0))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["at", "row"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in zip(batch.column("at").to_pylist(), batch.column("row")):
                values = row.values.to_numpy()
                rows[at] = rows[at] + values if at in rows else values.copy()
        if rows:
            yield pa.record_batch([pa.array(list(rows), pa.int32()), pa.array(list(rows.values()))], names=["at", "row"])

    schema = f"at int, row array<{kind}>"
    found = vectors.select(column).mapInArrow(parts, schema).repartition("at").mapInArrow(add, schema).orderBy("at").collect()
    return np.array([row["row"] for row in found])


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``."""
    out = np.empty_like(rows)
    for at in range(len(factor)):
        out[:, at] = (rows[:, at] - out[:, :at] @ factor[:at, at]) / factor[at, at]
    return out


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """The components of ``usable`` vectors; none without vectors."""
    first = vectors.select(F.size(column).alias("n")).first()
    if first is None:
        return None
    size = first["n"]
    exact = _added(vectors, column, lambda v: np.append(_whole(v, size).sum(axis=0), len(v))[None], "bigint")[0]
    count, sums = int(exact[-1]), exact[:-1]
    mean = sums / count
    factor = np.eye(size)
    for done in range(_PASSES):

        def products(found: pa.Array, factor: np.ndarray = factor) -> np.ndarray:
            rows = _solved(_whole(found, size) - mean, factor)
            return rows.T @ rows

        gram = _added(vectors, column, products, "double")
        if not done:
            total = float(np.trace(gram)) / count
            if not total:
                return Whitening(count, sums, np.eye(size), np.zeros(size), 0.0)
        # Where vectors do not vary, later passes need the shift too.
        shift = np.finfo(float).eps * 11 * size * np.trace(gram) if not done or np.linalg.eigvalsh(gram)[0] < 0.1 else 0.0
        factor = np.linalg.cholesky(gram + shift * np.eye(size)).T @ factor
    _, spread, components = np.linalg.svd(factor)
    return Whitening(count, sums, components.T, spread**2 / count, total)


def identity_error(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the
    largest difference of an entry, over components with variance."""
    scales, mean = fitted.scales(), fitted.sums / fitted.count
    project = (fitted.components / scales)[:, ~np.isnan(scales)]
    if not project.size:
        return 0.0

    def products(found: pa.Array) -> np.ndarray:
        rows = (_whole(found, len(mean)) - mean) @ project
        return rows.T @ rows

    covariance = _added(vectors, column, products, "double") / fitted.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _deviations(rows: np.ndarray, fitted: Whitening) -> list[int]:
    """Sums of the squared entries of ``count * row - sums``, exactly."""
    apart = fitted.count * rows - fitted.sums
    largest = int(np.abs(apart).max(initial=0))
    if largest * largest * len(fitted.sums) >= 1 << 63:
        apart = apart.astype(object)
    return [int(x) for x in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The rows with ``deviation``, the squared distance from the mean times
    ``count`` squared, and ``whitened``, their first components."""
    scales, mean = fitted.scales()[:components], fitted.sums / fitted.count
    project = fitted.components[:, : len(scales)]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _whole(batch.column(column), len(mean))
            values = ((found - mean) @ project / scales).ravel()
            ends = np.arange(0, len(values) + 1, len(scales), dtype=np.int32)
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, from_pandas=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_deviations(found, fitted), pa.decimal128(38, 0)), whitened], names)

    kept = [field for field in vectors.schema.fields if field.name not in ("deviation", "whitened")]
    names = [field.name for field in kept] + ["deviation", "whitened"]
    schema = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + ["deviation decimal(38, 0)", "whitened array<double>"])
    return vectors.select(*[F.col(f"`{field.name}`") for field in kept]).mapInArrow(rows, schema)
