"""Whitening of embeddings with exact sums of products.

Vectors become whole numbers (``floor(scale * entry)``), and every different one
counts once. To add up the products of two dimensions, a block of vectors is
shifted to start from zero and cut into bit planes: bit ``a`` of a dimension
over all rows of the block, packed into 64-bit words. Then

    sum over rows of u_i * u_j  =  sum over a, b of  2**(a + b) * popcount(plane_ia & plane_jb)

without rounding. Sums of blocks are added up by Spark, the covariance is
centred in whole numbers, and only then turned into floating-point numbers for
the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = pa.decimal128(38, 0)
#: Sums are added up in two parts, as a single one may have more than 38 digits.
HALF = 1 << 64
#: Vectors whose bit planes are held at a time.
BLOCK = 16_384


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the different whole-number vectors, and their leading components.

    ``axes`` holds one unit eigenvector a column, by falling eigenvalue.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.eigenvalues / self.total_variance).tolist()


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return vector.isNotNull() & finite


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda v: F.floor(v.cast("double") * F.lit(float(scale))))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The lists as rows of 64-bit integers; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of ``x`` per column and of the products of its columns, as Python integers."""
    rows, width = x.shape
    least = x.min(axis=0)
    shifted = np.ascontiguousarray((x.view(np.uint64) - least.view(np.uint64)).T)
    bits = max(1, int(shifted.max(initial=0)).bit_length())
    planes = np.zeros((width, bits, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1)
        planes[:, b, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    weights = np.array([1 << b for b in range(bits)], object)
    own = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ weights
    cross = np.zeros((width, width), object)
    for i in range(width):
        for b in range(bits):
            shared = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            cross[i, i:] += (shared.astype(object) @ weights) << b
    least = least.astype(object)
    cross += np.triu(np.outer(least, own) + np.outer(own, least) + rows * np.outer(least, least))
    return own + rows * least, cross


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums as ``(i, j, high * HALF + low)``: products of dimensions, sums in row -1, the count in (-1, -1)."""
    count, sums, cross = 0, np.zeros(0, object), np.zeros((0, 0), object)
    for batch in batches:
        for part in (batch.column(0).slice(k, BLOCK) for k in range(0, batch.num_rows, BLOCK)):
            x = _matrix(part)
            count += len(x)
            if x.shape[1] == 0:
                continue
            own, both = products(x)
            if len(own) > len(sums):
                (sums, own), (cross, both) = (own, sums), (both, cross)
            sums[: len(own)] += own
            cross[: len(own), : len(own)] += both
    i, j = np.triu_indices(len(sums))
    first = np.concatenate(([-1], np.full(len(sums), -1), i)).astype(np.int32)
    second = np.concatenate(([-1], np.arange(len(sums)), j)).astype(np.int32)
    totals = [divmod(int(v), HALF) for v in (count, *sums, *cross[i, j])]
    high, low = (pa.array([Decimal(t[k]) for t in totals], WHOLE) for k in range(2))
    yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), high, low], ["i", "j", "high", "low"])


def components(n: int, sums: list[int], cross: dict[tuple[int, int], int], most: int) -> Whitening:
    """The leading eigenvectors of the covariance; those without variance are left out."""
    width = len(sums)
    covariance = np.zeros((width, width))
    for (i, j), total in cross.items():
        covariance[i, j] = covariance[j, i] = (n * total - sums[i] * sums[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > width * np.finfo(float).eps * values.max(initial=0)
    values, vectors = values[real][:most], vectors[:, real][:, :most]
    whitened = (vectors / np.sqrt(values)).T @ covariance @ (vectors / np.sqrt(values))
    error = float(np.abs(whitened - np.eye(len(values))).max(initial=0))
    return Whitening(n, sums, vectors, values, float(np.trace(covariance)), error)


def fit_whitening(vectors: DataFrame, embedding: str = "embedding", most: int = 4, scale: int = 256) -> Whitening:
    """Up to ``most`` components of all different vectors of ``vectors``.

    Null vectors and those with a null, infinite or undefined entry are left
    out. A shorter vector counts as ending in zeros. Only sums reach the driver,
    one for each pair of dimensions. An empty table has no components.
    """
    vector = F.col(embedding)
    distinct = vectors.where(_usable(vector)).select(_whole(vector, scale).alias("x")).distinct()
    parts = distinct.mapInArrow(_sums, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    totals = {(r.i, r.j): int(r.high) * HALF + int(r.low) for r in sums.collect()}
    n = totals.pop((-1, -1), 0)
    first = sorted(j for i, j in totals if i == -1)
    return components(n, [totals.pop((-1, j)) for j in first], totals, most)


def whiten(
    vectors: DataFrame, model: Whitening, embedding: str = "embedding", name: str = "whitened", scale: int = 256
) -> DataFrame:
    """The usable rows of ``vectors`` with the struct column ``name``.

    ``name.deviation`` is the exact sum over all dimensions of
    ``(n * x - sum) ** 2`` (null beyond 38 digits), and ``name.values`` the vector along each component,
    in units of its standard deviation. A column already called ``name`` is replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        width, sums = len(model.sums), np.array(model.sums, object)
        scaled = model.axes / np.sqrt(model.eigenvalues)
        for batch in batches:
            x = _matrix(batch, width)
            most = model.n * int(np.abs(x.astype(float)).max(initial=0) + 1) + max(map(abs, model.sums), default=0)
            kind = np.int64 if width * most * most < 1 << 63 else object
            centred = x.astype(kind) * model.n - sums.astype(kind)
            squares = [int(d) for d in (centred * centred).sum(axis=1)]
            deviations = pa.array([Decimal(d) if d < 10**38 else None for d in squares], WHOLE)
            values = (centred.astype(float) / max(model.n, 1)) @ scaled
            yield pa.StructArray.from_arrays([deviations, pa.array(list(values), pa.list_(pa.float64()))], ["deviation", "values"])

    udf = F.arrow_udf(apply, "struct<deviation:decimal(38,0),values:array<double>>")
    return vectors.where(_usable(F.col(embedding))).withColumn(name, udf(_whole(F.col(embedding), scale)))
