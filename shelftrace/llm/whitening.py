"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The first pass computes the mean and the second multiplies the centred vectors, so a large offset
causes no loss of precision. Each task emits only partial sums. The components are computed by
:mod:`shelftrace.llm.feast`, and applying them needs no shuffle.

A vector is *valid* if all its entries are finite and it has the most common length among such
vectors (the larger on a tie). Null and empty vectors are invalid. Rows are not deduplicated.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, desc, sort_array, struct

from shelftrace.llm.arrays import lengths_to_offsets
from shelftrace.llm.corpus import map_batches, slice_by_size
from shelftrace.llm.feast import compute_leading_eigenpairs

# Every task holds the covariance matrix, which takes 128 MiB at this dimension.
MAX_DIMENSIONS = 4096

_ENTRIES_PER_STEP = 2**20

# Relative tolerance: rounding can make identical vectors differ from their mean by this much.
_ROUNDING = 1e-12


class Moments(NamedTuple):
    count: int
    mean: np.ndarray
    covariance: np.ndarray
    """Population covariance (divided by ``count``)."""


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm ``components`` (rows) by descending ``variances``, fitted to ``count`` vectors."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def _vector_lengths(vectors: pa.Array) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()


def _extract_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``length`` finite entries, and a matrix of them."""
    is_valid = (_vector_lengths(vectors) == length) & (length > 0)
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(False)
        .reshape(is_valid.sum(), length)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for bounds in slice_by_size(
            _vector_lengths(batch[0]), _ENTRIES_PER_STEP, len(batch)
        ):
            yield batch[0][bounds]


def _compute_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts, sums = Counter(), Counter()
        for chunk in _iter_chunks(batches):
            for length in np.unique(_vector_lengths(chunk)).tolist():
                _, matrix = _extract_valid_vectors(chunk, length)
                counts[length] += len(matrix)
                sums[length] += matrix.sum(axis=0)
        for length, count in (+counts).items():
            yield [
                np.full(length, length),
                np.arange(length),
                np.full(length, count),
                sums[length],
            ]

    partials = map_batches(
        vectors, compute_partial_sums, "length int, place int, count long, total double"
    )
    sums = (
        partials.groupBy("length", "place")
        .sum("count", "total")
        .toDF(*partials.columns)
    )
    ordered_totals = sort_array(collect_list(struct("place", "total")))["total"]
    by_length = sums.groupBy("length").agg(
        F.max("count").alias("count"), ordered_totals.alias("totals")
    )
    most_common = by_length.orderBy(desc("count"), desc("length")).first()
    return (
        (most_common["count"], np.array(most_common.totals) / most_common["count"])
        if most_common
        else (0, np.zeros(0))
    )


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """Return the count, mean and covariance of the valid vectors; empty if there are none."""
    vectors = rows.select(rows[column].cast("array<double>"))
    count, mean = _compute_mean(vectors)
    dim = len(mean)
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors have {dim} entries, and at most {MAX_DIMENSIONS} are supported"
        )

    def compute_partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        products = np.zeros((dim, dim))
        for chunk in _iter_chunks(batches):
            centred = _extract_valid_vectors(chunk, dim)[1] - mean
            products += centred.T @ centred
        indices = np.flatnonzero(np.triu(products))
        yield [indices, products.ravel()[indices]]

    partials = map_batches(
        vectors, compute_partial_products, "cell int, product double"
    )
    indices, products = partials.groupBy("cell").sum("product").toArrow().columns
    upper = np.zeros((dim, dim))
    upper.flat[indices.to_numpy()] = products.to_numpy() / count
    if not np.isfinite(upper).all():
        raise ValueError("the entries are too large for their products to fit a double")
    return Moments(count, mean, upper + np.triu(upper, 1).T)


def fit_whitening(
    rows: DataFrame, num_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components of the valid vectors.

    Zero-variance directions cannot be whitened and are dropped, so an empty table or identical
    vectors yield no components. Tied variances get any orthonormal basis of their eigenspace.
    """
    count, mean, covariance = compute_moments(rows, column)
    if np.sqrt(np.trace(covariance)) <= _ROUNDING * np.linalg.norm(mean):
        num_components = 0
    variances, components = compute_leading_eigenpairs(
        rows.sparkSession, covariance, num_components
    )
    return WhiteningModel(
        count, mean, components, variances, float(np.trace(covariance))
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column to ``rows``, which is null for invalid vectors."""
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _extract_valid_vectors(vectors, len(mean))
        offsets = pa.array(
            lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
        )
        values = ((matrix - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return rows.withColumn("whitened", project(rows[column].cast("array<double>")))


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    covariance = compute_moments(rows, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
