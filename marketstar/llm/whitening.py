"""PCA whitening of embeddings: the leading principal components, scaled to unit variance.

The fit never forms the covariance matrix, since Jacobi-Davidson only needs its products with a few
vectors. For each product, tasks centre and multiply their own rows, and Spark sums the results.
Every task emits a small fixed-size block regardless of its data, so duplicates cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.batches import build_list_array
from marketstar.llm.davidson import find_largest_eigenpairs
from marketstar.scratch import materialize, scratch_scope

# Components below this fraction of the largest variance are mostly rounding error.
MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class ScaledMean:
    """The mean, scaled by a power of two (`unit`) to keep squares from overflowing.

    It is split into coarse and fine parts, so vectors far from the origin lose no precision.
    """

    unit: float
    coarse: np.ndarray | float = 0.0
    fine: np.ndarray | float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return (self.coarse + self.fine) * self.unit

    def removed_from(self, rows: np.ndarray) -> np.ndarray:
        return rows / self.unit - self.coarse - self.fine


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `rows` vectors.

    `components` are unit column vectors, sorted by descending standard `deviations`. `explained`
    holds their explained variance ratios. `residual` is the largest residual norm, relative to the
    first component's variance.
    """

    rows: int
    centre: ScaledMean
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    residual: float = 0.0

    @property
    def dimension(self) -> int:
        return len(self.components)


def fit_whitening(
    vectors: DataFrame,
    num_components: int = 32,
    column: str = "embedding",
    is_stored: bool = False,
) -> WhiteningModel:
    """Fit the top `num_components` components of all usable vectors, using population covariance.

    A vector is usable if it has the most common length (ties go to the longer), is neither null
    nor empty, and has no null or non-finite element. Duplicates are counted. Zero-variance
    directions can't be scaled and are dropped, so empty or constant input yields no components.
    Components with equal variance form an arbitrary basis of their eigenspace. Only `column` is read.

    Fitting takes many passes, so the vectors are materialized first unless `is_stored` is set.
    """
    with scratch_scope(vectors.sparkSession):
        dataset = _VectorDataset.of(vectors, column, is_stored)
        if not dataset.total_variance:
            empty = np.empty(0)
            no_components = np.empty((dataset.dimension, 0))
            return WhiteningModel(
                dataset.rows, dataset.centre, no_components, empty, empty
            )
        eigenvalues, components, residuals = find_largest_eigenpairs(
            dataset.multiply, dataset.dimension, num_components
        )
    has_variance = eigenvalues > MIN_VARIANCE * eigenvalues[0]
    return WhiteningModel(
        dataset.rows,
        dataset.centre,
        components[:, has_variance],
        np.sqrt(eigenvalues[has_variance]) * dataset.centre.unit,
        eigenvalues[has_variance] / dataset.total_variance,
        float(np.linalg.norm(residuals, axis=0).max() / eigenvalues[0]),
    )


def whitened(model: WhiteningModel, column: str = "embedding") -> Column:
    """Project vectors onto the components, in standard deviations. Unusable vectors yield null."""
    centre = model.centre
    projection = model.components / (model.deviations / model.centre.unit)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        projected = (
            centre.removed_from(_to_matrix(vectors.drop_null(), len(projection)))
            @ projection
        )
        list_array = build_list_array(
            projected.ravel(), np.full(len(projected), projected.shape[1])
        )
        return list_array.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return project(
        F.when(is_usable(model, column), F.col(column).cast("array<double>"))
    )


def is_usable(model: WhiteningModel, column: str = "embedding") -> Column:
    return is_finite(column) & (F.size(column) == model.dimension)


def is_finite(column: str) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null."""
    elements = F.col(column).cast("array<double>")
    # array_contains returns null if an element is null; array_max and array_min do for empty arrays.
    is_numeric = ~F.array_contains(elements, math.nan)
    is_bounded = (F.array_max(elements) < math.inf) & (
        F.array_min(elements) > -math.inf
    )
    return F.coalesce(is_numeric & is_bounded, F.lit(False))


def identity_error(
    vectors: DataFrame, column: str = "whitened", is_stored: bool = False
) -> float:
    """Return the largest absolute entry of covariance minus identity, or 0 for empty input."""
    with scratch_scope(vectors.sparkSession):
        dataset = _VectorDataset.of(vectors, column, is_stored)
        identity = np.eye(dataset.dimension)
        covariance = (
            dataset.multiply(identity) * dataset.centre.unit**2
            if dataset.rows
            else identity
        )
    return float(np.abs(covariance - identity).max(initial=0))


def exact_squared_deviation(vectors: DataFrame, column: str = "embedding") -> Column:
    """Compute sum((n * x - S)^2) for each of n equal-length integer vectors x whose sum is S.

    This equals n^2 times the squared distance from the mean. It is null on 64-bit overflow.
    """
    int_vector = F.col(column).cast("array<bigint>")
    # Sum the high and low 32 bits separately to avoid overflow.
    split_sums = (
        F.sum(F.shiftright("col", 32)),
        F.sum(F.col("col").bitwiseAND(2**32 - 1)),
    )
    totals = (
        vectors.select(F.posexplode(int_vector))
        .groupBy("pos")
        .agg(F.count("*"), *split_sums)
    )
    totals = sorted(totals.collect())
    n = totals[0][1] if totals else 0
    means = np.array(
        [divmod((high << 32) + low, n) for *_, high, low in totals]
    ).reshape(-1, 2)

    @F.arrow_udf("bigint")
    def deviation(batch: pa.Array) -> pa.Array:
        rows, (quotient, remainder) = _to_matrix(batch, len(means)), means.T
        approx = np.square(n * (rows.astype(float) - quotient) - remainder).sum(axis=1)
        exact = np.square(n * (rows - quotient) - remainder).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=(approx > 1.5 * 2**63) | (exact < 0))

    return deviation(int_vector)


@dataclass(frozen=True)
class _VectorDataset:
    """The usable vectors, materialized once for all passes. Variances use the scale of `centre`."""

    vectors: DataFrame
    dimension: int = 0
    rows: int = 0
    centre: ScaledMean = ScaledMean(1.0)
    total_variance: float = 0.0

    @classmethod
    def of(cls, vectors: DataFrame, column: str, is_stored: bool) -> _VectorDataset:
        vector = F.col(column).cast("array<double>").alias("vector")
        finite_df = vectors.where(is_finite(column)).select(vector)
        stored_df = finite_df if is_stored else materialize(finite_df)
        dimension_stats = stored_df.groupBy(F.size("vector").alias("dimension")).agg(
            F.count("*").alias("rows"),
            F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias(
                "reach"
            ),
        )
        most_common = dimension_stats.orderBy(
            F.desc("rows"), F.desc("dimension")
        ).first()
        if most_common is None:
            return cls(stored_df)
        dataset = cls(
            stored_df.where(F.size("vector") == most_common.dimension),
            most_common.dimension,
            most_common.rows,
        )
        unit = float(np.ldexp(0.5, np.frexp(most_common.reach)[1]))
        coarse_mean = ScaledMean(
            unit, dataset.mean_of(lambda rows: (rows / unit).sum(axis=0))[0]
        )

        def sum_moments(rows: np.ndarray) -> np.ndarray:
            centred = coarse_mean.removed_from(rows)
            return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])

        fine, mean_squares = dataset.mean_of(sum_moments)
        variance = max(float((mean_squares - np.square(fine)).sum()), 0.0)
        return replace(
            dataset, centre=replace(coarse_mean, fine=fine), total_variance=variance
        )

    def multiply(self, block: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by a block of column vectors in a single pass."""
        centre = self.centre

        def multiply_batch(rows: np.ndarray) -> np.ndarray:
            centred = centre.removed_from(rows)
            return (centred @ block).T @ centred

        return self.mean_of(multiply_batch).T

    def mean_of(self, sum_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the results of `sum_batch` over all batches and divide by the row count."""
        dimension = self.dimension

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.ravel(
                sum(
                    sum_batch(_to_matrix(batch["vector"], dimension))
                    for batch in batches
                )
            )
            yield pa.record_batch(
                {"cell": np.arange(len(total)), "value": total.astype(float)}
            )

        partial_sums = self.vectors.mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        return totals["value"].to_numpy().reshape(-1, dimension) / self.rows


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
