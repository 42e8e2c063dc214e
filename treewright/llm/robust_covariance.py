"""Minimum covariance determinant (MCD) estimation for many groups at once, using only aggregations.

Starting from two initial estimates, concentration steps (Rousseeuw and Van Driessen, 1999) refit each group on its
closest rows. The result with the smaller determinant is selected and refitted once on all of its inliers.
Each step is a single pass: it sums moments per distance bin, then takes whole bins in ascending order plus the
fraction of the next bin needed to complete the subset. A group's rows are never sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from treewright.llm.lookup import LookupTable

BINS_PER_LOG_UNIT = 8
# Iteration stops when no group's log determinant decreases by at least this much.
CONVERGENCE_TOLERANCE = 0.05
REWEIGHT_QUANTILE = 0.975
# Values are rounded to this many decimals before taking exact medians, which bounds their cardinality.
MEDIAN_DECIMALS = 2


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return a chi-square quantile with ``dof`` degrees of freedom, using the Wilson-Hilferty approximation."""
    return dof * _cube_root_of_chi_square(dof).inv_cdf(probability) ** 3


def squared_distance(vector: Column, estimate: Column, n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` under an ``estimate`` from ``fit_mcd``."""
    centered = [vector[i] - estimate.center[i] for i in range(n_features)]
    terms = (
        (1 if row == col else 2)
        * centered[row]
        * centered[col]
        * estimate.precision[row * n_features + col]
        for row, col in _feature_pairs(n_features)
    )
    return greatest(sum(terms), 0.0 * centered[0])


def fit_mcd(
    points: DataFrame,
    min_deviations: Sequence[float],
    support: float,
    max_steps: int = 10,
) -> DataFrame:
    """Fit an ``estimate`` (``center``, ``precision``, ``log_det``) to the ``vector`` arrays of each ``cohort``.

    ``support`` is the fraction of a cohort's rows in each subset. The squares of ``min_deviations`` are added to the
    variances, so the matrix stays invertible when a feature is constant within a subset. ``points`` is read in every
    step, so it should be checkpointed.
    """
    n_features = len(min_deviations)
    estimates = LookupTable(_initial_estimates(points, min_deviations))
    for _ in range(max_steps):
        estimates = LookupTable(
            _concentration_step(
                _with_distances(points, estimates, n_features), min_deviations, support
            )
        )
        is_improving = coalesce(
            F.col("log_det_before") - F.col("estimate.log_det")
            >= CONVERGENCE_TOLERANCE,
            lit(True),
        )
        if estimates.table.filter(is_improving).count() == 0:
            break
    best_estimate = min_by(
        "estimate", struct(F.round("estimate.log_det", 9), "start")
    ).alias("estimate")
    distances = _with_distances(
        points,
        LookupTable(estimates.table.groupBy("key").agg(best_estimate)),
        n_features,
    )
    inliers = distances.filter(
        F.col("distance") <= chi_square_quantile(REWEIGHT_QUANTILE, n_features)
    )
    sums = inliers.groupBy("cohort").agg(*_moment_sums(n_features))
    return sums.select(
        "cohort",
        _estimate_from_moments(min_deviations, REWEIGHT_QUANTILE).alias("estimate"),
    )


def _cube_root_of_chi_square(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(fraction: float, n_features: int) -> float:
    """Return the factor that corrects the underestimated covariance of a normal sample's closest ``fraction``."""
    if fraction >= 1:
        return 1.0
    cutoff = chi_square_quantile(fraction, n_features) / (n_features + 2)
    return fraction / _cube_root_of_chi_square(n_features + 2).cdf(cutoff ** (1 / 3))


def _feature_pairs(n_features: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_features), 2))


def _moments(n_features: int) -> dict[str, Column]:
    vector = F.col("vector")
    first_moments = {f"sum_{i}": vector[i] for i in range(n_features)}
    return (
        {"n": lit(1.0)}
        | first_moments
        | {f"sum_{i}_{j}": vector[i] * vector[j] for i, j in _feature_pairs(n_features)}
    )


def _moment_sums(n_features: int) -> list[Column]:
    return [F.sum(value).alias(name) for name, value in _moments(n_features).items()]


def _with_distances(
    points: DataFrame, estimates: LookupTable, n_features: int
) -> DataFrame:
    joined = estimates.join(points, F.col("cohort"), "inner", spread_by=F.col("vector"))
    return joined.withColumn(
        "distance", squared_distance(F.col("vector"), F.col("estimate"), n_features)
    )


def _initial_estimates(points: DataFrame, min_deviations: Sequence[float]) -> DataFrame:
    """Return each cohort's classical estimate and a diagonal estimate at its coordinatewise median."""
    features = range(len(min_deviations))
    medians = array(
        *(median(F.round(F.col("vector")[i], MEDIAN_DECIMALS)) for i in features)
    )
    sums = points.groupBy(F.col("cohort").alias("key")).agg(
        medians.alias("center"), *_moment_sums(len(features))
    )
    diagonal = lit(
        [
            (row == col) / min_deviations[row] ** 2
            for row in features
            for col in features
        ]
    )
    median_estimate = struct(
        "center", diagonal.alias("precision"), lit(None).cast("double").alias("log_det")
    )
    return sums.select(
        "key",
        posexplode(
            array(_estimate_from_moments(min_deviations, 1.0), median_estimate)
        ).alias("start", "estimate"),
    )


def _concentration_step(
    distances: DataFrame, min_deviations: Sequence[float], support: float
) -> DataFrame:
    n_features = len(min_deviations)
    distance_bin = floor(BINS_PER_LOG_UNIT * log(F.col("distance") + 0.1)).alias("ring")
    prev_log_det = F.max("estimate.log_det").alias("log_det_before")
    bins = distances.groupBy("cohort", "start", distance_bin).agg(
        prev_log_det, *_moment_sums(n_features)
    )
    window = Window.partitionBy("cohort", "start")
    n_preceding = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    bin_weight = least(
        (support * F.sum("n").over(window) - n_preceding) / F.col("n"), lit(1.0)
    )
    selected_bins = bins.withColumn("share", bin_weight).filter(F.col("share") > 0)
    sums = selected_bins.groupBy("cohort", "start", "log_det_before").agg(
        *(
            F.sum(F.col("share") * F.col(name)).alias(name)
            for name in _moments(n_features)
        )
    )
    estimate = _estimate_from_moments(min_deviations, support).alias("estimate")
    return sums.select(
        F.col("cohort").alias("key"), "start", "log_det_before", estimate
    )


def _estimate_from_moments(min_deviations: Sequence[float], fraction: float) -> Column:
    """Build an estimate from the summed moments of the closest ``fraction`` of rows."""
    dim = len(min_deviations)
    scale = _consistency_factor(fraction, len(min_deviations))
    center = [F.col(f"sum_{i}") / F.col("n") for i in range(dim)]
    upper = {
        (i, j): scale * (F.col(f"sum_{i}_{j}") / F.col("n") - center[i] * center[j])
        + (i == j) * min_deviations[i] ** 2
        for i, j in _feature_pairs(dim)
    }
    covariance = array(
        *(
            upper[min(row, col), max(row, col)]
            for row in range(dim)
            for col in range(dim)
        )
    )

    def eliminate(state: Column, pivot_index: Column) -> Column:
        """Apply one step of in-place Gauss-Jordan inversion. The product of the pivots is the determinant."""
        matrix = state.precision
        pivot = state.precision[pivot_index * (dim + 1)]

        def update_entry(value: Column, flat_index: Column) -> Column:
            row = (flat_index / dim).cast("int")
            col = flat_index % dim
            return (
                when(
                    row == pivot_index,
                    when(col == pivot_index, 1.0).otherwise(value) / pivot,
                )
                .when(col == pivot_index, -value / pivot)
                .otherwise(
                    value
                    - matrix[row * dim + pivot_index]
                    * matrix[pivot_index * dim + col]
                    / pivot
                )
            )

        log_det = state.log_det + log(pivot)
        return state.withField("precision", transform(matrix, update_entry)).withField(
            "log_det", log_det
        )

    initial = struct(
        array(*center).alias("center"),
        covariance.alias("precision"),
        lit(0.0).alias("log_det"),
    )
    return aggregate(sequence(lit(0), lit(dim - 1)), initial, eliminate)
