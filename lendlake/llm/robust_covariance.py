"""Minimum covariance determinant (MCD) estimation for all groups of a table at once, using only Spark expressions.

The estimate is the mean and covariance of the fixed-size subset of a group whose covariance has the smallest
determinant, so the remaining rows cannot skew it however extreme they are. It is found with the concentration
steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999): select the rows closest to the estimate, re-estimate from them, and repeat while the
determinant decreases. As in Boudt et al., "The Minimum Regularized Covariance Determinant Estimator" (2020),
a fixed diagonal is added for regularization, since a feature that is 0 in most rows would make the covariance singular.

A C-step never sorts a group's rows. They are pre-aggregated into narrow distance bins (the ``shell`` column) before
the shuffle, and the closest bins are then selected, the last with a fractional weight. A group of any size therefore
reaches a task as a bounded number of partial sums. Only groups that have not converged run the next step.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.joins import union_all
from lendlake.sources.workspace import materialize, temporary_steps

# Number of squared-distance bins per factor of e. All values above e**32 fall into the last bin.
BINS_PER_LOG_UNIT = 64
_MAX_DISTANCE_BIN = 32 * BINS_PER_LOG_UNIT
# The fraction of a normal distribution retained by the final reweighting step, which improves statistical efficiency.
_REWEIGHTING_QUANTILE = 0.975
# A group has converged once a step lowers its log determinant by less than this.
_MIN_IMPROVEMENT = 0.01


@dataclass(frozen=True)
class RobustCovariance:
    """Per-group MCD estimator. Rows must have a non-null ``group`` and a finite value in each feature column.

    Attributes:
        resolutions: for each feature column, a difference too small to matter. Its square is added to the variance.
        support: the fraction of each group that the estimate is based on, from 0.5 to 1.
    """

    resolutions: Mapping[str, float]
    support: float = 0.75

    def __post_init__(self) -> None:
        if not 0.5 <= self.support <= 1:
            raise ValueError(f"support must lie from 0.5 to 1, not {self.support!r}")
        if not self.resolutions or not all(
            0 < value < math.inf for value in self.resolutions.values()
        ):
            raise ValueError("there must be columns, each with a resolution above 0")

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each ``group``'s ``center`` and its covariance's ``log_det`` and row-major inverse, ``precision``.

        This is the reweighted estimate, recomputed from all rows that the raw estimate does not flag as outliers.
        ``df`` is scanned once per step, so materialize it if it is expensive to compute.
        """
        with temporary_steps() as keep_result:
            raw_estimates = materialize(self.concentrate(df))
            is_inlier = self.squared_distance() <= chi_square_quantile(
                _REWEIGHTING_QUANTILE, len(self.resolutions)
            )
            corrected = self._inverted(raw_estimates, self._consistency(self.support))
            inlier_sums = (
                df.join(corrected, "group")
                .filter(is_inlier)
                .groupBy("group")
                .agg(*self._sums())
            )
            reweighted = self._inverted(
                self._moments(inlier_sums, "group"),
                self._consistency(_REWEIGHTING_QUANTILE),
            )
            return keep_result(
                reweighted.select("group", "center", "precision", "log_det")
            )

    def concentrate(self, df: DataFrame) -> DataFrame:
        """Run C-steps to convergence and return each ``group``'s raw ``center``, ``covariance`` and ``log_det``.

        Two initial estimates are tried: the mean and covariance of all rows, and the medians with a diagonal
        covariance. The result with the lowest determinant is returned.
        """
        unconverged = materialize(self._starts(df))
        iterations = []
        while not iterations or not unconverged.isEmpty():
            previous = unconverged.select(
                "group", "start", F.col("log_det").alias("earlier")
            )
            iterations.append(
                materialize(
                    self._step(df, unconverged).join(previous, ["group", "start"])
                )
            )
            unconverged = iterations[-1].filter(
                F.col("log_det") < F.col("earlier") - _MIN_IMPROVEMENT
            )
        best = F.min(F.struct("log_det", "center", "covariance")).alias("best")
        return (
            union_all(iterations).groupBy("group").agg(best).select("group", "best.*")
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of a row joined with its group's ``center`` and ``precision``."""
        n_features = len(self.resolutions)
        deltas = [
            f"(`{name}` - center[{i}])" for i, name in enumerate(self.resolutions)
        ]
        terms = (
            f"{2 - (i == j)} * precision[{i * n_features + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self._pairs()
        )
        return F.abs(F.expr(" + ".join(terms)))

    def _starts(self, df: DataFrame) -> DataFrame:
        mean_start = self._moments(
            df.groupBy("group").agg(*self._sums()), "group"
        ).withColumn("start", F.lit("mean"))
        zero_covariance = F.array_repeat(F.lit(0.0), len(self.resolutions) ** 2)
        median_start = self._medians(df).withColumns(
            {"covariance": zero_covariance, "start": F.lit("median")}
        )
        return self._inverted(mean_start.unionByName(median_start)).withColumn(
            "log_det", F.lit(math.inf)
        )

    def _medians(self, df: DataFrame) -> DataFrame:
        """Return each group's medians as ``center``, using a histogram of each column rounded to its resolution."""
        rounded = [
            F.round(F.col(name) / resolution) * resolution
            for name, resolution in self.resolutions.items()
        ]
        exploded = df.select(
            "group", F.posexplode(F.array(*rounded)).alias("column", "value")
        )
        value_counts = exploded.groupBy("group", "column", "value").count()
        medians = value_counts.groupBy("group", "column").agg(
            F.percentile("value", 0.5, F.col("count")).alias("value")
        )
        sorted_medians = F.sort_array(F.collect_list(F.struct("column", "value")))
        return medians.groupBy("group").agg(sorted_medians["value"].alias("center"))

    def _step(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        keys = ["group", "start"]
        distance_bin = F.least(
            F.floor(F.log1p(self.squared_distance()) * BINS_PER_LOG_UNIT),
            F.lit(_MAX_DISTANCE_BIN),
        )
        joined = df.join(estimates.select(*keys, "center", "precision"), "group")
        bin_sums = joined.groupBy(*keys, distance_bin.alias("shell")).agg(*self._sums())
        window = Window.partitionBy(*keys)
        support_size = F.ceil(F.sum("n").over(window) * self.support)
        n_closer = F.sum("n").over(window.orderBy("shell")) - F.col("n")
        selected_bins = bin_sums.withColumn(
            "part", F.least((support_size - n_closer) / F.col("n"), F.lit(1.0))
        ).filter("part > 0")
        weighted_sums = [
            F.sum(F.col(name) * F.col("part")).alias(name)
            for name in bin_sums.drop(*keys, "shell").columns
        ]
        return self._inverted(
            self._moments(selected_bins.groupBy(*keys).agg(*weighted_sums), *keys)
        )

    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.resolutions)), 2))

    def _sums(self) -> list[Column]:
        names = [f"`{name}`" for name in self.resolutions]
        sum_exprs = [f"sum({name}) AS sum_{i}" for i, name in enumerate(names)]
        sum_exprs += [
            f"sum({names[i]} * {names[j]}) AS sum_{i}_{j}" for i, j in self._pairs()
        ]
        return [F.expr(expr) for expr in ("count(*) AS n", *sum_exprs)]

    def _moments(self, sums: DataFrame, *keys: str) -> DataFrame:
        indices = range(len(self.resolutions))
        center = ", ".join(f"sum_{i} / n" for i in indices)
        covariances = (
            f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
            for i, j in product(indices, repeat=2)
        )
        return sums.selectExpr(
            *keys,
            f"array({center}) AS center",
            f"array({', '.join(covariances)}) AS covariance",
        )

    def _inverted(self, estimates: DataFrame, scale: float = 1.0) -> DataFrame:
        """Add ``precision`` and ``log_det`` for the regularized matrix ``scale * covariance + diag(resolutions**2)``."""
        resolutions = list(self.resolutions.values())
        diagonal = F.lit(
            [
                float(resolution**2 * (i == j))
                for i, resolution in enumerate(resolutions)
                for j in range(len(resolutions))
            ]
        )
        regularized = F.zip_with(
            "covariance", diagonal, lambda cov, ridge: cov * scale + ridge
        )
        inverse = F.inline(F.array(invert_matrix(regularized, len(resolutions))))
        return estimates.drop("precision", "log_det").select(
            "*", inverse.alias("precision", "log_det")
        )

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor: a normal distribution's covariance over that of its central ``fraction``."""
        n_features = len(self.resolutions)
        return (
            fraction
            / chi_square_cdf(chi_square_quantile(fraction, n_features), n_features + 2)
            if fraction < 1
            else 1.0
        )


def invert_matrix(matrix: Column, size: int) -> Column:
    """Return the ``inverse`` and ``log_det`` of a row-major positive definite matrix, by Gauss-Jordan elimination."""

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["inverse"]
        pivot = entries[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            column = index % size
            in_pivot_row = index - column == k * size
            in_pivot_column = column == k
            pivot_column_entry = entries[index - column + k]
            pivot_row_entry = entries[k * size + column]
            numerator = (
                F.when(in_pivot_row & in_pivot_column, 1.0)
                .when(in_pivot_row, entry)
                .when(in_pivot_column, -entry)
            )
            return F.coalesce(
                numerator / pivot, entry - pivot_column_entry * pivot_row_entry / pivot
            )

        return F.struct(
            F.transform(entries, update_entry).alias("inverse"),
            (acc["log_det"] + F.ln(pivot)).alias("log_det"),
        )

    initial = F.struct(matrix.alias("inverse"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(range(size))), initial, eliminate)


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at a positive value, using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    terms = range(int(half + 12 * math.sqrt(half)) + 30)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, found by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
