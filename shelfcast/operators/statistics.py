"""Correlation and least squares, each from one aggregate whose size is independent of row count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip, nan_to_null, has_multiple_values
from shelfcast.operators.cleaning import nans_to_nulls
from shelfcast.sources.filesystem import read_parquet
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.workspace import create_summary_table

_INTERCEPT = "(intercept)"
# Eigenvalues of the scaled Gram matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` for each pair of ``column_a`` and ``column_b``.

    Only rows with both values are used. The result is null if either is constant on those rows.
    """

    def build_correlation(column_a: str, column_b: str) -> Column:
        a, b = sorted([column_a, column_b])
        x = F.when(F.isnotnull(b), F.col(a))
        y = F.when(F.isnotnull(a), F.col(b))
        raw_correlation = F.try_divide(
            F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)
        )
        coefficient = (
            F.lit(1.0) if a == b else clip(nan_to_null(raw_correlation), -1.0, 1.0)
        )
        return F.struct(
            F.lit(column_a).alias("column_a"),
            F.lit(column_b).alias("column_b"),
            F.when(has_multiple_values(x) & has_multiple_values(y), coefficient).alias(
                "correlation"
            ),
        )

    correlations = [
        build_correlation(column_a, column_b)
        for column_a, column_b in product(columns, repeat=2)
    ]
    return (
        nans_to_nulls(df)
        .agg(F.array(*correlations).alias("cells"))
        .select(F.inline("cells"))
    )


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the least-squares fit of ``y`` on ``x`` as one row; the fit is null unless ``x`` varies."""
    return df.dropna(subset=[x, y]).agg(
        F.count("*").alias("row_count"),
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def rounded(self, decimals: int) -> LinearModel:
        """Return a copy with rounded coefficients, as the last digits depend on summation order."""
        weights = {
            name: round(weight, decimals) for name, weight in self.weights.items()
        }
        return LinearModel(round(self.intercept, decimals), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        terms = [(_INTERCEPT, self.intercept), *self.weights.items()]
        rows = [(index, *term) for index, term in enumerate(terms)]
        coefficients_df = create_summary_table(
            spark, rows, "term_no int, term string, coefficient double"
        )
        write_parquet(coefficients_df.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        weights = {
            term: value
            for _, term, value in sorted(read_parquet(spark, path).collect())
        }
        return cls(weights.pop(_INTERCEPT), weights)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, weight: Column | None = None
) -> LinearModel:
    """Fit a least-squares model with an intercept and optional row weights on non-null columns.

    Spark sums the pairwise column products in one pass, and only the small normal equations are
    solved on the driver. If the solution is not unique, the minimum-norm solution is returned.
    """
    terms = ["1D", *(f"double(`{name}`)" for name in (*features, target))]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    weighted_df = df.withColumn("_weight", F.lit(1.0) if weight is None else weight)
    sum_exprs = [f"sum({terms[i]} * {terms[j]} * _weight)" for i, j in index_pairs]
    sums = weighted_df.selectExpr(*sum_exprs).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, sums):
        moments[i, j] = moments[j, i] = value or 0.0
    intercept, *weights = _least_norm_solution(
        moments[:-1, :-1], moments[:-1, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def fit_robust(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    variance: Column,
    frequency: Column,
    cauchy_scale: float = 10.0,
    num_iterations: int = 3,
) -> LinearModel:
    """Fit a linear model with Cauchy loss by iteratively reweighted least squares, one pass per step.

    A residual of ``cauchy_scale`` standard deviations halves a row's weight; far larger ones nearly
    zero it. The first iteration has no residuals yet, so it downweights all high-variance rows.

    Args:
        variance: Expected variance of the row's target; at least 1.
        frequency: Number of observations the row represents.
    """
    model = LinearModel(0.0, {})
    for iteration in range(num_iterations):
        scaled_squared_error = (F.col(target) - model.predict()) ** 2 / (
            variance * cauchy_scale**2
        )
        weight = (
            frequency
            / (1 + scaled_squared_error)
            / (variance if iteration else variance**2)
        )
        model = fit_least_squares(df, features, target, weight)
    return model


def _least_norm_solution(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Find the minimum-norm solution of the normal equations, scaling features to determine rank."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero] / scale[:, None]
    solution = (
        range_basis @ (range_basis.T @ (rhs / scale) / eigenvalues[is_nonzero]) / scale
    )
    return solution - null_basis @ np.linalg.lstsq(null_basis, solution, rcond=None)[0]
