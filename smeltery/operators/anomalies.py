"""Multivariate anomaly scoring with a robust Mahalanobis distance."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from smeltery.functions.sql import literal, quote, array_of_structs
from smeltery.operators.frames import with_expressions

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349
_CLIP_SIGMAS = 3
_MIN_VARIANCE = 0.05


def score_anomalies(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Score each row by its Mahalanobis distance over ``features``, a map of names to SQL.

    ``main_feature`` is the feature that contributes most to the distance. Features are standardized
    by median and interquartile range, and correlations use clipped values, to prevent outlier
    masking. Null features are excluded rather than imputed: each null pattern has its own inverse
    correlation matrix, which is practical for up to about eight features.

    ``anomaly_score`` is the distance converted to a z-score, so it is comparable across any number
    of ``known_features``: about one in a thousand non-anomalous rows scores above 3.
    """
    feature_exprs = [
        f"IF(abs({sql}) < double('inf'), double({sql}), NULL)"
        for sql in features.values()
    ]
    standardized_df = with_expressions(
        df, _z=f"array({', '.join(_standardize(df, feature_exprs))})"
    )
    indices = range(len(features))
    bitmask = " + ".join(f"IF(_z[{i}] IS NULL, 0, {2**i})" for i in indices)
    inverses = _invert_by_null_pattern(
        _compute_correlation_matrix(standardized_df, len(features))
    )
    with_inverse_df = with_expressions(
        standardized_df,
        _inverse=f"from_json('{inverses}', 'array<array<array<double>>>')[{bitmask}]",
        known_features=f"bit_count({bitmask})",
    )

    def build_contribution(i: int) -> str:
        dot_product = " + ".join(
            f"_inverse[{i}][{j}] * coalesce(_z[{j}], 0)" for j in indices
        )
        return f"_z[{i}] * ({dot_product})"

    contributions_df = with_expressions(
        with_inverse_df, _shares=f"array({', '.join(map(build_contribution, indices))})"
    )
    squared_distance = " + ".join(f"coalesce(_shares[{i}], 0)" for i in indices)
    named_contributions = array_of_structs(
        {"share": f"_shares[{i}]", "name": literal(name)}
        for i, name in enumerate(features)
    )
    return contributions_df.selectExpr(
        *map(quote, df.columns),
        "known_features",
        f"{_chi_square_to_z_score(squared_distance, 'nullif(known_features, 0)')} AS anomaly_score",
        f"IF(known_features > 0, array_max({named_contributions}).name, NULL) AS main_feature",
    )


def _chi_square_to_z_score(chi_square: str, degrees_of_freedom: str) -> str:
    """Return SQL that converts a chi-square statistic to a z-score (Wilson-Hilferty approximation)."""
    variance = f"2 / (9 * {degrees_of_freedom})"
    return f"(cbrt(({chi_square}) / {degrees_of_freedom}) - 1 + {variance}) / sqrt({variance})"


def _standardize(df: DataFrame, feature_exprs: Sequence[str]) -> list[str]:
    stats_exprs = (
        f"struct(percentile_approx({sql}, array(0.25, 0.5, 0.75)), stddev_pop({sql}))"
        for sql in feature_exprs
    )
    standardized_exprs = []
    for sql, (quartiles, stddev) in zip(
        feature_exprs, df.selectExpr(*stats_exprs).first(), strict=True
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scale = (q3 - q1) / _NORMAL_IQR or stddev or 1.0
        standardized_exprs.append(f"({sql} - {literal(median)}) / {literal(scale)}")
    return standardized_exprs


def _compute_correlation_matrix(
    standardized_df: DataFrame, num_features: int
) -> np.ndarray:
    def clip(index: int) -> str:
        return f"sign(_z[{index}]) * least(abs(_z[{index}]), {_CLIP_SIGMAS})"

    pairs = list(combinations(range(num_features), 2))
    correlation_exprs = ", ".join(
        f"try_divide(covar_pop({clip(i)}, {clip(j)}), "
        f"stddev_pop({clip(i)}) * stddev_pop({clip(j)}))"
        for i, j in pairs
    )
    correlations, _ = standardized_df.selectExpr(
        f"array({correlation_exprs})", "count(*)"
    ).first()
    matrix = np.eye(num_features)
    for (i, j), correlation in zip(pairs, correlations, strict=True):
        matrix[i, j] = matrix[j, i] = correlation or 0.0
    # Floor the eigenvalues: correlations over different row subsets may not form an invertible matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T


def _invert_by_null_pattern(correlations: np.ndarray) -> list:
    """Return the zero-padded inverse correlation matrix for each bitmask of non-null features."""
    num_features = len(correlations)
    inverses = np.zeros((2**num_features, num_features, num_features))
    for bitmask in range(1, 2**num_features):
        non_null_indices = [
            index for index in range(num_features) if bitmask >> index & 1
        ]
        block = np.ix_(non_null_indices, non_null_indices)
        inverses[bitmask][block] = np.linalg.inv(correlations[block])
    return inverses.tolist()
