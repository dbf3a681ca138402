"""Row segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from smeltery.functions.sql import literal
from smeltery.operators.frames import with_expressions
from smeltery.sources.workspace import Workspace


def assign_clusters(
    df: DataFrame,
    condition: str,
    feature_exprs: Sequence[str],
    k: int,
    seeds: Sequence[int] = (1, 2),
) -> DataFrame:
    """Add a k-means ``segment`` from 1 to ``k`` for rows matching ``condition``; null otherwise.

    Each SQL feature is scaled to unit variance. Segments are numbered by their centroid's first
    feature, ascending. One model is fitted per seed, and the one with the lowest cost is used.
    """
    stats_exprs = ", ".join(
        f"array(avg({sql}), stddev_pop({sql}))" for sql in feature_exprs
    )
    row_count, feature_stats = (
        df.filter(condition).selectExpr("count(*)", f"array({stats_exprs})").first()
    )
    if not row_count:
        return with_expressions(df, segment="int(NULL)")
    scaled_exprs = [
        f"({sql} - {literal(mean)}) * {literal(1 / stddev if stddev > 1e-12 else 0.0)}"
        for sql, (mean, stddev) in zip(feature_exprs, feature_stats, strict=True)
    ]
    points_df = with_expressions(
        df, _point=f"IF({condition}, array({', '.join(scaled_exprs)}), NULL)"
    )
    distances = ", ".join(
        " + ".join(
            f"pow(_point[{axis}] - {literal(x)}, 2)" for axis, x in enumerate(centroid)
        )
        for centroid in sorted(_fit_centroids(points_df.filter(condition), k, seeds))
    )
    nearest_cluster = (
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )
    return with_expressions(points_df, segment=nearest_cluster).drop("_point")


def _fit_centroids(
    points_df: DataFrame, k: int, seeds: Sequence[int]
) -> list[list[float]]:
    with Workspace(points_df.sparkSession, "points") as workspace:
        # Deduplicate into weighted points so that duplicates cannot dominate initialization.
        distinct_points = workspace.save(points_df.groupBy("_point").count())
        if k == 1 or distinct_points.counted <= k:
            return [point for point, _ in distinct_points.rows.take(k)]
        training_df = distinct_points.rows.withColumn(
            "features", array_to_vector("_point")
        )
        models = [
            KMeans(k=k, weightCol="count", seed=seed).fit(training_df) for seed in seeds
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return [centroid.tolist() for centroid in best_model.clusterCenters()]
