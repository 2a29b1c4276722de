"""Deterministic k-means clustering, with centroids initialized from known groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import literal, literals
from tradeloom.operators.frames import aggregate, project_once, project

Centroids = Mapping[str, Sequence[float]]


def standardize_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a z-score column for each feature, using the population standard deviation. Constant features become 0."""
    stats = aggregate(
        df,
        **{
            name: f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for name, expr in features.items()
        },
    ).first()
    z_scores = {}
    for name, expr in features.items():
        mean, stddev, has_variance = stats[name]
        z_scores[name] = (
            f"({expr} - {literal(mean)}) / {literal(stddev)}" if has_variance else "0D"
        )
    return project(df, "*", **z_scores)


def run_seeded_kmeans(
    points_df: DataFrame, group_column: str, features: Sequence[str], iterations: int
) -> DataFrame:
    """Run Lloyd's algorithm with one centroid initialized at the mean of each group.

    Adds `cluster_name`, the last assignment, and `distance` to that cluster's final centroid. Ties go
    to the name that sorts first, and an empty cluster keeps its centroid. Each iteration scans
    `points_df` once, so materialize it first. Only the centroids, one per group, are collected to the driver.
    """
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    mean_exprs = {name: f"avg({name})" for name in features}
    centroids = {
        row[0]: row[1:]
        for row in sorted(aggregate(points_df, group_column, **mean_exprs).collect())
    }
    if not centroids:
        return project(
            points_df, "*", cluster_name="string(NULL)", distance="double(NULL)"
        )

    cluster_names = list(centroids)
    distances = ", ".join(
        _squared_distance(features, str(index)) for index in range(len(cluster_names))
    )
    for _ in range(iterations):
        distances_df = project(
            _with_centroids(points_df, centroids),
            *points_df.columns,
            _distances=f"array({distances})",
        )
        assigned_df = project(
            distances_df,
            "*",
            _cluster="int(array_position(_distances, array_min(_distances))) - 1",
        )
        new_centroids = {
            cluster_names[row[0]]: row[1:]
            for row in aggregate(assigned_df, "_cluster", **mean_exprs).collect()
        }
        if new_centroids.items() <= centroids.items():
            break
        centroids = centroids | new_centroids
    return project(
        _with_centroids(assigned_df, centroids),
        *points_df.columns,
        cluster_name=f"array({literals(cluster_names)})[_cluster]",
        distance=f"sqrt({_squared_distance(features, '_cluster')})",
    )


def _with_centroids(points_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the centroids as a column. Inlining them would make Spark recompile the distance expression every iteration."""
    coordinates = ", ".join(
        f"array({literals(centroid)})" for centroid in centroids.values()
    )
    return project_once(points_df, "*", _centres=f"array({coordinates})")


def _squared_distance(features: Sequence[str], cluster_expr: str) -> str:
    return " + ".join(
        f"pow({feature} - _centres[{cluster_expr}][{axis}], 2)"
        for axis, feature in enumerate(features)
    )
