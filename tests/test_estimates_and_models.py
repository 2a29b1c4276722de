"""Check estimates and models that have no SQL equivalent against exact counts and NumPy reference implementations."""

import numpy as np
import pytest

from tests.support import SQL, frame, run_sql
from tradeloom.marketplace import queries as marketplace
from tradeloom.operators.clustering import run_seeded_kmeans, standardize_features
from tradeloom.operators.regression import fit_least_squares, fit_logistic
from tradeloom.shop import queries as shop


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def records(query_name, data_dir):
    columns, rows = run_sql(SQL[query_name], data_dir)
    return [dict(zip(columns, row)) for row in rows]


def examples(query_name, data_dir):
    """Return the feature names, the design matrix with a trailing intercept column, and the targets."""
    columns, rows = run_sql(SQL[query_name], data_dir)
    data = np.array(rows, dtype=float)
    return (
        columns[:-1],
        np.column_stack([data[:, :-1], np.ones(len(data))]),
        data[:, -1],
    )


def test_approx_cutpoints_are_within_rank_tolerance(spark, data_dir):
    customers = records("mart_customer_rfm", data_dir)
    cutpoints = sorted(marketplace.approx_rfm_cutpoints(spark, data_dir).collect())
    assert [row.percent for row in cutpoints] == [20, 40, 60, 80] * 2
    for row in cutpoints:
        values = np.array([customer[row.metric] for customer in customers], dtype=float)
        target_rank = len(customers) * row.percent / 100
        tolerance = 0.001 * len(customers) + 1
        assert row.customers == len(customers) and row.cutpoint in values
        assert (values < row.cutpoint).sum() <= target_rank + tolerance and (
            values <= row.cutpoint
        ).sum() >= target_rank - tolerance


def test_clusters_match_ten_numpy_kmeans_iterations(spark, data_dir):
    customers = records("rfm_equal_buckets", data_dir)
    points = np.array(
        [
            [
                c["recency"],
                np.log(c["frequency"]),
                np.log1p(max(float(c["monetary"]), 0)),
            ]
            for c in customers
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_names, assignments = np.unique(
        [customer["rfm_segment"] for customer in customers], return_inverse=True
    )
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_names))
        ]
    )
    for _ in range(10):
        assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)

    actual = {
        row.user_id: row[1:]
        for row in shop.customer_value_clusters(spark, data_dir).collect()
    }
    assert actual == {
        customer["user_id"]: (
            customer["rfm_segment"],
            cluster_names[cluster],
            pytest.approx(np.linalg.norm(point - centroids[cluster])),
        )
        for customer, point, cluster in zip(customers, points, assignments)
    }


def test_kmeans_breaks_ties_by_smallest_cluster_name(spark):
    points_df = frame(
        spark,
        {"segment": "string", "x": "double"},
        [("b", 0.1), ("a", 0.1), ("c", 0.1)],
    )
    clusters_df = run_seeded_kmeans(
        standardize_features(points_df, {"z": "x"}), "segment", ["z"], iterations=3
    )
    assert set(clusters_df.select("z", "cluster_name", "distance").collect()) == {
        (0.0, "a", 0.0)
    }


def test_low_rating_model_matches_newton_solution(spark, data_dir):
    feature_names, x, y = examples("low_rating_examples", data_dir)
    ridge, weights = np.diag([0.001] * 4 + [0]), np.zeros(5)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )
    assert marketplace.low_rating_drivers(spark, data_dir).collect() == [
        (term, pytest.approx(weight, abs=1e-3), len(y), y.sum())
        for term, weight in zip([*feature_names, "intercept"], weights)
    ]


def test_freight_model_matches_numpy_least_squares(spark, data_dir):
    feature_names, x, y = examples("freight_examples", data_dir)
    scale = np.abs(x).max(axis=0)
    weights = np.linalg.lstsq(x / scale, y)[0] / scale
    r_squared = 1 - ((y - x @ weights) ** 2).mean() / y.var()
    assert marketplace.freight_drivers(spark, data_dir).collect() == [
        (term, pytest.approx(weight), len(y), pytest.approx(r_squared))
        for term, weight in zip([*feature_names, "intercept"], weights)
    ]


@pytest.mark.parametrize(
    "second", ["0.1D", "3 * id + 1"], ids=["constant", "dependent"]
)
def test_rank_deficient_fit_has_null_coefficients(spark, second):
    fit = fit_least_squares(
        spark.range(99).selectExpr("id", f"{second} AS other", "sin(id) AS y"),
        ["id", "other"],
        "y",
    )
    assert (set(fit.coefficients.values()), fit.r_squared, fit.examples) == (
        {None},
        None,
        99,
    )


def test_constant_target_has_coefficients_but_no_r_squared(spark):
    fit = fit_least_squares(spark.range(9).selectExpr("id", "7 AS y"), ["id"], "y")
    assert (fit.coefficients, fit.r_squared) == (
        pytest.approx({"id": 0, "intercept": 7}),
        None,
    )


def test_single_class_logistic_fit_has_null_coefficients(spark):
    fit = fit_logistic(
        spark.range(9).selectExpr("id", "1D AS label", "2 AS weight"),
        ["id"],
        "label",
        "weight",
        0.1,
    )
    assert (set(fit.coefficients.values()), fit.examples, fit.positives) == (
        {None},
        18,
        18,
    )
