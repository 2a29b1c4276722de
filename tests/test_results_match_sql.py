"""Compare every query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    SQL,
    assert_matches_sql,
    assert_same_rows,
    temporary_settings,
)
from tradeloom.cli import QUERIES

# Queries with one implementation-defined column, mapped to (reference SQL name, column to exclude).
PARTIAL_SQL_QUERIES = {
    "column_profile": ("column_counts", "data_type"),
    "warehouse_build": ("warehouse_totals", "build_id"),
    "marts_build": ("mart_totals", "build_id"),
    "review_lineage_ingest": ("ingested_reviews", "load_batch_id"),
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if name in SQL or name in PARTIAL_SQL_QUERIES
]

# Their reference SQL infers columns from rows, so it needs non-empty input. The operator tests cover empty tables.
QUERIES_REQUIRING_ROWS = {"column_profile", "time_profile", "source_profile_run"}

CASES = [
    (dataset, name)
    for dataset in ("sample", "awkward", "empty")
    for name in QUERIES_WITH_SQL
    if dataset != "empty" or name not in QUERIES_REQUIRING_ROWS
]


def compare(spark, name, data_dir):
    sql_name, *excluded_columns = PARTIAL_SQL_QUERIES.get(name, (name,))
    assert_matches_sql(
        QUERIES[name](spark, data_dir).drop(*excluded_columns), SQL[sql_name], data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently. The edge-case dataset exercises the plans used for large inputs."""
    cluster_session = spark.newSession()
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (cluster_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with temporary_settings(cluster_session, CLUSTER_LIKE_CONF), ThreadPoolExecutor(
        8
    ) as pool:
        yield {
            (dataset, name): pool.submit(
                compare, inputs[dataset][0], name, inputs[dataset][1]
            )
            for dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize(
    "wrong", [[("a", 1.0)], [("a", 1.0), ("b", 0.0)], [("a", 1.000001), ("b", None)]]
)
def test_row_comparison_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [("b", None), ("a", 1.0)])
