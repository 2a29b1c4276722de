"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tradeloom.cli import QUERIES


def explain_query(spark, name, data_dir):
    df = QUERIES[name](spark, data_dir)
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def scanned_tables(plan):
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


@pytest.mark.parametrize(
    "name",
    [
        "fact_order_items",
        "shop_product_dimension",
        "order_amount_audit",
        "source_file_check",
        "product_json_ingest",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search("Exchange|Python|Arrow", explain_query(spark, name, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "product_scores",
        "campaigns_low_return",
        "mart_category_performance",
        "measure_sales",
        "mart_customer_rfm",
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(
    spark, cluster_like, tiny_dir, name
):
    assert not re.search("Broadcast|Cartesian", explain_query(spark, name, tiny_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = explain_query(spark, "repeat_rate_window", tiny_dir)
    assert (
        "EqualTo(status,completed)" in plan
        and "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    )
    assert "ReadSchema: struct<user_id:string,order_date:date,status:string>" in plan
    assert "EqualTo(feed,sellers)" in explain_query(spark, "dim_seller", tiny_dir)


def test_unused_fact_tables_are_not_scanned(spark, tiny_dir):
    assert scanned_tables(explain_query(spark, "cohort_second_order", tiny_dir)) == [
        "mk_customers",
        "mk_orders",
    ]
    assert scanned_tables(explain_query(spark, "approx_rfm_cutpoints", tiny_dir)) == [
        "mk_customers",
        "mk_order_items",
        "mk_orders",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "mart_business_overview",
        "dim_date",
        "cardinality_profile",
        "key_profile",
        "relation_profile",
    ],
)
def test_each_table_is_scanned_once(spark, tiny_dir, name):
    tables = [
        table
        for table in scanned_tables(explain_query(spark, name, tiny_dir))
        if table != "landing_files"
    ]
    assert tables and len(tables) == len(set(tables))


def test_top_n_limit_is_applied_before_shuffle(spark, cluster_like, tiny_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain_query(spark, "top_ten_products", tiny_dir),
    )
    assert "TakeOrderedAndProject" in explain_query(
        spark, "top_ten_opportunity", tiny_dir
    )
