"""Tests against hand-computed results for a synthetic six-order marketplace and five-product shop."""

from datetime import date, datetime
from decimal import Decimal
from math import log1p

import pytest

from tests.support import assert_same_rows, landed, write_tables
from tradeloom.marketplace import queries as marketplace
from tradeloom.marketplace.snapshot import SOURCES, read_snapshot
from tradeloom.marketplace.warehouse import warehouse_tables
from tradeloom.plans import incremental_refresh
from tradeloom.plans.history_backfill import HISTORY, backfill_rfm_history
from tradeloom.shop import queries as shop
from tradeloom.sources.store import Layer


def day(month, day_of_month):
    return datetime(2024, month, day_of_month)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the example tables and return their directory.

    Ann has two orders under different customer records. Bob and Cy tie on purchase date and amount.
    February has only a canceled order.
    """
    orders = [
        (
            "o1",
            "ann-old",
            "delivered",
            day(1, 10),
            None,
            day(1, 12),
            day(1, 20),
            day(1, 19),
        ),
        (
            "o2",
            "ann-new",
            "delivered",
            day(3, 30),
            None,
            day(3, 31),
            day(4, 3),
            day(4, 3),
        ),
        ("o3", "bob", "delivered", day(1, 15), None, None, None, day(1, 30)),
        ("o4", "cy", "delivered", day(1, 15), None, day(1, 16), day(1, 18), day(1, 30)),
        ("o5", "bob", "canceled", day(2, 1), None, None, None, day(2, 9)),
        ("o6", "unknown", "delivered", day(6, 1), None, None, None, day(6, 9)),
    ]
    items = [
        ("o1", 1, "ball", "s1", day(1, 11), 10, 1),
        ("o1", 2, "ball", "s1", day(1, 13), 10, 1),
        ("o1", 3, "flyer", "s2", day(1, 13), 0, 2),
        ("o2", 1, "kite", "s1", day(4, 1), 60, 4),
        ("o3", 1, "ball", "s1", day(1, 20), 20, 0),
        ("o4", 1, "kite", "s1", day(1, 20), 20, 6),
        ("o5", 1, "kite", "s1", day(2, 5), 500, 50),
    ]
    payments = [
        ("o1", 1, 20),
        ("o1", 2, 4),
        ("o2", 1, 64),
        ("o3", 1, 20),
        ("o5", 1, 550),
    ]
    files = {
        "sellers": b"seller_id,seller_state\ns1,SP\nidle,RJ\n",
        "category_translation": b"product_category_name,product_category_name_english\nbrinquedos,toys\n",
    }
    products = [
        ("a", "Aloe", "Skin", 99, 5),
        ("b", "Balm", "Skin", 99, 5),
        ("c", "Clay", "Skin", 0, 1),
    ]
    products += [("d", "Dye", "Hair", 0, 5), ("e", "Edge", "Hair", 0, 5)]
    sales = [
        ("b", 1, 300_000, 200_000, "completed"),
        ("c", 2, 300_000, 150_000, "completed"),
    ]
    sales += [("d", 3, 0, 5_000, "completed"), ("a", 3, 25_000, 0, "refunded")]
    rows_by_table = {
        "mk_customers": [
            ("ann-old", "ann", 1, "Old Town", "A"),
            ("ann-new", "ann", 2, "New Town", "B"),
            ("bob", "bob", 3, "Port", "A"),
            ("cy", "cy", 3, "Port", "A"),
            ("dee-2", "dee", 5, "Second", "C"),
            ("dee-1", "dee", 4, "First", "C"),
        ],
        "mk_orders": orders,
        "mk_order_items": [
            (*item[:5], Decimal(item[5]), Decimal(item[6])) for item in items
        ],
        "mk_payments": [
            (order_id, sequence, "card", 1, Decimal(amount))
            for order_id, sequence, amount in payments
        ],
        "mk_reviews": [("r1", "o1", 1), ("r2", "o1", 4), ("r3", "o2", 5)],
        "mk_products": [
            ("ball", "brinquedos"),
            ("kite", "brinquedos"),
            ("flyer", None),
            ("unsold", "__missing__"),
        ],
        "landing_files": [
            (file_id, feed, feed, day(1, 1), files[feed])
            for file_id, feed in enumerate(files)
        ],
        "shop_products": [
            (*fields, Decimal(50), demand, Decimal(rating), demand)
            for *fields, demand, rating in products
        ],
        "shop_orders": [
            {
                "product_id": product_id,
                "order_date": date(2025, month, 1),
                "quantity": 1,
                "status": status,
            }
            | {
                "gross_amount": Decimal(amount),
                "net_sales": Decimal(amount),
                "cost": Decimal(cost),
            }
            for product_id, month, amount, cost, status in sales
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def expected_opportunity(
    sales, buyer_count, smoothed_rating, freight_score, lead_time_score
):
    """Compute the expected score, given that every sold product has one seller and grows at its category's rate."""
    fixed_score = 10 + 7.5
    demand_score = 20 * log1p(sales) / log1p(80) + 15 * log1p(buyer_count) / log1p(2)
    return (
        demand_score
        + 5 * (smoothed_rating - 1)
        + freight_score
        + lead_time_score
        + fixed_score
    )


EXPECTED = {
    marketplace.mart_business_overview: [
        (
            date(2024, 3, 31),
            5,
            4,
            3,
            1,
            1 / 3,
            120,
            108,
            6,
            14,
            30.0,
            10 / 3,
            1,
            0.2,
            "BRL",
        ),
    ],
    marketplace.mart_monthly_performance: [
        ("2024-01", 3, 3, 3, 60, 44, 5, 10, 20.0, 2.5, 0, 0.0, "BRL"),
        ("2024-02", 1, 0, 0, 0, 0, 0, 0, 0.0, None, 1, 1.0, "BRL"),
        ("2024-03", 1, 1, 1, 60, 64, 1, 4, 60.0, 5.0, 0, 0.0, "BRL"),
    ],
    marketplace.mart_customer_rfm: [
        (
            "ann",
            date(2024, 3, 31),
            date(2024, 3, 30),
            1,
            2,
            80,
            1,
            5,
            2,
            5,
            525,
            "Potential Loyalists",
        ),
        (
            "bob",
            date(2024, 3, 31),
            date(2024, 1, 15),
            76,
            1,
            20,
            0,
            1,
            1,
            1,
            111,
            "Hibernating",
        ),
        (
            "cy",
            date(2024, 3, 31),
            date(2024, 1, 15),
            76,
            1,
            20,
            0,
            1,
            1,
            1,
            111,
            "Hibernating",
        ),
    ],
    marketplace.mart_customer_segments: [
        ("Hibernating", 2, 0, 0.0, 76.0, 1.0, 40, 20.0, 2 / 3),
        ("Potential Loyalists", 1, 1, 1.0, 1.0, 2.0, 80, 80.0, 1 / 3),
    ],
    marketplace.mart_category_performance: [
        (
            "__missing__",
            None,
            None,
            "Uncategorized",
            "missing",
            1,
            1,
            0,
            0.0,
            2,
            0.0,
            2.5,
            0.5,
        ),
        (
            "brinquedos",
            "brinquedos",
            "toys",
            "toys",
            "translated",
            4,
            5,
            120,
            24.0,
            12,
            0.1,
            10 / 3,
            1 / 3,
        ),
    ],
    marketplace.dim_customer: [
        ("ann", 2, "New Town", "B", 2, date(2024, 1, 10), date(2024, 3, 30), 2, 2),
        ("bob", 3, "Port", "A", 1, date(2024, 1, 15), date(2024, 2, 1), 2, 1),
        ("cy", 3, "Port", "A", 1, date(2024, 1, 15), date(2024, 1, 15), 1, 1),
        ("dee", 4, "First", "C", 2, None, None, 0, 0),
    ],
    # Ratings use a Bayesian average: a prior of 3 (the mean of all five product-review rows) weighted as five reviews.
    marketplace.historical_opportunity_score: [
        (
            "ball",
            "brinquedos",
            True,
            40,
            2,
            2,
            1,
            2,
            2.5,
            0.5,
            0.05,
            2,
            1.0,
            1.0,
            expected_opportunity(40, 2, 20 / 7, 9.5, 5),
        ),
        ("kite", "brinquedos", True, 80, 2, 2, 1, 1, 5.0, 0.5, 0.125, 1, 1.0, 1.0)
        + (expected_opportunity(80, 2, 20 / 6, 8.75, 10),),
        (
            "flyer",
            "__missing__",
            True,
            0,
            1,
            1,
            1,
            2,
            2.5,
            1.0,
            None,
            1,
            1.0,
            1.0,
            expected_opportunity(0, 1, 20 / 7, 0, 10),
        ),
        (
            "unsold",
            "__missing__",
            False,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ],
    marketplace.seller_scorecard: [
        ("idle", "RJ", 0, 0, 0, None, None, None, None, None, None, None),
        ("s1", "SP", 4, 5, 120, 0.1, 1 / 3, 1 / 3, 17 / 3, 0.5, 10 / 3, 1 / 3),
        ("s2", None, 1, 1, 0, None, 0.0, 1.0, 10.0, 1.0, 2.5, 0.5),
    ],
    marketplace.category_attach_rate: [
        ("__missing__", "brinquedos", 1, 1, 1.0, 1.0, 20),
        ("brinquedos", "__missing__", 1, 4, 0.25, 1.0, 0),
    ],
    # Skin has all the demand and competition; Hair has neither. Score ties are broken by name, ascending.
    shop.product_actions: [
        ("Hair", "highlight", "Dye", 20.0, 35.0, 0, None),
        ("Hair", "watch", "Dye", 20.0, 35.0, 0, None),
        ("Skin", "highlight", "Aloe", 100.0, 65.0, 0, None),
        ("Skin", "watch", "Aloe", 100.0, 65.0, 0, None),
        ("Skin", "optimize", "Balm", 100.0, 65.0, 300_000, 1 / 3),
    ],
    shop.executive_cards: [
        ("gmv", None, 625_000.0, "0.63M TWD"),
        ("net_sales", None, 600_000.0, "0.60M TWD"),
        ("gross_profit", None, 245_000.0, "0.25M TWD"),
        ("sales_gap", None, 25_000.0, "0.03M TWD"),
        ("ad_spend", None, 0.0, "0.00M TWD"),
        ("attributed_revenue", None, 0.0, "0.00M TWD"),
        ("best_month", "2025-01", 300_000.0, None),
        ("invest_category", "Skin", 600_000.0, None),
        ("watch_category", "Skin", 250 / 600, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert_same_rows(query(spark, tables).collect(), EXPECTED[query])


def test_rfm_history_backfill_is_order_independent_and_idempotent(spark, store, tables):
    warehouse = Layer(
        warehouse_tables(read_snapshot(spark, tables)),
        {"warehouse_status": "completed", "currency_code": "BRL"},
    )
    march_report_df = backfill_rfm_history(
        store, ["2024-03", "2023-12"], warehouse
    ).report
    assert march_report_df.select("month_key", "from_segment").distinct().collect() == [
        ("2024-03", "(not filled)")
    ]
    backfill_rfm_history(store, ["2024-01", "2024-02"], warehouse)
    assert sorted(
        backfill_rfm_history(store, ["2024-02"], warehouse).report.collect()
    ) == [
        ("2024-01", "(new)", "Hibernating", 1, 20, 22),
        ("2024-01", "(new)", "Needs Attention", 2, 40, 17),
        ("2024-02", "Hibernating", "Hibernating", 1, 20, 51),
        ("2024-02", "Needs Attention", "Needs Attention", 2, 40, 46),
        ("2024-03", "Hibernating", "Potential Loyalists", 1, 80, 2),
        ("2024-03", "Needs Attention", "Hibernating", 2, 40, 77),
    ]
    assert store.read(HISTORY).count() == 9


def test_incremental_refresh_restates_affected_months_once_and_only_if_mart_reconciles(
    spark, store, tables, monkeypatch
):
    def make_landing_file(feed, file_id, *records):
        file_df = landed(
            spark, feed, "\n".join([",".join(SOURCES[feed].columns), *records])
        )
        return file_df.selectExpr("* EXCEPT (file_id)", f"{file_id}L AS file_id")

    # Cy's order moves to April and gains an item. The other three items are deliberately invalid.
    new_items = [
        "o4,2.0,ball,s1,2024-04-09,5,1",
        "o4,3,ball,s1,2024-04-09,5.001,1",
        "o4,4,ball,s2,2024-04-09,5,1",
    ]
    landing_df = make_landing_file(
        "orders", 1, "o4,cy,delivered,2024-04-02,,,,2024-04-20"
    ).unionByName(
        make_landing_file("order_items", 2, *new_items, "o9,1,ball,s1,2024-04-09,5,1")
    )
    snapshot = read_snapshot(spark, tables)
    incremental_refresh.seed_tables(store, snapshot)

    with monkeypatch.context() as patch:
        patch.setattr(incremental_refresh, "_touched_months", lambda *_: {})
        assert (
            incremental_refresh.merge_deliveries(store, landing_df, snapshot).error
            and store.release().number == 1
        )

    report_columns = (
        "month_key",
        "orders",
        "merchandise_gmv_brl",
        "gmv_change_brl",
        "quarantined_records",
    )
    restated_df = incremental_refresh.merge_deliveries(
        store, landing_df, snapshot
    ).or_raise()
    assert sorted(restated_df.select(*report_columns).collect()) == [
        ("2024-01", 2, 40, -20, 3),
        ("2024-02", 0, 0, 0, 3),
        ("2024-03", 1, 60, 0, 3),
        ("2024-04", 1, 25, 25, 3),
    ]
    quarantined_df = incremental_refresh.QUARANTINE.read(store).select(
        "source_record_number", "reason"
    )
    assert sorted(quarantined_df.collect()) == [
        (2, "unreadable_number"),
        (3, "unknown_seller"),
        (4, "unknown_order"),
    ]

    layouts_before = store.release().tables
    rerun_df = incremental_refresh.merge_deliveries(
        store, landing_df, snapshot
    ).or_raise()
    assert rerun_df.select(*report_columns[3:]).distinct().collect() == [(0, 3)]
    for table in incremental_refresh.TABLES.values():
        assert (
            store.release().tables[table.spec.name] == layouts_before[table.spec.name]
        )
