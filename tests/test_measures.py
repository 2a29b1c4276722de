"""Tests for grouping and filter propagation in measures, using a small shop dataset with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import frame
from tradeloom.operators.measures import Between, Chart
from tradeloom.shop import insights
from tradeloom.shop.measures import build_shop_model
from tradeloom.shop.report import compare_sales_to_prior_month
from tradeloom.shop.sales import compute_monthly_kpis
from tradeloom.shop.tables import TABLES


@pytest.fixture(scope="module")
def shop(spark):
    def make_order(order_id, user_id, product_id, month, sales, status="completed"):
        amounts = {
            "gross_amount": Decimal(sales),
            "net_sales": Decimal(sales),
            "cost": Decimal(sales) / 2,
        }
        keys = {"order_id": str(order_id), "user_id": user_id, "product_id": product_id}
        return {
            **keys,
            **amounts,
            "order_date": date(2025, month, 5),
            "quantity": 1,
            "status": status,
        }

    def make_product(name, category):
        metrics = {"sold_count": 1, "review_count": 1, "rating": Decimal(4)}
        return {
            "product_id": name,
            "product_name": name,
            "category": category,
            "price": Decimal(50),
            **metrics,
        }

    rows = {
        "products": [
            make_product("soap", "Skincare"),
            make_product("comb", "Hair Care"),
            make_product("unsold", "Hair Care"),
        ],
        "users": [
            {"user_id": "u1", "region": "North"},
            {"user_id": "u2"},
            {"user_id": "idle", "region": "North"},
        ],
        "orders": [
            make_order(1, "u1", "soap", 1, 100),
            make_order(2, "u1", "soap", 2, 150),
            make_order(3, "u2", "soap", 2, 50),
            make_order(4, "u2", "comb", 4, 30),
            make_order(5, "u2", "comb", 4, 70, "refunded"),
        ],
        "ads": [
            {
                "ad_date": date(2025, 2, 1),
                "channel": "Mail",
                "spend": Decimal(8),
                "attributed_revenue": Decimal(20),
            }
        ],
    }
    return {
        name: frame(spark, spec.columns, rows[name]) for name, spec in TABLES.items()
    }


@pytest.fixture(scope="module")
def model(shop):
    return build_shop_model(shop)


def test_date_grouping_applies_to_orders_and_ads_but_not_users_or_products(model):
    measures = [
        "net_sales",
        "gmv",
        "spend",
        "roas",
        "registered_users",
        "product_count",
    ]
    assert sorted(model.evaluate(measures, by=["month_key"]).collect()) == [
        ("2025-01", 100, 100, 0, None, 3, 3),
        ("2025-02", 200, 200, 8, 2.5, 3, 3),
        ("2025-04", 30, 100, 0, None, 3, 3),
    ]


def test_yearly_repeat_rate_ignores_month_filter_but_applies_category_filter(model):
    measures = ["purchasing_users", "purchasing_users_fy", "repeat_rate_fy"]
    january = {"month_key": ["2025-01"]}
    assert model.evaluate(measures, selection=january).first() == (1, 2, 1.0)
    assert model.evaluate(
        measures, selection={**january, "category": ["Skincare"]}
    ).first() == (1, 2, 0.5)


def test_subtotals_are_aggregated_from_underlying_rows(model):
    levels = {"category": ["category"], "total": []}
    assert sorted(
        model.evaluate(
            ["purchasing_users", "repeat_users_fy"], ["category"], levels=levels
        ).collect()
    ) == [
        ("category", "Hair Care", 1, 0),
        ("category", "Skincare", 2, 1),
        ("total", "(all)", 2, 2),
    ]


def test_blank_filter_matches_null_attribute(model):
    assert model.evaluate(
        ["net_sales", "registered_users"], selection={"region": ["(blank)"]}
    ).first() == (80, 1)


def test_segment_filter_applies_to_orders_but_not_segment_sizes(model):
    measures = ["net_sales", "registered_users", "champions", "hibernating"]
    assert model.evaluate(measures, selection={"segment": ["Champions"]}).first() == (
        80,
        1,
        1,
        1,
    )


def test_champion_sales_apply_category_and_date_filters_but_ignore_segment(model):
    def get_champion_sales(**selection):
        return (
            model.evaluate(["champion_sales"], selection=selection)
            .first()
            .champion_sales
        )

    assert get_champion_sales() == get_champion_sales(segment=["Hibernating"]) == 80
    assert get_champion_sales(category=["Skincare"]) == 50
    assert get_champion_sales(day=Between(date(2025, 4, 5), date(2025, 4, 30))) == 30
    assert (
        get_champion_sales(
            category=["Skincare"], day=Between(date(2025, 2, 6), date(2025, 4, 30))
        )
        == 0
    )


def test_all_measures_without_filters(model):
    actual = model.evaluate(model.measures).first().asDict()
    zero_measures = (
        "discount_amount",
        "cancel_rate",
        "impressions",
        "clicks",
        "conversions",
        "high_opportunity_products",
    )
    zero_customer_counts = (
        "new_customers",
        "loyal",
        "potential_loyalists",
        "new_and_promising",
        "at_risk",
    )
    assert actual == {
        **{
            "gmv": 400,
            "net_sales": 330,
            "cost": 165,
            "gross_profit": 165,
            "gross_margin": 0.5,
            "aov": 82.5,
        },
        **{
            "placed_orders": 5,
            "completed_orders": 4,
            "units_sold": 4,
            "purchasing_users": 2,
            "refund_rate": 0.2,
        },
        **{
            "net_sales_pm": 330,
            "net_sales_mom": 0,
            "champion_sales": 80,
            "champions": 1,
            "hibernating": 1,
        },
        **{
            "purchasing_users_fy": 2,
            "repeat_users_fy": 2,
            "repeat_rate_fy": 1,
            "repeat_customers": 2,
        },
        **{
            "spend": 8,
            "attributed_revenue": 20,
            "roas": 2.5,
            "ctr": None,
            "cvr": None,
            "cpc": None,
            "cpa": None,
        },
        **{
            "product_count": 3,
            "average_hot_score": 0,
            "average_opportunity_score": pytest.approx(35 / 3),
        },
        **{
            "registered_users": 3,
            "customer_sales": 330,
            "average_frequency": 2,
            "average_monetary": 165,
        },
        **{
            "average_recency": (329 + 270) / 2,
            **dict.fromkeys((*zero_measures, *zero_customer_counts), 0),
        },
    }


def test_charts_filtered_by_date_range_and_category_compare_to_prior_month_range(model):
    measures = ["net_sales", "net_sales_pm", "net_sales_mom", "roas"]
    charts = {"cards": Chart(None, measures), "months": Chart("month_key", measures)}
    charts["regions"] = Chart("region", measures, order_by="net_sales")
    selection = {
        "day": Between(date(2025, 2, 5), date(2025, 3, 4)),
        "category": ["Skincare"],
    }
    assert sorted(model.ordered_charts(charts, selection).collect()) == [
        ("cards", "(all)", 1, 200, 100, 1.0, None),
        ("months", "2025-02", 1, 200, 100, 1.0, None),
        ("regions", "(blank)", 2, 50, None, None, None),
        ("regions", "North", 1, 150, 100, 0.5, None),
    ]


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        ((3, 1), (3, 31), 6),
        ((3, 30), (3, 31), 4),
        ((3, 1), (3, 27), 2),
        ((2, 1), (2, 28), 1),
        ((4, 1), (4, 29), None),
    ],
)
def test_prior_month_aligns_month_ends_without_double_counting(
    spark, shop, first, last, expected
):
    sales = {
        date(2025, 1, 31): 1,
        date(2025, 2, 27): 2,
        date(2025, 2, 28): 4,
        date(2025, 3, 31): 8,
    }
    rows = [
        {"order_date": day, "net_sales": Decimal(amount), "status": "completed"}
        for day, amount in sales.items()
    ]
    model = build_shop_model(
        {**shop, "orders": frame(spark, TABLES["orders"].columns, rows)}
    )
    selection = {"day": Between(date(2025, *first), date(2025, *last))}
    assert model.evaluate(["net_sales_pm"], selection=selection).first() == (expected,)


def test_highlights_respect_filters(model):
    selection = {
        "day": Between(date(2025, 2, 2), date(2025, 4, 30)),
        "category": ["Hair Care"],
    }
    assert sorted(insights.select_highlights(model, selection).collect()) == [
        ("best_month", "2025-04", 1, 30),
        ("highlight", "comb", 1, 0),
        ("invest_category", "Hair Care", 1, 30),
        ("optimize", "comb", 1, 0.5),
        ("top_opportunity", "comb", 1, 0),
        ("top_opportunity", "unsold", 1, 0),
        ("top_sales", "comb", 1, 30),
        ("watch", "comb", 1, 0),
        ("watch_category", "Hair Care", 1, 0.5),
    ]


def test_month_without_orders_is_null_in_calendar_comparison_but_skipped_in_trend(
    shop, model
):
    assert [
        row.net_sales_pm
        for row in sorted(compare_sales_to_prior_month(model, by=()).collect())
    ] == [None, 100, None]
    assert [
        row.prior_net_sales
        for row in sorted(compute_monthly_kpis(shop["orders"]).collect())
    ] == [None, 100, 200]


@pytest.mark.parametrize(
    ("measures", "by"),
    [(["profit"], []), (["gmv"], ["planet"]), (["registered_users"], ["month"])],
)
def test_invalid_measures_or_groupings_are_rejected(model, measures, by):
    with pytest.raises(ValueError):
        model.evaluate(measures, by)
