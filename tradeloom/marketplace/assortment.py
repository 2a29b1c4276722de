"""Assortment analytics: product and seller sales concentration by category, and cross-category attach rates."""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import money_sum, ratio
from tradeloom.marketplace.marts import category_id
from tradeloom.marketplace.snapshot import DELIVERED, Snapshot
from tradeloom.operators.frames import aggregate, attach_row, project, to_rows
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.operators.ranking import rank_within_groups
from tradeloom.sources.workspace import materialize_as_parquet


def product_categories(products: DataFrame) -> DataFrame:
    """Map each product to its `category_id`."""
    return project(
        products, "product_id", category_id=category_id("product_category_name")
    )


def sales_concentration(snapshot: Snapshot) -> DataFrame:
    """Compute the share of each category's delivered sales that comes from its top products and sellers."""

    def top_n_share(n: int) -> str:
        return ratio(
            f"sum(sales) FILTER (WHERE position <= {n} AND group_total > 0)",
            "sum(sales)",
        )

    group_keys = ["category_id", "dimension"]
    return aggregate(
        rank_within_groups(
            _product_and_seller_sales(snapshot), group_keys, "sales", "member_id"
        ),
        *group_keys,
        members="count(*)",
        merchandise_gmv_brl=money_sum("sales"),
        top_member_id="max(member_id) FILTER (WHERE position = 1)",
        top_member_share=top_n_share(1),
        top_ten_share=top_n_share(10),
        members_for_80_percent="min(position) FILTER (WHERE group_total > 0 AND running_total * 5 >= group_total * 4)",
    )


def _product_and_seller_sales(snapshot: Snapshot) -> DataFrame:
    """Aggregate delivered sales by product and by seller within each category."""
    items = snapshot["order_items"]
    delivered_items = join_dimension(
        items,
        snapshot["orders"].where(DELIVERED).select("order_id"),
        "order_id",
        "order_item_id",
    )
    sales = aggregate(delivered_items, "product_id", "seller_id", sales="sum(price)")
    categories = product_categories(snapshot["products"])
    sales = join_dimension(
        sales,
        categories,
        "product_id",
        "seller_id",
        keys_from=HotKeys(items, "product_id"),
    )
    dimensions = [("'product'", "product_id"), ("'seller'", "seller_id")]
    unpivoted = to_rows(
        sales, ("dimension", "member_id"), dimensions, "category_id", "sales"
    )
    return aggregate(
        unpivoted, "category_id", "dimension", "member_id", sales=money_sum("sales")
    )


def attach_rates(snapshot: Snapshot) -> DataFrame:
    """Compute attach rate, lift and GMV for each ordered pair of categories that co-occur in a delivered order.

    Orders are pre-aggregated by category before pairing, so the number of pairs per order is bounded by its
    category count regardless of item count. A category's self-pair provides its total order count.
    """
    categories = product_categories(snapshot["products"])
    items = join_dimension(
        snapshot["order_items"], categories, "product_id", "order_id, order_item_id"
    )
    order_category_sales = aggregate(
        items, "order_id", "category_id", price="sum(price)"
    )
    baskets = aggregate(
        order_category_sales,
        "order_id",
        held="collect_list(struct(category_id AS attached_category_id, price))",
    )
    delivered_baskets = baskets.join(
        snapshot["orders"].where(DELIVERED), "order_id", "left_semi"
    )
    exploded = delivered_baskets.selectExpr(
        "held", "posexplode(held.attached_category_id) AS (place, category_id)"
    )
    pairs = materialize_as_parquet(
        aggregate(
            exploded.selectExpr("place", "category_id", "inline(held)"),
            "category_id",
            "attached_category_id",
            shared_orders="count(*)",
            attached_gmv_brl=money_sum("price"),
            listed_first="count_if(place = 0)",
        )
    )
    self_pairs = pairs.where("category_id = attached_category_id")
    pairs_with_totals = (
        pairs.where("category_id <> attached_category_id")
        .join(
            project(self_pairs, "category_id", category_orders="shared_orders"),
            "category_id",
        )
        .join(
            project(
                self_pairs, "attached_category_id", attached_orders="shared_orders"
            ),
            "attached_category_id",
        )
    )
    return attach_row(
        pairs_with_totals, aggregate(self_pairs, all_orders="sum(listed_first)")
    ).selectExpr(
        "category_id",
        "attached_category_id",
        "shared_orders",
        "category_orders",
        "shared_orders / category_orders AS attach_rate",
        "double(shared_orders) * all_orders / (double(category_orders) * attached_orders) AS lift",
        "attached_gmv_brl",
    )
