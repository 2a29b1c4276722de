"""Representative coordinates for each postal prefix, and shipping distances between them."""

from pyspark.sql import DataFrame

from tradeloom.functions.geometry import great_circle_km, is_finite
from tradeloom.marketplace.dimensions import deduplicate_sellers
from tradeloom.marketplace.snapshot import Snapshot
from tradeloom.operators.frames import aggregate, project, to_rows
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.operators.ranking import medians
from tradeloom.sources.workspace import checkpoint_frame, materialize_as_parquet

PREFIX = "zip_code_prefix"


def build_dim_geography(geolocation: DataFrame) -> DataFrame:
    """Return one row per postal prefix with its median coordinates and most frequent city and state.

    Medians and modes are robust to outliers and misspellings. Exact duplicates count once.
    """
    deduplicated = _deduplicate_geolocation(geolocation)
    names = to_rows(
        deduplicated,
        ("is_city", "name"),
        [("true", "city"), ("false", "state")],
        PREFIX,
        "copies",
    )
    name_counts = aggregate(
        names, PREFIX, "is_city", "name", sightings="count(*)", copies="sum(copies)"
    )

    def build_mode_expr(condition: str) -> str:
        return f"(min(struct(-sightings, name)) FILTER (WHERE {condition} AND name IS NOT NULL)).name"

    prefix_summary = aggregate(
        name_counts,
        PREFIX,
        source_rows="sum(copies) FILTER (WHERE is_city)",
        distinct_rows="sum(sightings) FILTER (WHERE is_city)",
        representative_city=build_mode_expr("is_city"),
        representative_state=build_mode_expr("NOT is_city"),
    )
    return prefix_summary.join(
        _median_coordinates(deduplicated), PREFIX, "left"
    ).selectExpr(
        PREFIX,
        "source_rows",
        "distinct_rows",
        "latitude",
        "longitude",
        "representative_city",
        "representative_state",
    )


def shipping_distances(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Return the items of `orders` with the seller-to-customer `distance_km`.

    Items are dropped if the seller, the customer record or the coordinates of either are missing.
    """
    coordinates = _median_coordinates(_deduplicate_geolocation(snapshot["geolocation"]))
    points = materialize_as_parquet(
        project(coordinates, PREFIX, point="struct(latitude, longitude)")
    )

    def geocode(df: DataFrame, role: str) -> DataFrame:
        addresses = df.selectExpr(f"{role}_id", f"{role}_{PREFIX} AS {PREFIX}")
        return join_dimension(addresses, points, PREFIX, f"{role}_id").selectExpr(
            f"{role}_id", f"point AS {role}_point"
        )

    items = snapshot["order_items"]
    origins = geocode(deduplicate_sellers(snapshot["sellers"]), "seller")
    destinations = join_dimension(
        orders.select("order_id", "customer_id"),
        geocode(snapshot["customers"], "customer"),
        "customer_id",
        "order_id",
    )
    hot_keys = HotKeys(items, "seller_id", "order_id")
    with_origin = join_dimension(
        items, origins, "seller_id", "order_id, order_item_id", keys_from=hot_keys
    )
    routes = join_dimension(
        with_origin,
        destinations.drop("customer_id"),
        "order_id",
        "order_item_id",
        keys_from=hot_keys,
    )
    return project(
        routes,
        *items.columns,
        distance_km=great_circle_km("seller_point", "customer_point"),
    )


def _deduplicate_geolocation(geolocation: DataFrame) -> DataFrame:
    locations = project(
        geolocation.where("geolocation_zip_code_prefix IS NOT NULL"),
        zip_code_prefix="geolocation_zip_code_prefix",
        latitude="geolocation_lat",
        longitude="geolocation_lng",
        city="geolocation_city",
        state="geolocation_state",
    )
    return checkpoint_frame(aggregate(locations, *locations.columns, copies="count(*)"))


def _median_coordinates(locations: DataFrame) -> DataFrame:
    """Compute the exact median `latitude` and `longitude` per prefix, using only rows where both are finite."""
    valid_locations = locations.where(
        f"{is_finite('latitude')} AND {is_finite('longitude')}"
    )
    return medians(
        valid_locations,
        PREFIX,
        ["latitude", "longitude"],
        spread_by="latitude, longitude, city",
    )
