"""Source data profiling: columns, candidate keys, relationships and cardinalities."""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import literal, is_in
from tradeloom.functions.parsing import parse_postal_prefix
from tradeloom.marketplace.snapshot import SOURCES, Snapshot, select_declared_columns
from tradeloom.marketplace.validation import FOREIGN_KEYS
from tradeloom.operators import profiling
from tradeloom.operators.frames import aggregate, count_by_key, project, union_all
from tradeloom.operators.profiling import Relation

CANDIDATE_KEYS = (
    ("customers", ("customer_id",)),
    ("customers", ("customer_unique_id",)),
    ("geolocation", ("geolocation_zip_code_prefix",)),
    ("geolocation", tuple(SOURCES["geolocation"].columns)),
    ("order_items", ("order_id", "order_item_id")),
    ("payments", ("order_id", "payment_sequential")),
    ("reviews", ("review_id",)),
    ("reviews", ("order_id",)),
    ("reviews", ("review_id", "order_id")),
    ("orders", ("order_id",)),
    ("orders", ("customer_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("category_translation", ("product_category_name",)),
    ("category_translation", ("product_category_name_english",)),
)

_GEOLOCATION_KEY = ("geolocation", ("geolocation_zip_code_prefix",))
LOOKUPS = (
    Relation.on(
        "products.product_category_name",
        "products",
        "category_translation",
        "product_category_name",
    ),
    Relation(
        "customers.customer_zip_code_prefix",
        ("customers", ("customer_zip_code_prefix",)),
        _GEOLOCATION_KEY,
    ),
    Relation(
        "sellers.seller_zip_code_prefix",
        ("sellers", ("seller_zip_code_prefix",)),
        _GEOLOCATION_KEY,
    ),
)


def columns(snapshot: Snapshot) -> DataFrame:
    """Count the missing and distinct values in every column."""
    return profiling.column_profile(select_declared_columns(snapshot))


def times(snapshot: Snapshot) -> DataFrame:
    """Profile the coverage and range of every time column."""
    temporal_sources = tuple(
        name for name, spec in SOURCES.items() if spec.time_columns
    )
    return profiling.time_profile(select_declared_columns(snapshot, temporal_sources))


def keys(snapshot: Snapshot) -> DataFrame:
    """Count nulls and duplicates for every candidate key."""
    return profiling.key_profile(snapshot, CANDIDATE_KEYS).drop(
        "row_count", "complete_duplicate_rows"
    )


def count_duplicate_rows(snapshot: Snapshot, key_profile: DataFrame) -> DataFrame:
    """Count the exact duplicate rows in each source.

    Shuffling full rows is expensive and usually unnecessary: the result of `keys` is reused when a
    candidate key has no duplicates or covers all columns.
    """
    source_columns = {name: tuple(spec.columns) for name, spec in SOURCES.items()}
    reusable = key_profile.where(
        f"duplicate_excess = 0 OR {is_in('key_columns', map(','.join, source_columns.values()))}"
    )
    resolved_sources = {row.source_name for row in reusable.collect()}
    pending_keys = [
        (name, cols)
        for name, cols in source_columns.items()
        if name not in resolved_sources
    ]
    profiles = (
        [reusable, profiling.key_profile(snapshot, pending_keys)]
        if pending_keys
        else [reusable]
    )
    return union_all(
        df.select("source_name", "duplicate_excess", "duplicate_rows")
        for df in profiles
    ).distinct()


def relations(snapshot: Snapshot) -> DataFrame:
    """Profile the coverage of foreign keys and of lookups that may be incomplete."""
    sellers = project(
        snapshot["sellers"],
        "seller_id",
        seller_zip_code_prefix=parse_postal_prefix("seller_zip_code_prefix"),
    )
    return profiling.relation_profile(
        {**snapshot, "sellers": sellers}, [*FOREIGN_KEYS, *LOOKUPS]
    ).drop("null_rows")


def cardinalities(snapshot: Snapshot) -> DataFrame:
    """Profile the number of items, payments and reviews per order, and of records per unique customer."""
    children = {
        "items_per_order": "order_items",
        "payments_per_order": "payments",
        "reviews_per_order": "reviews",
    }
    child_tables = {relation: snapshot[name] for relation, name in children.items()}
    per_order = count_by_key(
        "order_id", orders=snapshot["orders"], **child_tables
    ).where("orders > 0")
    per_customer = count_by_key(
        "customer_unique_id", records_per_person=snapshot["customers"]
    )
    return union_all(
        [
            profiling.cardinalities(per_order, *children),
            profiling.cardinalities(per_customer, "records_per_person"),
        ]
    )


def unmatched_categories(snapshot: Snapshot) -> DataFrame:
    """Return category names that appear in either the products or the translation table, but not both."""
    name_col = "product_category_name"
    counts = count_by_key(
        name_col,
        products=snapshot["products"],
        translations=snapshot["category_translation"],
    )
    unmatched = counts.where(
        f"{name_col} IS NOT NULL AND (products = 0 OR translations = 0)"
    )
    return unmatched.selectExpr(
        name_col, "if(products = 0, 'no_product', 'no_translation') AS side", "products"
    )


def sample_rows(snapshot: Snapshot, rows: int = 3) -> DataFrame:
    """Return the first `rows` records of each source, sorted by all columns, as JSON samples."""
    return union_all(
        project(
            df.orderBy(*df.columns).limit(rows),
            source_name=literal(name),
            record="to_json(struct(*), map('ignoreNullFields', 'false'))",
        )
        for name, df in select_declared_columns(snapshot).items()
    )


def fingerprints(snapshot: Snapshot) -> DataFrame:
    """Compute a row count and content hash for each source, independent of row order and file layout."""

    def compute_fingerprint(name: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to detect a value shifting to an adjacent column.
        hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
        hash_expr = (
            f"string(coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(20,0))), 0))"
        )
        return aggregate(
            df, source_name=literal(name), row_count="count(*)", content_hash=hash_expr
        )

    return union_all(
        compute_fingerprint(name, df)
        for name, df in select_declared_columns(snapshot).items()
    )


def summarize_profiles(
    column_profile: DataFrame, key_profile: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Combine the results of `columns`, `keys` and `count_duplicate_rows` into one row per source."""
    table_stats = aggregate(
        column_profile,
        "source_name",
        row_count="max(row_count)",
        column_count="int(count(*))",
        null_cells="sum(missing)",
    )
    unique_key_counts = aggregate(
        key_profile, "source_name", unique_keys="int(count_if(unique_non_null))"
    )
    return table_stats.join(duplicate_counts, "source_name").join(
        unique_key_counts, "source_name"
    )
