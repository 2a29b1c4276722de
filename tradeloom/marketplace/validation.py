"""Data quality checks that the sources must pass before they are loaded.

A caller that already scans the sources can compute `row_count` and `value_check_aggregates` in the same
pass and supply these partial aggregates (for example, one row per file) as `counted`. It must contain a
row for every `source_name`, even if the aggregates are all null.
"""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import (
    violates,
    case_of,
    case_when,
    literal,
    literals,
    is_in,
    integer_sum,
)
from tradeloom.functions.parsing import (
    parse_decimal,
    is_negative,
    is_number,
    parse_timestamp_ntz,
)
from tradeloom.marketplace.snapshot import (
    DELIVERY_FEEDS,
    FEED_SOURCES,
    SOURCES,
    Snapshot,
)
from tradeloom.operators.checks import PASSED, status
from tradeloom.operators.frames import aggregate, project, to_rows, union_all
from tradeloom.operators.profiling import Relation, key_profile, relation_profile
from tradeloom.sources.landing import (
    missing_columns_expr,
    with_text_and_header,
    record_count_expr,
)

FOREIGN_KEYS = (
    Relation.on("orders.customer_id", "orders", "customers", "customer_id"),
    Relation.on("order_items.order_id", "order_items", "orders", "order_id"),
    Relation.on("order_items.product_id", "order_items", "products", "product_id"),
    Relation.on("order_items.seller_id", "order_items", "sellers", "seller_id"),
    Relation.on("payments.order_id", "payments", "orders", "order_id"),
    Relation.on("reviews.order_id", "reviews", "orders", "order_id"),
)

AMOUNTS = ("price", "freight_value", "payment_value")
SCORE = "review_score"
SCORE_RANGE = "BETWEEN 1 AND 5"
PURCHASE_TIME = "order_purchase_timestamp"


def missing_columns(source: str) -> str:
    """Build a SQL expression for the source's required columns that are missing from a file's `header`."""
    required_columns = {
        name: f"array({literals(spec.columns)})" for name, spec in SOURCES.items()
    }
    return missing_columns_expr(case_of(source, required_columns))


def check_files(landing: DataFrame) -> DataFrame:
    """Report the size, SHA-256, record count and missing columns of each marketplace landing file."""
    feeds = (*DELIVERY_FEEDS, *FEED_SOURCES)
    files = project(
        with_text_and_header(landing.where(is_in("feed", feeds))),
        "file_id",
        "feed",
        size_bytes="bigint(length(content))",
        file_sha256="sha2(content, 256)",
        record_count=record_count_expr("text"),
        missing_columns=f"if(length(content) = 0, NULL, {missing_columns('feed')})",
    )
    failure_conditions = {
        "empty": "size_bytes = 0",
        "no_rows": "record_count = 0",
        "missing_columns": "missing_columns IS NOT NULL",
    }
    return project(files, "*", status=case_when(failure_conditions, PASSED))


def with_deliveries(snapshot: Snapshot, deliveries: Snapshot) -> Snapshot:
    """Return the snapshot with deliveries appended, casting the affected sources' columns to strings."""

    def append_deliveries(name: str) -> DataFrame:
        string_casts = [
            f"string({column}) AS {column}" for column in SOURCES[name].columns
        ]
        return union_all(
            tables[name].selectExpr(*string_casts) for tables in (snapshot, deliveries)
        )

    return {
        name: append_deliveries(name) if name in deliveries else snapshot[name]
        for name in SOURCES
    }


def check_keys(
    sources: Snapshot, expect_clean: bool = False, counted: DataFrame | None = None
) -> DataFrame:
    """Count null and duplicate keys in every source."""
    key_stats = key_profile(
        sources,
        [(name, spec.key) for name, spec in SOURCES.items() if spec.key],
        expect_clean,
    )
    keyed_report = project(
        key_stats,
        "source_name",
        "row_count",
        null_key_rows="missing_rows",
        duplicate_rows="complete_duplicate_rows",
        status=status("unique_non_null"),
    )
    unkeyed_reports = [
        aggregate(
            _get_partial_aggregates(name, sources[name], counted),
            source_name=literal(name),
            row_count=integer_sum("row_count"),
            null_key_rows="0L",
            duplicate_rows="0L",
            status="'not_required'",
        )
        for name, spec in SOURCES.items()
        if not spec.key
    ]
    return union_all([keyed_report, *unkeyed_reports])


def check_foreign_keys(
    sources: Snapshot, sample_size: int = 5, expect_clean: bool = False
) -> DataFrame:
    """Count null and orphaned foreign keys, with a sample of orphaned keys for debugging."""
    return project(
        relation_profile(sources, FOREIGN_KEYS, sample_size, expect_clean),
        "relation",
        "child_rows + null_rows AS child_rows",
        "null_rows",
        "orphan_rows",
        "sample_keys",
        status=status("null_rows = 0 AND orphan_rows = 0"),
    )


def check_values(*snapshots: Snapshot, counted: DataFrame | None = None) -> DataFrame:
    """Count unparseable and out-of-range amounts, scores and timestamps across typed or raw string snapshots."""
    counts = union_all(
        _count_bad_values(name, snapshot[name], counted)
        for snapshot in snapshots
        for name in DELIVERY_FEEDS
    )
    totals = aggregate(
        counts,
        "source_name",
        "column_name",
        row_count=integer_sum("row_count"),
        unreadable_rows=integer_sum("found.unreadable"),
        out_of_range_rows=integer_sum("found.out_of_range"),
        min_time="min(found.min_time)",
        max_time="max(found.max_time)",
    )
    no_purchase_times = f"column_name = '{PURCHASE_TIME}' AND min_time IS NULL"
    return project(
        totals,
        "*",
        status=status(
            f"unreadable_rows = 0 AND out_of_range_rows = 0 AND NOT ({no_purchase_times})"
        ),
    )


def value_check_aggregates(source: str, df: DataFrame) -> dict[str, str]:
    """Build an aggregate of invalid value counts and time range for each amount, score and timestamp column."""
    spec, dtypes = SOURCES[source], dict(df.dtypes)
    agg_exprs = {}
    for column in spec.columns:
        is_string = dtypes[column] == "string"
        if column in spec.time_columns:
            timestamp = parse_timestamp_ntz(column) if is_string else column
            unparseable = f"count({column}) - count({timestamp})"
            out_of_range = "0L"
        elif column in (*AMOUNTS, SCORE):
            timestamp = "CAST(NULL AS timestamp_ntz)"
            is_parseable = is_number(column) if is_string else f"{column} IS NOT NULL"
            unparseable = f"count_if({violates(is_parseable)})"
            out_of_range = (
                f"count_if({is_parseable} AND {_out_of_range(column, is_string)})"
            )
        else:
            continue
        agg_exprs[column] = f"""named_struct(
            'unreadable', {unparseable}, 'out_of_range', {out_of_range}, 'min_time', min({timestamp}), 'max_time', max({timestamp})
        )"""
    return agg_exprs


def _count_bad_values(
    source: str, df: DataFrame, counted: DataFrame | None
) -> DataFrame:
    agg_exprs = value_check_aggregates(source, df)
    rows = [(literal(source), literal(column), column) for column in agg_exprs]
    partial_aggregates = _get_partial_aggregates(source, df, counted, **agg_exprs)
    return to_rows(
        partial_aggregates, ("source_name", "column_name", "found"), rows, "row_count"
    )


def _get_partial_aggregates(
    source: str, df: DataFrame, counted: DataFrame | None, /, **figures: str
) -> DataFrame:
    """Return a source's `row_count` and `figures` aggregates, from `counted` if provided or by scanning `df`."""
    if counted is None:
        return aggregate(df, row_count="count(*)", **figures)
    return counted.where(f"source_name = {literal(source)}")


def _out_of_range(column: str, is_string: bool) -> str:
    if column == SCORE:
        return violates(
            f"{parse_decimal(column) if is_string else column} {SCORE_RANGE}"
        )
    return is_negative(column) if is_string else f"{column} < 0"
