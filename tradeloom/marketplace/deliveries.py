"""Parsing, validation and version merging for the raw order, item, payment and review feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import any_null, any_of, case_when
from tradeloom.functions.parsing import (
    cast_if_matches,
    strict_cast,
    parse_timestamp_ntz,
)
from tradeloom.marketplace.snapshot import SOURCES
from tradeloom.marketplace.validation import SCORE, SCORE_RANGE
from tradeloom.operators.frames import aggregate, project_once, project, union_all
from tradeloom.sources.landing import parse_csv_records, filter_feed_files

ORDER_COLUMNS = SOURCES["orders"].columns
OPTIONAL_FIELDS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "review_comment_title",
    "review_comment_message",
)

# Sort key for a row's versions, oldest first. Files can arrive late, so modification time takes precedence.
VERSION_COLUMNS = {
    "source_modified_at": "timestamp_ntz",
    "source_file_id": "bigint",
    "source_record_number": "bigint",
}


def parse_review_records(landing: DataFrame) -> DataFrame:
    """Parse all review records, including invalid ones, into typed columns with their source file and row number."""
    spec = SOURCES["reviews"]
    cast_exprs = {name: parse_timestamp_ntz(name) for name in spec.time_columns}
    cast_exprs["review_score"] = cast_if_matches("review_score", "-?[0-9]{1,9}", "int")
    return project(
        parse_csv_records(
            filter_feed_files(landing, "reviews"), spec.columns, "file_id", "file_name"
        ),
        "file_id",
        source_row_number="record_number",
        source_file="file_name",
        **{name: cast_exprs.get(name, name) for name in spec.columns},
    )


def validate_records(landing: DataFrame, feed: str) -> DataFrame:
    """Parse and validate a feed, returning every record with typed fields and version columns.

    Invalid records have a non-null `reason`, and their raw fields as JSON in `record`.
    """
    columns = SOURCES[feed].columns
    time_columns = SOURCES[feed].time_columns
    numeric_columns = [
        name
        for name, data_type in columns.items()
        if data_type != "string" and name not in time_columns
    ]
    cast_exprs = {name: parse_timestamp_ntz(name) for name in time_columns}
    # Strip an all-zero fractional part so that values like "3.0" cast to integers.
    cast_exprs |= {
        name: strict_cast(
            f"regexp_replace({name}, '^([^.]*)[.]0+$', '$1')", columns[name]
        )
        for name in numeric_columns
    }
    raw_records = parse_csv_records(
        filter_feed_files(landing, feed), columns, "file_id", "modified_at"
    )
    parsed = project_once(
        raw_records, "*", **{f"_{name}": expr for name, expr in cast_exprs.items()}
    )
    rejection_rules = {
        "missing_field": any_null(
            name for name in columns if name not in OPTIONAL_FIELDS
        ),
        "unreadable_time": any_of(
            f"{name} IS NOT NULL AND _{name} IS NULL" for name in time_columns
        ),
        "unreadable_number": any_null(f"_{name}" for name in numeric_columns),
        "out_of_range": any_of(
            f"_{name} NOT {SCORE_RANGE}" if name == SCORE else f"_{name} < 0"
            for name in numeric_columns
        ),
    }
    return project(
        project(parsed, "*", reason=case_when(rejection_rules)),
        *(f"_{name} AS {name}" if name in cast_exprs else name for name in columns),
        "reason",
        source_modified_at="modified_at",
        source_file_id="file_id",
        source_record_number="record_number",
        record=f"if(reason IS NULL, NULL, to_json(struct({', '.join(columns)})))",
    )


def select_newer_versions(
    existing: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest incoming record per key if newer than the `existing` row. Unversioned rows count as oldest."""
    value_columns = [
        name
        for name in existing.columns
        if name not in (*key_columns, *VERSION_COLUMNS)
    ]
    # Only the key and version of existing rows are needed, and Parquet skips row groups with no versioned rows.
    existing_versions = project(
        existing.where("source_record_number IS NOT NULL"),
        *key_columns,
        *VERSION_COLUMNS,
        _stored="true",
    )
    candidates = union_all(
        [project(incoming, *existing.columns, _stored="false"), existing_versions],
        fill_missing=True,
    )
    latest = aggregate(
        candidates,
        *key_columns,
        newest=f"max(struct({', '.join([*VERSION_COLUMNS, '_stored', *value_columns])}))",
    )
    return (
        latest.selectExpr(*key_columns, "newest.*").where("NOT _stored").drop("_stored")
    )


def merge_order_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge valid `incoming` records with the `existing` rows for those orders, keeping each order's latest version.

    An existing row without a version is older than any incoming record. `versions` counts the records
    merged so far, and `merge_action` indicates whether the order is inserted or updated.
    """
    fields = [*VERSION_COLUMNS, *(name for name in ORDER_COLUMNS if name != "order_id")]
    candidates = project(
        existing, "order_id", *fields, "versions", _stored="true"
    ).unionByName(
        project(incoming, "order_id", *fields, versions="1L", _stored="false")
    )
    merged = aggregate(
        candidates,
        "order_id",
        newest=f"max(struct({', '.join(fields)}))",
        versions="sum(versions)",
        merge_action="if(bool_or(_stored), 'updated', 'inserted')",
    )
    return merged.selectExpr("order_id", "newest.*", "versions", "merge_action")
