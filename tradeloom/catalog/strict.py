"""Strict validation of product files: one invalid record fails the whole file."""

from pyspark.sql import DataFrame

from tradeloom.catalog.categories import match_shop_category
from tradeloom.catalog.feed import FIELDS, NUMBER_FIELDS, TEXT_FIELDS
from tradeloom.functions.expressions import (
    all_of,
    any_null,
    case_of,
    case_when,
    literals,
)
from tradeloom.functions.parsing import (
    parse_decimal,
    is_negative,
    is_number,
    is_positive,
    is_whole,
)
from tradeloom.functions.text import trim_to_null
from tradeloom.operators.checks import PASSED, violation_count_expressions
from tradeloom.operators.frames import aggregate, project_once, project
from tradeloom.sources.landing import (
    header_position_exprs,
    missing_columns_expr,
    with_text_and_header,
    parse_records_by_position,
)

# Record-level errors, in order of precedence for a file's `verdict`.
RECORD_ERRORS = (
    "blank_text",
    "not_a_number",
    "duplicate_id",
    "bad_price",
    "bad_rating",
    "bad_review_count",
    "unmapped_category",
)


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's `verdict` and how many records caused it. Aliases and free-text numbers are not accepted."""
    missing_columns = missing_columns_expr(f"array({literals(FIELDS)})")
    with_headers = project(
        with_text_and_header(files), "*", incomplete=f"{missing_columns} IS NOT NULL"
    )
    records = project_once(
        parse_records_by_position(
            with_headers, header_position_exprs(FIELDS), "file_id", "incomplete"
        ),
        "file_id",
        "incomplete",
        **{name: trim_to_null(name) for name in FIELDS},
    )
    rules = {
        "blank_text": f"NOT {any_null(TEXT_FIELDS)}",
        "not_a_number": all_of(map(is_number, NUMBER_FIELDS)),
        "bad_price": is_positive("price"),
        "bad_rating": f"{parse_decimal('rating')} BETWEEN 0.01 AND 5",
        "bad_review_count": f"{is_whole('review_count')} AND NOT {is_negative('review_count')}",
        "unmapped_category": f"{match_shop_category('category')} IS NOT NULL",
    }
    counts_by_id = aggregate(
        records,
        "file_id",
        "incomplete",
        "product_id",
        copies="count(*)",
        **violation_count_expressions(rules),
    )
    counts_by_file = aggregate(
        counts_by_id,
        "file_id",
        incomplete="bool_or(incomplete)",
        records="sum(copies)",
        duplicate_id="sum(copies) FILTER (WHERE copies > 1)",
        **{error: f"sum({error})" for error in rules},
    )
    error_conditions = {"empty": "records IS NULL", "missing_columns": "incomplete"}
    error_conditions |= {error: f"{error} > 0" for error in RECORD_ERRORS}
    return project(
        files.select("file_id").join(counts_by_file, "file_id", "left"),
        "file_id",
        record_count="coalesce(records, 0)",
        verdict=case_when(error_conditions, PASSED),
        bad_records=f"coalesce({case_of('verdict', {error: error for error in RECORD_ERRORS})}, 0)",
    )
