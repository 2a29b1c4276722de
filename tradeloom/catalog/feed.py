"""Parse and validate external product CSVs whose headers, encodings and number formats vary by file."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import (
    MONEY,
    all_of,
    any_null,
    violates,
    case_when,
    literals,
)
from tradeloom.functions.parsing import (
    parse_decimal,
    extract_first_number,
    is_whole,
    multiply_decimal,
)
from tradeloom.functions.text import slugify, trim_to_null
from tradeloom.operators.frames import project_once, first_per_key, project
from tradeloom.sources.landing import (
    FEED_SORT_COLUMNS,
    with_text_and_header,
    parse_records_by_position,
)

FEED = "product_feed"

# Accepted header names for each field, in priority order.
ALIASES = {
    "product_id": ("product_id", "id", "asin", "sku", "model_number"),
    "product_name": ("product_name", "name", "title", "product"),
    "category": ("category", "product_category", "main_category", "breadcrumbs"),
    "price": ("price", "discounted_price", "price_value", "unit_price", "actual_price"),
    "rating": ("rating", "review_score", "rating_stars", "average_rating"),
    "review_count": ("review_count", "rating_count", "ratings_count", "num_reviews"),
}

TEXT_FIELDS = ("product_id", "product_name", "category")
NUMBER_FIELDS = ("price", "rating", "review_count")
FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)


@dataclass(frozen=True)
class FeedOptions:
    """`overrides` maps a field to a source column, replacing its aliases. `price_multiplier` converts the currency."""

    overrides: Mapping[str, str] = field(default_factory=dict)
    price_multiplier: Decimal = Decimal(1)

    def __post_init__(self) -> None:
        if unknown_fields := set(self.overrides) - set(FIELDS):
            raise ValueError(
                f"no such product fields: {', '.join(sorted(unknown_fields))}"
            )
        # These bounds ensure that price * multiplier fits in a decimal without rounding.
        if not 0 < self.price_multiplier < 1_000_000 or self.price_multiplier != round(
            self.price_multiplier, 6
        ):
            raise ValueError(
                "the price multiplier must be positive, below a million, and have at most six decimals"
            )

    def column_names(self, field_name: str) -> tuple[str, ...]:
        return (
            (self.overrides[field_name],)
            if field_name in self.overrides
            else ALIASES[field_name]
        )


def validate_records(
    files: DataFrame, options: FeedOptions = FeedOptions()
) -> DataFrame:
    """Return every record with its six fields cleaned and a rejection `reason` if it is invalid."""
    cleaned = project_once(
        _records_by_alias(files, options),
        *FEED_SORT_COLUMNS,
        "_unmapped",
        **{name: trim_to_null(name) for name in TEXT_FIELDS},
        **{name: extract_first_number(name) for name in NUMBER_FIELDS},
    )
    parsed = project_once(
        cleaned,
        "*",
        _price=multiply_decimal("price", options.price_multiplier),
        _rating=parse_decimal("rating"),
        _reviews=parse_decimal("review_count"),
    )
    range_checks = (
        "_price > 0 AND _price < 1000000000",
        "_rating > 0 AND _rating <= 5",
        f"_reviews BETWEEN 0 AND 999999999 AND {is_whole('review_count')}",
    )
    error_conditions = {
        "unmapped_columns": "_unmapped",
        "no_number": any_null(NUMBER_FIELDS),
        "blank_text": any_null(TEXT_FIELDS),
        "out_of_range": violates(all_of(range_checks)),
    }
    return project(
        parsed,
        *TEXT_FIELDS,
        f"try_cast(bround(_price, 2) AS {MONEY}) AS price",
        "try_cast(bround(_rating, 2) AS decimal(3,2)) AS rating",
        "try_cast(_reviews AS int) AS review_count",
        *FEED_SORT_COLUMNS,
        reason=case_when(error_conditions),
    )


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Deduplicate by product id, keeping the first valid record even if an invalid one precedes it."""
    return first_per_key(
        validated.where("reason IS NULL").drop("reason"),
        ["product_id"],
        FEED_SORT_COLUMNS,
    )


def get_rejected_records(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the records that are not in `accepted`, each with its rejection reason.

    The join key is the record's position in the feed, which avoids skew from heavily duplicated ids.
    """
    rejected = validated.join(accepted, list(FEED_SORT_COLUMNS), "left_anti")
    return rejected.selectExpr(
        *FEED_SORT_COLUMNS, "coalesce(reason, 'duplicate_id') AS reason", "product_id"
    )


def _records_by_alias(files: DataFrame, options: FeedOptions) -> DataFrame:
    """Parse each record's six fields as strings. If a file lacks one, `_unmapped` is true and all six are null."""

    def header_position_expr(field_name: str) -> str:
        aliases = f"array({literals(options.column_names(field_name))})"
        candidates = (
            f"transform({aliases}, alias -> array_position(_names, {slugify('alias')}))"
        )
        return f"get(array_remove({candidates}, 0L), 0)"

    with_headers = project(
        with_text_and_header(files),
        "*",
        _names=f"transform(header, name -> {slugify('name')})",
    )
    resolved = project(
        with_headers,
        "file_id",
        "text",
        **{name: header_position_expr(name) for name in FIELDS},
    )
    positions = {name: f"if(_unmapped, 0, {name})" for name in FIELDS}
    return parse_records_by_position(
        project(resolved, "*", _unmapped=any_null(FIELDS)),
        positions,
        "file_id",
        "_unmapped",
    )
