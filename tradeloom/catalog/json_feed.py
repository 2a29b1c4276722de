"""Parse and validate collected product records in JSON Lines format."""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import (
    concat_matching_labels,
    all_of,
    any_null,
    violates,
    case_when,
    literal,
)
from tradeloom.functions.parsing import is_number
from tradeloom.functions.text import decode_bytes
from tradeloom.operators.frames import project_once, project
from tradeloom.sources.tables import to_ddl

FEED = "product_api"

# Maps each required JSON key to its output column and data type.
RECORD_SCHEMA = {
    "id": ("product_id", "string"),
    "name": ("product_name", "string"),
    "category": ("category", "string"),
    "price": ("price", "double"),
    "sold_count": ("sold_count", "bigint"),
    "rating": ("rating", "double"),
    "review_count": ("review_count", "bigint"),
    "shop_name": ("shop_name", "string"),
    "location": ("location", "string"),
}

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_corrupt'
)"""


def typed_records(files: DataFrame) -> DataFrame:
    """Parse each non-empty line into a row with a `status`. Product columns are null unless it is `accepted`."""
    lines = files.selectExpr(
        "file_id",
        rf"posexplode(split({decode_bytes('content')}, '\n')) AS (_index, line)",
    )
    # Read values as variants to distinguish missing keys from nulls and preserve each value's JSON type.
    schema = to_ddl({**dict.fromkeys(RECORD_SCHEMA, "variant"), "_corrupt": "string"})
    parsed = project_once(
        lines.where("line <> ''"),
        "file_id",
        "_index",
        record=f"from_json(line, {literal(schema)}, {_STRICT_JSON})",
        # The JSON parser stops after the first value, so wrap the line in an array to detect trailing content.
        is_one_object=r"line RLIKE '^[ \t\r]*[{]' AND json_array_length(concat('[', line, ']')) <=> 1",
    )
    flattened = project(
        parsed,
        "file_id",
        "_index",
        is_malformed="NOT is_one_object OR record._corrupt IS NOT NULL",
        **{key: f"try_cast(record.{key} AS string)" for key in RECORD_SCHEMA},
        **{f"{key}_json": f"to_json(record.{key})" for key in RECORD_SCHEMA},
    )
    error_conditions = {
        "malformed": "is_malformed",
        "missing_fields": any_null(f"{key}_json" for key in RECORD_SCHEMA),
        "bad_value": violates(
            all_of(
                _is_usable(key, data_type)
                for key, (_, data_type) in RECORD_SCHEMA.items()
            )
        ),
    }
    missing_keys = concat_matching_labels(
        {key: f"{key}_json IS NULL" for key in RECORD_SCHEMA}
    )
    return project(
        project(flattened, "*", status=case_when(error_conditions, "accepted")),
        "file_id",
        "bigint(_index + 1) AS line_number",
        "status",
        missing_fields=f"if(status = 'missing_fields', {missing_keys}, NULL)",
        **{
            column: f"if(status = 'accepted', {_cast_field(key, data_type)}, NULL)"
            for key, (column, data_type) in RECORD_SCHEMA.items()
        },
    )


def _is_json_number(key: str) -> str:
    return f"({key}_json RLIKE '^[-0-9]')"


def _is_usable(key: str, data_type: str) -> str:
    """Build a type check: string fields accept strings or numbers; numeric fields, castable numbers, quoted or not."""
    if data_type == "string":
        return f"""{_is_json_number(key)} OR startswith({key}_json, '"')"""
    return f"({_is_json_number(key)} OR {is_number(key)}) AND {_cast_field(key, data_type)} IS NOT NULL"


def _cast_field(key: str, data_type: str) -> str:
    # Numbers in scientific notation are parsed as doubles, such as `1.0E10`.
    integer_expr = f"try_cast({key} AS decimal(38,0))"
    if data_type == "string":
        return f"if({_is_json_number(key)} AND {integer_expr} = try_cast({key} AS double), string({integer_expr}), {key})"
    if data_type == "bigint":
        return f"""if(contains({key}, 'E'),
            try_cast(if(try_cast({key} AS double) < pow(2, 63), try_cast({key} AS double), NULL) AS bigint),
            try_cast(substring_index({key}, '.', 1) AS bigint))"""
    return f"try_cast({key} AS double)"
