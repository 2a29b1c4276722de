"""SQL expressions that split CSV text stored in a column into records and fields.

Spark's CSV reader takes files and `from_csv` takes single records. Neither can parse a whole file
stored in a column, with its own header and multiline quoted fields. All regex quantifiers below are
possessive, so matching runs in linear time and constant stack space regardless of field length.
"""

from tradeloom.functions.expressions import literal

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_AFTER_COMMA = rf',("{_INSIDE_QUOTES}(?="?+(?:,|\z))|{_FIELD})"?+'
_NAME_AFTER_COMMA = rf',"?+((?<="){_INSIDE_QUOTES}|[^,]*+)[^,]*+'


def records(text: str) -> str:
    """Split CSV text into an array of records, starting with the header. Empty lines are skipped."""
    lines = rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"
    return f"""if(contains({text}, '"'), regexp_extract_all({text}, {literal(_RECORD)}, 0), {lines})"""


def split_fields(record: str) -> str:
    """Split a record into an array of fields. Quoted fields keep their opening quote for `field_value` to detect."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {record}), {literal(_FIELD_AFTER_COMMA)}, 1)"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def field_value(field: str) -> str:
    """Unquote and unescape a field from `split_fields`; null if it is empty."""
    return f"""CASE WHEN {field} IN ('', '"') THEN NULL
        WHEN startswith({field}, '"') THEN replace(substring({field}, 2), '""', '"') ELSE {field} END"""


def parse_header(text: str) -> str:
    """Parse the CSV header into an array of column names, without their enclosing quotes."""
    first_record = f"regexp_extract({text}, {literal(_RECORD)}, 0)"
    return f"regexp_extract_all(concat(',', {first_record}), {literal(_NAME_AFTER_COMMA)}, 1)"
