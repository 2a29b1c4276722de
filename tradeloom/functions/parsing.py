"""Strict parsing of numbers and timestamps from strings. Invalid input yields null and never raises."""

import re
from decimal import Decimal

from tradeloom.functions.expressions import literal
from tradeloom.functions.text import matches

NUMBER = r"[-+]?[0-9]+(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = r"Z|[-+](?:[01][0-9]|2[0-3]):?[0-5][0-9]"

# Accepted text format for each declared type when loading a file into a typed table.
_TYPE_PATTERNS = {
    "int": r"[-+]?[0-9]+",
    "bigint": r"[-+]?[0-9]+",
    "double": rf"{NUMBER}(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?",
}


def is_number(text: str) -> str:
    """Check whether the text is digits with an optional sign and an optional fractional part."""
    return matches(text, NUMBER)


def is_negative(number: str) -> str:
    """Check whether a numeric string of any length is less than zero."""
    return f"({number} RLIKE '^-[0.]*+[1-9]')"


def is_positive(number: str) -> str:
    """Check whether a numeric string of any length is greater than zero."""
    return f"({number} RLIKE '^[+0.]*+[1-9]')"


def is_whole(number: str) -> str:
    """Check whether a numeric string of any length has an integer value."""
    return f"({number} NOT RLIKE '[.]0*+[1-9]')"


def extract_first_number(text: str) -> str:
    """Extract the first number in free text as a string, ignoring commas: `EUR 1,299.00` yields `1299.00`."""
    return f"regexp_substr(replace({text}, ',', ''), {literal(NUMBER)})"


def parse_decimal(number: str) -> str:
    """Parse a numeric string as a decimal that compares and rounds like the full-precision value.

    Magnitudes of 10^12 or more yield null. Digits beyond the twelfth decimal place collapse to a sticky
    digit of 1 if any is nonzero, so 5.000000000000000001 stays greater than 5 and a value near a rounding
    tie is not treated as a tie.
    """
    excess_digits_pattern = literal(r"(?<=\.[0-9]{12})0*+[1-9][0-9]*+")
    return f"try_cast(regexp_replace({number}, {excess_digits_pattern}, '1') AS decimal(25,13))"


def multiply_decimal(number: str, factor: Decimal) -> str:
    """Multiply a numeric string by a factor of up to six decimal places; null if the product reaches 10^12.

    The integer and fractional parts are multiplied separately, so a large value times a small factor does
    not overflow. The fraction keeps 18 decimal places plus a sticky digit, as in `parse_decimal`.
    """
    factor_expr = f"CAST({literal(factor)} AS decimal(12,6))"
    integer_part = f"try_cast(substring_index({number}, '.', 1) AS decimal(19,0))"
    truncated = f"regexp_replace({number}, '(?<=[.][0-9]{{18}})0*+[1-9][0-9]*+', '1')"
    fractional_part = f"try_cast(regexp_replace({truncated}, '^([-+]?)[0-9]+', '$10') AS decimal(19,19))"
    return f"(try_cast({integer_part} * {factor_expr} AS decimal(18,6)) + {fractional_part} * {factor_expr})"


def parse_timestamp_ntz(text: str) -> str:
    """Parse a valid `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`, as `timestamp_ntz`."""
    return cast_if_matches(
        text, rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", "timestamp_ntz"
    )


def parse_to_local_time(text: str, timezone: str) -> str:
    """Parse a timestamp ending in `Z` or a UTC offset and convert it to local time in `timezone`."""
    offset_hhmm = f"int(replace(substring({text}, 21), ':', ''))"
    sign = f"if(substring({text}, 20, 1) = '-', -1, 1)"
    offset_minutes = f"if(endswith({text}, 'Z'), 0, {sign} * int({offset_hhmm} DIV 100 * 60 + mod({offset_hhmm}, 100)))"
    utc = f"try_cast(substring({text}, 1, 19) AS timestamp_ntz) - make_dt_interval(0, 0, {offset_minutes})"
    has_valid_format = matches(
        text, rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:{_OFFSET_PATTERN})"
    )
    return f"if({has_valid_format}, convert_timezone('UTC', {literal(timezone)}, {utc}), NULL)"


def parse_postal_prefix(text: str) -> str:
    """Parse one to nine digits as an integer, so prefixes that differ only in leading zeros compare equal."""
    return cast_if_matches(text, "[0-9]{1,9}", "bigint")


def strict_cast(text: str, data_type: str) -> str:
    """Cast text to a declared type; null unless the type can represent the value without rounding."""
    if data_type == "string":
        return text
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type):
        return cast_if_matches(
            text,
            rf"[-+]?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{decimal_match[1]}}}0*)?",
            data_type,
        )
    return cast_if_matches(text, _TYPE_PATTERNS[data_type], data_type)


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Cast text that matches a pattern. Spark's cast alone also accepts padding and partial dates."""
    return f"try_cast(if({matches(text, pattern)}, {text}, NULL) AS {data_type})"
