"""Decoding, trimming and formatting of text."""

import string

from tradeloom.functions.expressions import literal

# Windows-1252 matches Latin-1 except for these bytes; five of them are undefined and pass through unchanged.
_HIGH_BYTES = bytes(range(0x80, 0xA0))
_LATIN_1 = _HIGH_BYTES.decode("latin-1")
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in _HIGH_BYTES
)

# The lookbehind avoids quadratic rescanning of long runs of internal whitespace.
_OUTER_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def decode_bytes(content: str) -> str:
    """Decode file content as UTF-8, stripping any BOM and falling back to Windows-1252."""
    body = f"if(startswith({content}, X'EFBBBF'), substring({content}, 4), {content})"
    fallback = f"translate(decode({body}, 'ISO-8859-1'), {literal(_LATIN_1)}, {literal(_WINDOWS_1252)})"
    return f"if(is_valid_utf8(string({content})), string({body}), {fallback})"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; null if the result is empty."""
    return f"nullif(regexp_replace({text}, {literal(_OUTER_SPACE)}, ''), '')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def slugify(text: str) -> str:
    """Lowercase the text, replace each run of characters outside a-z and 0-9 with `_`, and trim underscores."""
    return f"btrim(regexp_replace(lower({text}), '[^a-z0-9]+', '_'), '_')"


def format_millions(amount: str, currency: str) -> str:
    """Format an amount in millions for a KPI card, such as `0.35M TWD`. Ties round away from zero."""
    return (
        f"concat(string(round(({amount}) * 0.000001, 2)), {literal(f'M {currency}')})"
    )


def format_percent(ratio: str, decimal_places: int = 1) -> str:
    """Format a ratio as a percentage, such as `40.8%`."""
    return f"concat(string(CAST(({ratio}) * 100 AS decimal(38,{decimal_places}))), '%')"
