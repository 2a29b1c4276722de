"""SQL expression builders for literals, predicates, aggregates and ratios."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Strings are escaped, so they may come from data or user input."""
    match value:
        case None:
            return "NULL"
        case str():
            # Spark applies variable substitution to `${name}` even inside string literals.
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "$\\u007B")
            )
            return f"'{escaped}'"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[object]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(column: str, values: Iterable[object]) -> str:
    """Build an IN predicate; false if `values` is empty."""
    in_list = literals(values)
    return f"{column} IN ({in_list})" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any of the columns is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def violates(rule: str) -> str:
    """Build a predicate that is true if the rule is violated. A null result counts as a violation."""
    return f"(({rule}) IS NOT TRUE)"


def case_when(cases: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def case_of(value: str, results: Mapping[object, str]) -> str:
    """Build a CASE expression that maps a value to its expression in `results`; null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(case)} THEN {result}" for case, result in results.items()
    )
    return f"CASE {value} {branches} END"


def concat_matching_labels(cases: Mapping[str, str]) -> str:
    """Concatenate all labels whose condition is true, separated by commas; null if none match."""
    labels = ", ".join(
        f"if({condition}, {literal(label)}, NULL)" for label, condition in cases.items()
    )
    return f"nullif(concat_ws(',', {labels}), '')"


def partition_by(columns: Sequence[str]) -> str:
    """Build a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def compact_key(text: str) -> str:
    """Encode a string as a binary key of at most 16 bytes, for equality comparisons only; null stays null.

    Strings under 16 bytes are cast to binary, and the rest are hashed with SHA-256 truncated to 128 bits.
    The probability of any collision among 1e12 strings is below 1e-14.
    """
    return f"if(octet_length({text}) < 16, binary({text}), unhex(left(sha2({text}, 256), 32)))"


def money(amount: str) -> str:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})"


def money_sum(amount: str, where: str | None = None) -> str:
    """Compute the exact sum of a monetary amount; 0 if there are no rows."""
    return money(_with_filter_clause(f"sum({amount})", where))


def integer_sum(expr: str, where: str | None = None) -> str:
    """Sum an integer expression; 0 if there are no rows."""
    return f"coalesce({_with_filter_clause(f'sum({expr})', where)}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two counts or amounts as doubles; null if the denominator is zero.

    Both operands are first scaled by 100 to integers. A double represents these exactly, so equal
    fractions give identical results and tie when ranked.
    """
    return f"try_divide(double(({numerator}) * 100), double(({denominator}) * 100))"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Scale a value from the range [low, high] to [0, 1]; 0 if the bounds are equal."""
    return f"coalesce(try_divide(double({value}) - double({low}), double({high}) - double({low})), 0D)"


def arg_max(value: str, subject: str, where: str = "true") -> str:
    """Build an aggregate returning a struct with the `subject` and `value` of the row with the highest non-null value.

    Ties are broken by the smallest subject. The result is null if no row qualifies.
    """
    return _arg_extreme(f"-({value})", value, subject, where)


def arg_min(value: str, subject: str, where: str = "true") -> str:
    """Build an aggregate like `arg_max`, but for the lowest value."""
    return _arg_extreme(value, value, subject, where)


def _arg_extreme(sort_key: str, value: str, subject: str, where: str) -> str:
    candidate = f"named_struct('sort_key', {sort_key}, 'subject', {subject}, 'value', double({value}))"
    return _with_filter_clause(
        f"min({candidate})", f"({where}) AND ({value}) IS NOT NULL"
    )


def _with_filter_clause(agg_expr: str, where: str | None) -> str:
    return f"{agg_expr} FILTER (WHERE {where})" if where else agg_expr
