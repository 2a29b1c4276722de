"""SQL expressions for calendar keys and labels, independent of the session time zone."""


def month_start(date_expr: str) -> str:
    """Truncate to the first day of the month. Group by this before formatting, as per-row formatting is slow."""
    return f"trunc(date({date_expr}), 'MM')"


def month_key(date_expr: str) -> str:
    """Format the month as `yyyy-MM`."""
    return f"date_format(date({date_expr}), 'yyyy-MM')"


def quarter_name(date_expr: str) -> str:
    """Format the quarter as `Q1` to `Q4`."""
    return f"concat('Q', quarter({date_expr}))"


def quarter_key(date_expr: str) -> str:
    """Format the year and quarter, as in `2025-Q3`."""
    return f"concat(year({date_expr}), '-', {quarter_name(date_expr)})"


def date_key(date_expr: str) -> str:
    """Convert the date to a yyyyMMdd integer."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def monday_week(date_expr: str) -> str:
    """Compute the Monday-based week of the year. Days before the first Monday are in week 0."""
    return f"int((dayofyear({date_expr}) + 6 - weekday({date_expr})) DIV 7)"


def weekend_flag(date_expr: str) -> str:
    """Build a flag that is 1 on Saturday and Sunday and 0 on other days."""
    return f"int(weekday({date_expr}) >= 5)"


def days_between(start: str, end: str) -> str:
    """Count the calendar days from `start` to `end`, which may be dates or timestamps."""
    return f"datediff(date({end}), date({start}))"
