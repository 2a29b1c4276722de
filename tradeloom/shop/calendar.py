"""Fiscal year, promotion dates and calendar dimension for the shop."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions import dates
from tradeloom.functions.expressions import case_when, literal, is_in
from tradeloom.operators.frames import aggregate, constant_table, project
from tradeloom.sources.tables import TableSpec

CALENDAR = TableSpec(
    "shop_calendar",
    {
        "calendar_date": "date",
        "year": "int",
        "quarter": "string",
        "month": "string",
        "week": "int",
        "weekday": "string",
        "is_weekend": "int",
        "is_promotion": "int",
    },
    key=("calendar_date",),
)


@dataclass(frozen=True)
class FiscalYear:
    """A reporting period and its promotion dates. Methods return SQL expressions."""

    first_day: date
    last_day: date
    promotions: tuple[date, ...] = ()

    def contains(self, date_col: str) -> str:
        return (
            f"{date_col} BETWEEN {literal(self.first_day)} AND {literal(self.last_day)}"
        )

    def is_promotion(self, date_col: str) -> str:
        return is_in(date_col, self.promotions)

    def nearby_promotion(self, date_col: str) -> str:
        """Return SQL for the promotion date (`yyyy-MM-dd`) within one day of `date_col`, or null if none."""
        conditions = {
            str(promotion): f"abs(datediff({date_col}, {literal(promotion)})) <= 1"
            for promotion in self.promotions
        }
        return case_when(conditions) if conditions else "string(NULL)"


FISCAL_YEAR = FiscalYear(
    first_day=date(2025, 1, 1),
    last_day=date(2025, 12, 31),
    promotions=(
        date(2025, 2, 14),
        date(2025, 6, 18),
        date(2025, 9, 9),
        date(2025, 11, 11),
        date(2025, 12, 12),
    ),
)


def build_fiscal_calendar(
    spark: SparkSession, year: FiscalYear = FISCAL_YEAR
) -> DataFrame:
    """Build a calendar with one row per day of the fiscal year."""
    date_range = constant_table(
        spark,
        {"first_day": "date", "last_day": "date"},
        [(year.first_day, year.last_day)],
    )
    return _build_calendar(date_range, year)


def build_activity_calendar(
    users: DataFrame, orders: DataFrame, year: FiscalYear = FISCAL_YEAR
) -> DataFrame:
    """Build a daily calendar covering full years, from the earliest registration or order to the latest."""
    activity_dates = project(users, day="register_date").unionByName(
        project(orders, day="order_date")
    )
    return _build_calendar(
        aggregate(
            activity_dates,
            first_day="trunc(min(day), 'YEAR')",
            last_day="make_date(year(max(day)), 12, 31)",
        ),
        year,
    )


def _build_calendar(date_range: DataFrame, year: FiscalYear) -> DataFrame:
    date_col = "calendar_date"
    return project(
        project(date_range, calendar_date="explode(sequence(first_day, last_day))"),
        date_col,
        year=f"year({date_col})",
        quarter=dates.quarter_name(date_col),
        month=dates.month_key(date_col),
        month_sort=f"year({date_col}) * 100 + month({date_col})",
        week=f"weekofyear({date_col})",
        weekday=f"date_format({date_col}, 'EEEE')",
        is_weekend=dates.weekend_flag(date_col),
        is_promotion=f"int({year.is_promotion(date_col)})",
        near_promotion=f"int({year.nearby_promotion(date_col)} IS NOT NULL)",
    )
