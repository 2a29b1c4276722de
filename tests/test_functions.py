from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import evaluate, temporary_settings
from tradeloom.functions import dates, parsing, text
from tradeloom.functions.expressions import literal, ratio, min_max_scale
from tradeloom.functions.geometry import great_circle_km


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_literals_round_trip(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "\\u0041",
        True,
        -7,
        2**40,
        0.1,
        Decimal("-1.50"),
        date(2024, 2, 29),
        datetime(2024, 1, 2, 3, 4, 5, 6),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_ratio_is_equal_for_equivalent_fractions_and_null_for_zero_denominator(spark):
    row = (
        spark.range(1)
        .selectExpr(
            ratio("0.30", "0.10"),
            ratio("3", "1"),
            ratio("1", "0"),
            min_max_scale("4", "4", "4"),
        )
        .first()
    )
    assert tuple(row) == (3.0, 3.0, None, 0.0)


def test_invalid_or_incomplete_timestamps_parse_to_null(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-05-01T23:59:59": datetime(2024, 5, 1, 23, 59, 59),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-5-1",
        "2024-05",
        "2024-05-01 24:00:00",
        "2024-05-01 10:00",
        "2024-05-01\n",
        "0000-01-01",
        "",
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_timestamp_ntz("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Santiago"])
def test_equal_instants_parse_to_same_local_time(spark, session_zone):
    equivalent_inputs = [
        "2026-08-01 10:00:00+08:00",
        "2026-07-31T20:30:00-0530",
        "2026-08-01 01:30:00-00:30",
        "2026-08-01T02:00:00Z",
    ]
    invalid_inputs = [
        "2026-08-01 10:00:00",
        "2026-08-01 10:00:00+8",
        "2026-08-01 10:00:00+08:60",
        "2026-02-30 10:00:00Z",
    ]
    cases = dict.fromkeys(equivalent_inputs, datetime(2026, 8, 1, 10)) | dict.fromkeys(
        invalid_inputs
    )
    cases["1975-07-01T00:00:00Z"] = datetime(1975, 7, 1, 9)
    with temporary_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_evaluates_to(
            spark, parsing.parse_to_local_time("x", "Asia/Taipei"), cases
        )


def test_extracts_first_number_from_free_text(spark):
    cases = {
        "₹1,099": "1099",
        "4.5 out of 5": "4.5",
        "from -3. to 7": "-3",
        ".5": "5",
        "٣": None,
        None: None,
    }
    assert_evaluates_to(spark, parsing.extract_first_number("x"), cases)


def test_high_precision_numbers_round_and_compare_using_all_digits(spark):
    trailing_digits = "0" * 60 + "1"
    rounding_cases = {
        "2.665": Decimal("2.66"),
        "2.675": Decimal("2.68"),
        f"2.665{trailing_digits}": Decimal("2.67"),
        "9" * 50: None,
    }
    assert_evaluates_to(
        spark, f"bround({parsing.parse_decimal('x')}, 2)", rounding_cases
    )
    assert_evaluates_to(
        spark,
        f"{parsing.parse_decimal('x')} > 5",
        {"5." + "0" * 60: False, f"5.{trailing_digits}": True},
    )
    assert_evaluates_to(
        spark,
        parsing.is_negative("x"),
        {"-0.00": False, f"-0.{trailing_digits}": True, "3": False},
    )
    assert_evaluates_to(
        spark,
        parsing.is_whole("x"),
        {"2.000": True, f"2.{trailing_digits}": False, "9" * 50: True},
    )


def test_strict_cast_never_rounds_or_trims(spark):
    decimal_cases = {
        "1.5": Decimal("1.50"),
        "+1.500": Decimal("1.50"),
        "1.505": None,
        "1.": None,
        "1e2": None,
        "1" * 11: None,
    }
    assert_evaluates_to(spark, parsing.strict_cast("x", "decimal(12,2)"), decimal_cases)
    assert_evaluates_to(
        spark,
        parsing.strict_cast("x", "int"),
        {"007": 7, " 7": None, "7.0": None, "3000000000": None},
    )


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    with_inner_spaces = "a" + " " * 200_000 + "b"
    assert_evaluates_to(
        spark,
        text.trim_to_null("x"),
        {
            "　\xa0a b\t\r\n": "a b",
            " ": None,
            "​a": "​a",
            with_inner_spaces: with_inner_spaces,
        },
    )


def test_decodes_utf8_with_windows_1252_fallback(spark):
    non_ascii_bytes = bytes(
        code for code in range(0x80, 0x100) if code not in b"\x81\x8d\x8f\x90\x9d"
    )
    assert_evaluates_to(
        spark,
        text.decode_bytes("x"),
        {
            "é😀".encode("utf-8-sig"): "é😀",
            non_ascii_bytes: non_ascii_bytes.decode("cp1252"),
            b"": "",
        },
        "binary",
    )


def test_format_millions_rounds_half_away_from_zero(spark):
    cases = {
        "345000": "0.35M TWD",
        "-5000": "-0.01M TWD",
        "-4999.99": "0.00M TWD",
        "1234567890": "1234.57M TWD",
    }
    assert_evaluates_to(
        spark,
        text.format_millions("x", "TWD"),
        {Decimal(amount): expected for amount, expected in cases.items()},
        "decimal(22,2)",
    )


def test_monday_week_matches_strftime(spark):
    days = [date(2017, 1, 1) + timedelta(days=offset) for offset in range(8 * 366)]
    assert_evaluates_to(
        spark,
        dates.monday_week("x"),
        {day: int(day.strftime("%W")) for day in days},
        "date",
    )


def test_great_circle_distances(spark):
    points_df = spark.sql("""SELECT named_struct('latitude', 0D, 'longitude', 0D) AS a,
            if(east IS NULL, NULL, named_struct('latitude', 0D, 'longitude', east)) AS b
        FROM VALUES (0D), (90D), (180D), (NULL) AS t(east)""")
    distances = [
        row[0] for row in points_df.selectExpr(great_circle_km("a", "b")).collect()
    ]
    assert distances == [0, pytest.approx(10007.543), pytest.approx(20015.087), None]
