"""Tests for external product feeds. All products and malformed records are synthetic."""

import hashlib
import json
from decimal import Decimal

import pytest

from tests.support import frame, landed, read_csv_folder
from tradeloom.catalog import json_feed, master
from tradeloom.catalog.feed import FEED, FeedOptions
from tradeloom.catalog.strict import validate_files
from tradeloom.plans.product_intake import (
    MANIFEST,
    build_product_master,
    normalize_products,
)
from tradeloom.shop.tables import TABLES

HEADER = "product_id,product_name,category,price,rating,review_count\n"


def hashed_id(product_id):
    return "E" + hashlib.sha1(product_id.encode()).hexdigest()[:15]


def create_catalog_df(spark, *ids):
    defaults = {
        "product_name": "Own",
        "category": "Wellness",
        "price": Decimal(9),
        "rating": Decimal(3),
        "review_count": 1,
    }
    rows = [
        {
            "product_id": product_id,
            "sold_count": 10 * i,
            "data_source_type": "catalog",
            **defaults,
        }
        for i, product_id in enumerate(ids)
    ]
    return frame(spark, TABLES["products"].columns, rows)


def outside(spark, *ids):
    return landed(
        spark,
        FEED,
        HEADER
        + "".join(
            f"{product_id},Serum,Facial care,499,4.7,320\n" for product_id in ids
        ),
    )


def test_resolves_aliases_parses_numbers_and_keeps_first_valid_record(spark, tmp_path):
    files_df = landed(
        spark,
        FEED,
        "ASIN,Title,Main-Category,Actual Price,Discounted Price,rating,Rating Count\n"
        'B,Invalid first,Hair,9,0,4,1\n A ,Skin Serum,Skincare,9,"₹1,099",4.4 stars,"1,250"\n',
        (HEADER + "A,Copy,Hair,1,1,1\nB,Crème,Hair,€2.675,4.125,7.0\n").encode(
            "cp1252"
        ),
        "sku,title\nC,No price\n",
    )
    result = normalize_products(files_df, str(tmp_path))
    assert [
        list(record.values())
        for record in read_csv_folder(tmp_path / "current" / "products")
    ] == [
        ["A", "Skin Serum", "Skincare", "1099.00", "4.40", "1250"],
        ["B", "Crème", "Hair", "2.68", "4.12", "7"],
    ]
    assert sorted(
        tuple(record.values())
        for record in read_csv_folder(tmp_path / "current" / "quarantine")
    ) == [
        ("1", "1", "out_of_range", "B"),
        ("2", "1", "duplicate_id", "A"),
        ("3", "1", "unmapped_columns", ""),
    ]
    assert (result.accepted_records, result.rejected_records) == (2, 3)


def test_applies_column_overrides_and_price_multiplier(spark, tmp_path):
    files_df = landed(
        spark,
        FEED,
        HEADER.replace("\n", ",Cost (EUR)\n")
        + "A,Serum,Skin,1,4,1,10.01\nB,Dear,Skin,1,4,1,30000000",
    )
    options = FeedOptions({"price": "cost eur"}, Decimal("34.5"))
    result = normalize_products(files_df, str(tmp_path), options)
    assert result.products.select("product_id", "price").collect() == [
        ("A", Decimal("345.34"))
    ]


def test_price_multiplier_is_applied_before_range_check(spark, tmp_path):
    files_df = landed(
        spark, FEED, HEADER + "A,Serum,Skin,25000000004999.9,4,1\nB,Below,Skin,-0.5,4,1"
    )
    result = normalize_products(
        files_df, str(tmp_path), FeedOptions(price_multiplier=Decimal("0.000001"))
    )
    assert result.products.select("product_id", "price").collect() == [
        ("A", Decimal("25000000.00"))
    ]


@pytest.mark.parametrize(
    "options", [{"price_multiplier": Decimal(0)}, {"overrides": {"colour": "hue"}}]
)
def test_rejects_invalid_feed_options(options):
    with pytest.raises(ValueError):
        FeedOptions(**options)


def test_strict_validation_reports_each_verdict(spark):
    cases = {
        ("empty", 0): HEADER,
        ("missing_columns", 0): HEADER.replace("price", "Price") + "A,n,hair,1,1,1",
        ("blank_text", 1): HEADER + "A,　,hair,x,1,1",
        ("not_a_number", 1): HEADER + "A,n,hair,$1,1,1\nA,n,hair,1,1,1",
        ("duplicate_id", 2): HEADER + "A,n,hair,0,1,1\n A,n,hair,1,1,1\na,n,hair,1,1,1",
        ("bad_price", 1): HEADER + "A,n,hair,-0.0,9,1",
        ("bad_rating", 2): HEADER + "A,n,hair,1,0.009,1\nB,n,hair,1,5.01,1",
        ("bad_review_count", 1): HEADER + "A,n,tools,1,1,1.5",
        ("unmapped_category", 1): HEADER + "A,n,tools,1,1,1",
        ("passed", 0): HEADER + f"A,n,ARMCHAIRS,{'9' * 45}, 0.01 ,2.0",
    }
    verdicts_df = validate_files(landed(spark, FEED, *cases.values())).orderBy(
        "file_id"
    )
    assert verdicts_df.select("verdict", "bad_records").collect() == list(cases)


def test_json_parsing_is_strict_and_preserves_numeric_precision(spark):
    def make_line(**overrides):
        values = {key: "1" for key in json_feed.RECORD_SCHEMA} | overrides
        return (
            "{"
            + ", ".join(f"{json.dumps(key)}: {value}" for key, value in values.items())
            + "}"
        )

    cases = {
        make_line(id="1e10", sold_count="1.25e9"): (
            "accepted",
            "10000000000",
            1_250_000_000,
        ),
        make_line(id="120.0", sold_count="9007199254740993.9"): (
            "accepted",
            "120",
            9007199254740993,
        ),
        make_line(id="1" * 30, sold_count='"-0.5"'): ("accepted", "1" * 30, 0),
        make_line(id="1.5"): ("accepted", "1.5", 1),
        make_line(id='" 007 "'): ("accepted", " 007 ", 1),
        make_line(price="NaN"): ("malformed", None, None),
        make_line().replace('"', "'"): ("malformed", None, None),
        make_line() + make_line(): ("malformed", None, None),
        make_line(sold_count=str(2**63 - 1)): ("accepted", "1", 2**63 - 1),
        make_line(sold_count=str(2**63)): ("bad_value", None, None),
        make_line(review_count="1e30"): ("bad_value", None, None),
        make_line(name="true"): ("bad_value", None, None),
        "{}": ("missing_fields", None, None),
    }
    records_df = json_feed.typed_records(
        landed(spark, json_feed.FEED, "\n".join(cases))
    ).orderBy("line_number")
    assert records_df.select("status", "product_id", "sold_count").collect() == list(
        cases.values()
    )


def test_external_products_replace_first_catalog_rows_and_unsafe_ids_are_hashed(
    spark, store
):
    long_id = "é" * 17
    result = build_product_master(
        store,
        create_catalog_df(spark, "P4", "P3", "P2", "P1"),
        outside(spark, long_id, "P4", "P1"),
    )
    columns = (
        "catalog_product_id",
        "product_id",
        "category",
        "sold_count",
        "data_source_type",
    )
    assert sorted(store.read(master.TABLE).select(*columns).collect()) == [
        ("P1", hashed_id(long_id), "Skincare", 30, "external_market"),
        ("P2", hashed_id("P4"), "Skincare", 20, "external_market"),
        ("P3", "P1", "Skincare", 10, "external_market"),
        ("P4", "P4", "Wellness", 0, "catalog"),
    ]
    assert result.status == "completed" and store.read(MANIFEST).first()[1:] == (
        4,
        3,
        "outside_products",
    )


def test_master_falls_back_to_scored_catalog_without_external_products(spark, store):
    master_df = build_product_master(
        store, create_catalog_df(spark, "P1", "P2"), outside(spark)
    ).or_raise()
    scores = sorted(
        master_df.select("product_id", "hot_score", "opportunity_score").collect()
    )
    assert scores == [("P1", 0, 35), ("P2", 50, Decimal("77.25"))]
    assert store.read(MANIFEST).first().product_source == "catalog"
    drifted_df = master_df.selectExpr(
        "* EXCEPT (hot_score)", "hot_score + 0.02 AS hot_score"
    )
    assert [row.rule_name for row in master.validate_master(drifted_df).failures] == [
        "hot_score"
    ]


def test_id_collision_prevents_publishing(spark, store):
    long_id = "x" * 20
    result = build_product_master(
        store,
        create_catalog_df(spark, "P1", "P2"),
        outside(spark, long_id, hashed_id(long_id), "surplus"),
    )
    assert "unique_id" in str(result.error) and store.release().number == 0
