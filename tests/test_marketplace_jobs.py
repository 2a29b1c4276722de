"""End-to-end tests of the marketplace pipeline, from CSV ingestion to mart export, including failure cases."""

import shutil

import pytest

from tests.support import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    landed,
    read_csv_folder,
    measure_rows_read,
    read_table_rows,
    temporary_settings,
)
from tradeloom.marketplace import definitions, marts, validation
from tradeloom.marketplace.reconciliation import reconciliation_gate
from tradeloom.marketplace.snapshot import SOURCES, TABLE_SOURCES, read_snapshot
from tradeloom.marketplace.warehouse import BRIDGE
from tradeloom.marketplace.warehouse_gate import quality_gate
from tradeloom.operators import joins
from tradeloom.plans import marts_build, raw_load, source_profile
from tradeloom.plans.marketplace_refresh import refresh_marketplace
from tradeloom.plans.warehouse_build import build_warehouse
from tradeloom.sources.csv_source import FileCsvSource, LandingCsvSource, find_sources
from tradeloom.sources.store import Layer, LayerNotReady, Store


def sources(spark, folder):
    return find_sources(spark, str(folder), SOURCES)


@pytest.fixture(scope="module")
def refreshed(spark, marketplace_csv, tmp_path_factory):
    """Refresh up to the warehouse, then resume through export; return the output folder and per-run stage statuses."""
    folder = tmp_path_factory.mktemp("refreshed")
    store = Store(spark, str(folder / "store"))
    run_statuses = [
        dict(
            refresh_marketplace(
                store, sources(spark, marketplace_csv), str(folder / "export"), stage
            )
            .or_raise()
            .collect()
        )
        for stage in ("warehouse", "export")
    ]
    return folder, run_statuses


@pytest.fixture
def published(spark, refreshed, tmp_path):
    """Return a copy of the refreshed store that a test can safely modify."""
    return Store(spark, str(shutil.copytree(refreshed[0] / "store", tmp_path / "copy")))


@pytest.fixture
def csv_copy(marketplace_csv, tmp_path):
    return shutil.copytree(marketplace_csv, tmp_path / "csv")


def override_columns(tables, table_name, **overrides):
    unchanged_columns = f"* EXCEPT ({', '.join(overrides)})"
    return {
        table_name: tables[table_name].selectExpr(
            unchanged_columns,
            *(f"{sql} AS {column}" for column, sql in overrides.items()),
        )
    }


def get_failed_checks(gate_result):
    """Return the failed check names, formed by joining the string values in each row's first two columns."""
    return {
        ":".join(value for value in row[:2] if isinstance(value, str))
        for row in gate_result.failures
    }


def test_refresh_resumes_after_last_completed_stage(refreshed):
    assert refreshed[1] == [
        {"raw": "completed", "warehouse": "completed"},
        {
            "raw": "up_to_date",
            "warehouse": "up_to_date",
            "marts": "completed",
            "export": "completed",
        },
    ]


@pytest.mark.parametrize("name", TABLE_SOURCES)
def test_raw_rows_match_source_and_are_numbered_in_file_order(
    published, valid_dir, name
):
    batch_id = published.layer().metadata["load_batch_id"]
    loaded_df = published.read(name).select(
        "_source_row_number", "_source_file", "_load_batch_id", *SOURCES[name].columns
    )
    source_rows = enumerate(read_table_rows(valid_dir, SOURCES[name].name), 1)
    assert_same_rows(
        loaded_df.collect(),
        [
            (row_number, f"{name}.csv", batch_id, *row)
            for row_number, row in source_rows
        ],
    )


@pytest.mark.parametrize("name", marts.KEYS)
def test_published_marts_match_reference_sql(published, valid_dir, name):
    assert_matches_sql(
        published.read(name).drop("_build_id", "_built_at"), SQL[name], valid_dir
    )


def test_facts_include_lineage_and_build_metadata(published):
    metadata = published.layer().metadata
    for name in (BRIDGE, *marts.FACTS):
        lineage_df = (
            published.read(name)
            .selectExpr("_load_batch_id", "_build_id", "_source_row_number > 0")
            .distinct()
        )
        assert lineage_df.collect() == [
            (metadata["load_batch_id"], metadata["warehouse_build_id"], True)
        ]
    assert metadata["as_of_date"] == str(
        published.read(marts.OVERVIEW).first().as_of_date
    )


def test_exports_are_sorted_by_key_and_deterministic(refreshed, published, tmp_path):
    row_counts = marts_build.export_published_marts(published, str(tmp_path / "again"))
    for name, key_columns in marts_build.KEYS.items():
        records = read_csv_folder(refreshed[0] / "export" / "current" / name)
        assert records == sorted(
            records, key=lambda record: [record[column] for column in key_columns]
        )
        assert records == read_csv_folder(tmp_path / "again" / "current" / name)
        assert len(records) == row_counts[name] == published.read(name).count()


def test_missing_source_raises_and_records_failure(spark, published, marketplace_csv):
    previous_release = published.release()
    incomplete_sources = {
        name: source
        for name, source in sources(spark, marketplace_csv).items()
        if name != "payments"
    }
    with pytest.raises(FileNotFoundError):
        raw_load.load_snapshot(published, incomplete_sources)
    assert published.release() == previous_release
    assert published.failures().first().error_message == "missing sources: payments"


def test_invalid_sources_fail_refresh_without_publishing(
    spark, published, csv_copy, tmp_path
):
    # Synthetic invalid records: a duplicate key, an orphan with a negative amount, and an invalid score and date.
    invalid_records = {
        "customers.csv": "c0,someone,1,town,A",
        "payments.csv": "nowhere,1,card,1,-5.00",
        "reviews.csv": "r,o0,9,,,2023-02-30,2023-03-01",
    }
    for name, record in invalid_records.items():
        with (csv_copy / name).open("a") as file:
            file.write(record)
    (csv_copy / "sellers" / "narrow.csv").write_text("seller_id\nnew\n")
    (csv_copy / "geolocation.csv").write_text(",".join(SOURCES["geolocation"].columns))

    previous_release = published.release()
    outcome = refresh_marketplace(
        published, sources(spark, csv_copy), str(tmp_path / "export")
    )
    assert (
        outcome.report.collect() == [("raw", "failed")]
        and published.release() == previous_release
    )
    message = published.failures().first().error_message
    for expected_substring in (
        "narrow.csv lacks seller_city,seller_state,seller_zip_code_prefix",
        "source_name=geolocation records=0",
        "unreadable_cells=1",
        "duplicate_rows=2",
        "sample_keys=nowhere",
        "column_name=payment_value",
        "column_name=review_score",
    ):
        assert expected_substring in message


def test_load_shares_one_scan_for_manifest_record_and_value_checks(
    spark, store, marketplace_csv
):
    csv_sources = sources(spark, marketplace_csv)
    outcome, rows_read = measure_rows_read(
        spark, lambda: raw_load.load_snapshot(store, csv_sources)
    )
    source_row_count = sum(row.loaded_row_count for row in outcome.or_raise().collect())
    assert source_row_count < rows_read < 6 * source_row_count


def test_aggregates_per_file_metrics_for_empty_duplicate_and_invalid_sources(
    spark, store, csv_copy
):
    # Synthetic bad data: no orders; all-null, negative and unparseable payments; and a file that landed twice.
    (csv_copy / "orders.csv").write_text(",".join(SOURCES["orders"].columns))
    (csv_copy / "paid").mkdir()
    for file_index, records in enumerate(
        [",,,,\no1,1,card,1,-5.00", "o1,1,card,1,many"]
    ):
        (csv_copy / "paid" / f"{file_index}.csv").write_text(
            f"{','.join(SOURCES['payments'].columns)}\n{records}"
        )
    sellers_df = landed(spark, "sellers", "seller_id\ns1\ns2\n")
    csv_sources = find_sources(spark, str(csv_copy), SOURCES, {"payments": "paid"})
    staged = raw_load.stage_snapshot(
        store,
        {**csv_sources, "sellers": LandingCsvSource(sellers_df.union(sellers_df))},
    )

    raw_tables = store.layer(staged.build.pending()).tables
    reports = staged.outcome.verdict.reports
    assert_same_rows(
        reports["values"].rows, validation.check_values(raw_tables).collect()
    )
    assert_same_rows(reports["keys"].rows, validation.check_keys(raw_tables).collect())
    assert set(reports["records"].rows) >= {
        ("orders", 0, 0, 0, 0, "failed"),
        ("payments", 3, 3, 5, 1, "failed"),
        ("sellers", 4, 4, 12, 0, "passed"),
    }
    assert ("sellers", 2) in {row[:2] for row in reports["headers"].rows}


def test_load_fails_when_file_arrives_mid_load(spark, store, csv_copy):
    csv_sources = sources(spark, csv_copy)
    (csv_copy / "sellers" / "late.csv").write_text(",".join(SOURCES["sellers"].columns))
    outcome = raw_load.load_snapshot(store, csv_sources)
    assert (
        "changed during the load" in str(outcome.error) and store.release().number == 0
    )
    assert outcome.report.select(
        "load_status", "loaded_row_count"
    ).distinct().collect() == [("failed", 0)]


def test_loads_all_rows_from_partition_directories_and_multi_split_files(
    spark, store, csv_copy
):
    content = (csv_copy / "geolocation.csv").read_bytes()
    for day in (1, 2):
        (csv_copy / "sightings" / f"day={day}").mkdir(parents=True)
        (csv_copy / "sightings" / f"day={day}" / "part.csv").write_bytes(content)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        csv_sources = find_sources(
            spark, str(csv_copy), SOURCES, {"geolocation": "sightings"}
        )
    audit_row = (
        raw_load.load_snapshot(store, csv_sources)
        .or_raise()
        .where("source_name = 'geolocation'")
        .first()
    )
    assert len(content) > 6000 and (
        audit_row.source_row_count,
        audit_row.loaded_row_count,
    ) == (800, 800)
    assert sorted(
        store.read("geolocation").select("_source_file", "_source_row_number").collect()
    ) == [
        (f"day={day}/part.csv", row_number)
        for day in (1, 2)
        for row_number in range(1, 401)
    ]


def test_load_fails_on_non_utf8_source(spark, store, csv_copy):
    with (csv_copy / "customers.csv").open("ab") as file:
        file.write("new,someone,1,São €,A".encode("cp1252"))
    with pytest.raises(ValueError):
        raw_load.load_snapshot(store, sources(spark, csv_copy))
    assert (
        store.release().number == 0
        and "is not UTF-8" in store.failures().first().error_message
    )


def test_load_fails_on_read_write_row_count_mismatch(
    spark, store, marketplace_csv, monkeypatch
):
    original_records = FileCsvSource.records

    def read_with_dropped_row(source, columns):
        return original_records(source, columns).where(
            "record_number <> 7" if "geolocation_lat" in columns else "true"
        )

    monkeypatch.setattr(FileCsvSource, "records", read_with_dropped_row)
    outcome = raw_load.load_snapshot(store, sources(spark, marketplace_csv))
    assert (
        "source_name=geolocation records=400 written=399" in str(outcome.error)
        and store.release().number == 0
    )


def test_reordered_rows_trigger_reload(spark, published, csv_copy, tmp_path):
    header, first, second, *rest = (
        (csv_copy / "payments.csv").read_bytes().splitlines(keepends=True)
    )
    (csv_copy / "payments.csv").write_bytes(b"".join([header, second, first, *rest]))
    outcome = refresh_marketplace(
        published, sources(spark, csv_copy), str(tmp_path / "export"), "raw"
    )
    assert outcome.report.collect() == [("raw", "completed")]
    assert (
        published.read("payments")
        .where("_source_row_number = 1")
        .first()
        .payment_sequential
        == 2
    )


def test_warehouse_gate_scans_order_items_for_hot_keys_once(
    cluster_like, published, monkeypatch
):
    scanned_schemas = []
    original_hot_keys = joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda *args: scanned_schemas.append(args[0].columns)
        or original_hot_keys(*args),
    )
    tables = published.layer().tables
    assert quality_gate(tables, tables).passed
    assert sum("order_item_id" in columns for columns in scanned_schemas) == 1


def test_staged_load_replaces_snapshot_only_on_commit(
    spark, published, marketplace_csv
):
    def get_published_batch_counts():
        return published.read("orders").groupBy("_load_batch_id").count().collect()

    [(first_batch_id, row_count)] = get_published_batch_counts()
    staged = raw_load.stage_snapshot(published, sources(spark, marketplace_csv))
    assert get_published_batch_counts() == [(first_batch_id, row_count)]
    staged.conclude()
    assert get_published_batch_counts() == [(staged.build.id, row_count)]
    assert published.layer().metadata["warehouse_built_from"] == first_batch_id


def test_stages_reject_missing_or_incompatible_input_layer(store, published):
    for job in (build_warehouse, marts_build.build_marts):
        with pytest.raises(LayerNotReady, match="is missing"):
            job(store)
        layer = published.layer()
        with pytest.raises(LayerNotReady, match="currency_code is 'USD'"):
            job(store, Layer(layer.tables, {**layer.metadata, "currency_code": "USD"}))
    assert store.release().number == 0


def test_warehouse_gate_failure_preserves_previous_release(
    spark, published, awkward_dir
):
    previous_release = published.release()
    outcome = build_warehouse(
        published, Layer(read_snapshot(spark, awkward_dir), published.layer().metadata)
    )
    assert outcome.status == "failed" and published.release() == previous_release
    assert "item_links" in published.failures().first().error_message


def test_warehouse_gate_detects_corrupted_tables(published):
    tables = dict(published.layer().tables)
    shifted_item_count = "item_count + int(order_id = 'o1') - int(order_id = 'o0')"
    corrupted_tables = {
        **tables,
        **override_columns(tables, "fact_payments", currency_code="'USD'"),
        **override_columns(
            tables,
            BRIDGE,
            customer_unique_id="if(customer_id = 'c3', 'nobody', customer_unique_id)",
        ),
        **override_columns(
            tables, "fact_orders", item_count=shifted_item_count, has_review="2"
        ),
        "dim_product": tables["dim_product"].union(
            tables["dim_product"].where("product_id = 'p0'")
        ),
        "dim_date": tables["dim_date"].where("date_key <> 20221128"),
    }
    assert get_failed_checks(quality_gate(tables, corrupted_tables)) == {
        "fact_orders:flags",
        "fact_payments:currency",
        f"{BRIDGE}:same_person_as_source",
        f"{BRIDGE}:person_known",
        "fact_orders:child_counts",
        "dim_product:unique_key",
        "rows:dim_product",
        "item_links",
        "gmv_join_safety",
        "rows:dim_date",
        "fact_orders:date_known",
    }


def test_warehouse_build_shares_scans_for_totals_rules_and_dates(spark, published):
    source_row_count = sum(published.read(name).count() for name in SOURCES)
    outcome, rows_read = measure_rows_read(spark, lambda: build_warehouse(published))
    assert (
        outcome.status == "completed"
        and source_row_count < rows_read < 8 * source_row_count
    )


@pytest.mark.parametrize(("key", "keys_left"), [("'same'", 1), ("string(NULL)", 0)])
def test_warehouse_gate_detects_duplicate_or_null_review_keys(
    published, key, keys_left
):
    tables = dict(published.layer().tables)
    gate_result = quality_gate(
        tables, {**tables, **override_columns(tables, "fact_reviews", review_id=key)}
    )
    [review_keys_check] = [
        row
        for row in gate_result.reports["totals"].rows
        if row.check_name == "review_keys"
    ]
    assert (review_keys_check.expected, review_keys_check.actual) == (
        tables["fact_reviews"].count(),
        keys_left,
    )
    assert get_failed_checks(gate_result) == {"review_keys", "fact_reviews:unique_key"}


def test_reconciliation_detects_corrupted_marts(published):
    tables = dict(published.layer().tables)
    corrupted_tables = {
        **tables,
        **override_columns(
            tables, marts.OVERVIEW, cancel_rate="1.5", units_sold="units_sold + 1"
        ),
        **override_columns(
            tables,
            marts.RFM,
            last_purchase_date="date_add(last_purchase_date, 1)",
            rfm_score="111",
        ),
        **override_columns(tables, marts.SEGMENTS, customer_share="customer_share / 2"),
        **override_columns(tables, marts.CATEGORY, category_id="'same'"),
        marts.MONTHLY: tables[marts.MONTHLY].where("month_key <> '2023-09'"),
        definitions.TABLE: tables[definitions.TABLE].where("metric_name <> 'aov_brl'"),
    }
    assert get_failed_checks(reconciliation_gate(tables, corrupted_tables)) >= {
        "overview:units_sold",
        "monthly:orders",
        f"{marts.OVERVIEW}:cancel_rate",
        f"{marts.MONTHLY}:row_count",
        f"{marts.RFM}:recount",
        f"{marts.RFM}:rfm_score",
        f"{marts.SEGMENTS}:shares_sum_to_one",
        f"{marts.CATEGORY}:unique_key",
        f"{definitions.TABLE}:complete",
    }


def test_column_rule_violations_are_reported_without_failing_gate(published):
    tables = dict(published.layer().tables)
    corrupted_tables = {
        **tables,
        **override_columns(
            tables,
            marts.OVERVIEW,
            repeat_purchase_rate="repeat_purchase_rate / 2",
            aov_brl="double(NULL)",
        ),
        **override_columns(tables, marts.MONTHLY, currency_code="'USD'"),
        **override_columns(tables, marts.CATEGORY, freight_ratio="-freight_ratio"),
    }
    gate_result = reconciliation_gate(tables, corrupted_tables)
    assert gate_result.passed and {
        row[:2] for row in gate_result.reports["rules"].rows if row.status == "noted"
    } == {
        (marts.OVERVIEW, "repeat_rate_ratio"),
        (marts.OVERVIEW, "not_null"),
        (marts.MONTHLY, "currency_brl"),
        (marts.CATEGORY, "not_negative"),
    }


def test_profiling_publishes_all_tables_for_empty_sources(spark, store, empty_dir):
    summary = source_profile.profile_sources(
        store, read_snapshot(spark, empty_dir)
    ).report.collect()
    assert set(store.release().tables) == {
        *source_profile.PROFILES,
        source_profile.SUMMARY_TABLE,
    }
    assert {row[:3] for row in summary} == {
        (name, 0, len(spec.columns)) for name, spec in SOURCES.items()
    }
