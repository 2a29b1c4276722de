import json
import shutil
from pathlib import Path

import pytest

from tests.support import read_table_rows
from tradeloom.plans.shop_load import TABLE_SPECS, read_published_shop
from tradeloom.plans.shop_refresh import ShopRefresh
from tradeloom.shop.quality import run_quality_gate
from tradeloom.shop.tables import TABLES
from tradeloom.sources.csv_source import find_sources
from tradeloom.sources.store import Store


def statuses(outcome):
    return [row.status for row in sorted(outcome.report.collect())]


@pytest.fixture(scope="module")
def refreshed(spark, shop_csv, tmp_path_factory):
    """Stop a refresh after the analysis stage and resume it. Return the refresh and each run's stage statuses."""
    refresh = ShopRefresh(
        Store(spark, str(tmp_path_factory.mktemp("shop"))),
        find_sources(spark, str(shop_csv), TABLE_SPECS),
    )
    return refresh, [statuses(refresh.run(stage)) for stage in ("analysis", "quality")]


def test_resumed_refresh_does_not_rerun_completed_stages(refreshed):
    refresh, run_statuses = refreshed
    assert run_statuses == [
        ["completed", "completed", "pending", "pending"],
        ["completed", "completed", "completed", "failed"],
    ]
    root = Path(refresh.store.root.path)
    assert (
        len(list(root.glob("builds/*/orders"))) == 1
        and not (root / "reports" / "earlier").exists()
    )


@pytest.mark.parametrize("name", TABLES)
def test_every_record_is_loaded_or_rejected(refreshed, awkward_dir, name):
    store, key = refreshed[0].store, TABLES[name].key
    source_keys = [
        row[: len(key)] for row in read_table_rows(awkward_dir, TABLES[name].name)
    ]
    loaded = store.read(name).select(*key).collect()
    rejected = (
        store.read(f"{name}_rejected").select(*key, "record_number", "reason").collect()
    )
    assert loaded and sorted(
        [*loaded, *(row[: len(key)] for row in rejected)]
    ) == sorted(source_keys)
    assert all(
        row.reason and source_keys[row.record_number - 1] == row[: len(key)]
        for row in rejected
    )


def test_loaded_rows_violate_only_rules_not_enforced_at_load(refreshed):
    failures = run_quality_gate(read_published_shop(refreshed[0].store)).failures
    assert {row.rule_name for row in failures} == {
        "minimum_rows",
        "quantity_range",
        "currency_twd",
    }


def test_quality_gate_passes_clean_tables(refreshed):
    shop = dict(read_published_shop(refreshed[0].store))
    shop["orders"] = shop["orders"].where("currency = 'TWD' AND quantity <= 4")
    shop["ads"] = shop["ads"].where("currency = 'TWD'")
    assert run_quality_gate(shop, minimum_rows={"orders": 10}).passed


def test_changed_files_restart_refresh_and_duplicate_key_fails_run(
    spark, refreshed, shop_csv, tmp_path
):
    store = Store(
        spark, str(shutil.copytree(refreshed[0].store.root.path, tmp_path / "store"))
    )
    users_df = store.read("users")
    csv_dir = shutil.copytree(shop_csv, tmp_path / "csv")
    with (csv_dir / "users.csv").open("a") as file:
        file.write(",".join(map(str, users_df.first())))
    outcome = ShopRefresh(store, find_sources(spark, str(csv_dir), TABLE_SPECS)).run()
    assert statuses(outcome) == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ] and "unique_key" in str(outcome.error)
    assert store.read("users").inputFiles() == users_df.inputFiles()
