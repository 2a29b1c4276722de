"""Tests for read volume and version selection when merging deliveries. All IDs are synthetic."""

from datetime import datetime

from tests.support import frame, measure_rows_read
from tradeloom.marketplace.deliveries import VERSION_COLUMNS, select_newer_versions
from tradeloom.operators import joins
from tradeloom.plans.queries import marketplace_incremental_refresh
from tradeloom.sources.workspace import materialize_as_parquet

COLUMNS = {"id": "string", "note": "string", **VERSION_COLUMNS}
EARLY = datetime(2024, 6, 1)
LATE = datetime(2024, 6, 2)


def test_unversioned_rows_are_superseded_without_being_scanned(spark):
    seed_rows = [
        (key, "seed", None, None, None) for key in ("twice", "twice", "undated", None)
    ]
    versioned_rows = [
        ("later", "stored", LATE, 1, 1),
        ("same", None, EARLY, 2, 1),
        ("earlier", "stored", None, 9, 1),
    ]
    keys = ("same", "later", "earlier", "twice", "twice", "absent", None)
    incoming_rows = [
        (key, "landed", EARLY, 2, number) for number, key in enumerate(keys, 1)
    ] + [("undated", None, None, 3, 1)]
    target_df = materialize_as_parquet(frame(spark, COLUMNS, seed_rows)).union(
        materialize_as_parquet(frame(spark, COLUMNS, versioned_rows))
    )

    newer_df = select_newer_versions(
        target_df, frame(spark, COLUMNS, incoming_rows), ["id"]
    ).select(*COLUMNS)
    rows, rows_read = measure_rows_read(spark, newer_df.collect)
    assert (
        len(rows) == 5
        and set(rows) == {incoming_rows[2], *incoming_rows[4:]}
        and rows_read == len(versioned_rows)
    )


def test_merge_detects_hot_keys_once_per_table(
    spark, cluster_like, awkward_dir, monkeypatch
):
    scanned_schemas = []
    original_hot_keys = joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda *args: scanned_schemas.append(args[0].columns)
        or original_hot_keys(*args),
    )
    marketplace_incremental_refresh(spark, awkward_dir)
    target_schemas = [
        columns
        for columns in scanned_schemas
        if "source_file_id" in columns and "reason" not in columns
    ]
    assert len(target_schemas) == 4
