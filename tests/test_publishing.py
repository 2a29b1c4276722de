"""Tests for stores, keyed tables, exports and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from tests.support import frame, measure_rows_read, temporary_settings
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.operators.upsert import KeyedTable
from tradeloom.sources.store import METADATA_TABLE, LayerNotReady
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.workspace import (
    checkpoint_frame,
    ensure_checkpoint_dir,
    materialize_as_parquet,
)

STOCK_SPEC = TableSpec("stock", {"sku": "int", "note": "string"}, ("sku",))


def publish(store, row_count, **metadata):
    with store.begin("test") as build:
        for name in ("first", "second"):
            build.write(name, store.spark.range(row_count))
        build.upsert_metadata(**metadata)
        build.publish()


def test_unpublished_writes_are_not_visible(spark, store):
    store.begin("test").write("first", spark.range(3))
    with pytest.raises(LayerNotReady, match="first is missing"):
        store.read("first")
    assert store.failures().count() == 0


def test_failed_build_preserves_published_tables_and_records_failure(spark, store):
    publish(store, 3)
    with pytest.raises(OSError), store.begin("doomed") as build:
        build.write("first", spark.range(9))
        raise OSError("disk full")
    assert store.read("first").count() == 3
    failures = (
        store.failures()
        .select("build_id", "job", "error_type", "error_message")
        .collect()
    )
    assert failures == [(build.id, "doomed", "OSError", "disk full")]


def test_readers_have_snapshot_isolation(store):
    publish(store, 3)
    snapshot = store.layer()
    publish(store, 5)
    assert (snapshot.tables["second"].count(), store.read("second").count()) == (3, 5)


def test_metadata_is_upserted_by_key(store):
    publish(store, 1, kept="a", changed="b")
    publish(store, 1, changed="c", added=None)
    assert dict(store.read(METADATA_TABLE).collect()) == {
        "kept": "a",
        "changed": "c",
        "added": None,
    }


def test_stale_build_cannot_overwrite_newer_release(spark, store):
    stale_build = store.begin("slow")
    stale_build.write("first", spark.range(9))
    publish(store, 3)
    with pytest.raises(FileExistsError):
        stale_build.publish()
    assert store.read("first").count() == 3


def upsert(store, table, changes):
    """Upsert and publish changes, then return (partition, path, row count) for each entry in the table layout."""
    with store.begin("upsert") as build:
        table.upsert(
            build, frame(store.spark, table.spec.columns, list(changes.items()))
        )
        build.publish()
    layout = store.release().tables[table.spec.name]
    return list(zip(layout.partitions, layout.paths, layout.rows))


def test_upserts_replace_by_key_before_and_after_compaction(spark, store):
    table = KeyedTable(STOCK_SPEC, max_changes=2)
    expected, row_counts = {}, []
    for changes in (
        {},
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {3: None, 5: "c"},
        {1: "d"},
        {},
        {4: "e"},
        {4: "f"},
    ):
        row_counts.append([count for _, _, count in upsert(store, table, changes)])
        expected |= changes
        assert sorted(table.read(store).collect()) == sorted(expected.items())
    assert row_counts == [[], [2], [2, 2], [4], [4, 1], [4, 1], [4, 1, 1], [4, 2]]
    assert table.read(
        store, keys=frame(spark, {"sku": "int"}, [(4,), (4,), (9,)])
    ).collect() == [(4, "f")]


def test_upsert_records_exact_bucket_row_counts_without_rescanning(
    spark, cluster_like, store
):
    table = KeyedTable(STOCK_SPEC, bucket_rows=10)
    entries, rows_read = measure_rows_read(
        spark, lambda: upsert(store, table, dict.fromkeys([None, *range(239)], "new"))
    )
    assert (
        rows_read == 0
        and len(entries) == 24
        and sum(count for _, _, count in entries) == 240
    )
    assert [count for _, _, count in entries] == [
        pq.read_table((store.root / path).path).num_rows for _, path, _ in entries
    ]


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, store):
    table = KeyedTable(STOCK_SPEC, bucket_rows=4, max_changes=2)
    upsert(store, table, {0: "first"})
    before = upsert(store, table, dict.fromkeys(range(32), "old"))
    assert len(before) == len({bucket for bucket, _, _ in before}) > 6

    [bucket_file] = table.read(store, keys=spark.range(7, 8).toDF("sku")).inputFiles()
    [bucket_entry] = [entry for entry in before if f"{entry[1]}/" in bucket_file]
    for note in "abc":
        after = upsert(store, table, {7: note})
    [(bucket, path, row_count)] = set(after) - set(before)
    assert (
        set(before) < set(after)
        and (bucket, row_count) == (bucket_entry[0], 1)
        and "compacted" in path
    )
    assert dict(table.read(store).collect()) == {
        **dict.fromkeys(range(32), "old"),
        7: "c",
    }


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df = checkpoint_frame(spark.range(5))
            assert df.count() == 5 and list(tmp_path.glob("*/rdd-*/part-*"))
            assert all(
                tmp_path in Path(file.removeprefix("file:")).parents
                for file in materialize_as_parquet(df).inputFiles()
            )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    assert map_concurrently(
        spark, ["a", "b"], lambda _: sc.getLocalProperty("owner")
    ) == {"a": "nightly", "b": "nightly"}
    with pytest.raises(ValueError):
        map_concurrently(spark, ["1", "x"], int)
