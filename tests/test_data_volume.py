"""Builds and quality gates must keep write and shuffle sizes low without missing violations. All IDs are synthetic."""

import re
from pathlib import Path

import pytest

from tests.support import frame, temporary_settings
from tradeloom.marketplace import marts
from tradeloom.marketplace.snapshot import read_snapshot
from tradeloom.marketplace.warehouse import warehouse_tables
from tradeloom.operators import joins, profiling
from tradeloom.operators.checks import key_violations, foreign_key_violations
from tradeloom.operators.profiling import Relation

ROWS = 50_000
ID_BYTES = 64
LONG_ID = "an id too long to stand for itself"


@pytest.fixture
def ids(spark):
    return spark.range(ROWS, numPartitions=2).selectExpr("sha2(string(id), 256) AS id")


def measure_shuffle_bytes(spark, job_group, build_report):
    """Build and collect a report, returning its rows and the total shuffle write bytes."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = build_report().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return rows, sum(
        scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def test_key_check_shuffles_fraction_of_key_bytes(spark, ids):
    [report], shuffle_bytes = measure_shuffle_bytes(
        spark, "key check", lambda: key_violations({"t": ids}, {"t": ("id",)})
    )
    assert (report.rows_checked, report.violations) == (ROWS, 0)
    assert 0 < shuffle_bytes < ROWS * ID_BYTES / 4


def test_foreign_key_check_shuffles_fraction_of_key_bytes(spark, ids):
    tables = {"child": ids, "parent": ids}
    relation = Relation.on("link", "child", "parent", "id")
    [report], shuffle_bytes = measure_shuffle_bytes(
        spark, "link check", lambda: foreign_key_violations(tables, [relation])
    )
    assert (report.rows_checked, report.violations) == (ROWS, 0)
    assert 0 < shuffle_bytes < len(tables) * ROWS * ID_BYTES / 2


def test_id_table_compresses_well_below_raw_size(store, ids):
    assert store.begin("test").write("ids", ids).exceptAll(ids).isEmpty()
    assert (
        0
        < sum(file.stat().st_size for file in Path(store.root.path).rglob("*.parquet"))
        < 0.6 * ROWS * ID_BYTES
    )


def test_category_mart_avoids_shuffle_on_order_and_category(
    spark, cluster_like, valid_dir, monkeypatch
):
    monkeypatch.setattr(
        joins, "hot_keys", lambda _, keys, parts: dict.fromkeys(keys, [])
    )
    mart_df = marts.category_performance(
        warehouse_tables(read_snapshot(spark, valid_dir))
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)",
        mart_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert shuffle_keys and not [
        keys for keys in shuffle_keys if "order_id" in keys and "category_id" in keys
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    "key_hash", ["xxhash64(_key)", "bigint(length(concat_ws('', _key)))"]
)
def test_prefiltered_key_profile_is_exact_despite_hash_collisions(
    spark, monkeypatch, key_hash, threshold
):
    monkeypatch.setattr(profiling, "_KEY_HASH", key_hash)
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (LONG_ID, ""),
        ("a", None),
        (None, "a"),
        *[("x", "y")] * 3,
        *[(None, None)] * 2,
    ]
    tables = {"t": frame(spark, {"a": "string", "b": "string"}, rows)}
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        prefiltered_profile = profiling.key_profile(
            tables, [("t", ("a", "b"))], expect_clean=True
        ).collect()
    assert (
        prefiltered_profile
        == profiling.key_profile(tables, [("t", ("a", "b"))]).collect()
    )
    assert prefiltered_profile == [("t", "a,b", 10, 7, 4, 3, 5, 3, False)]


@pytest.mark.parametrize("sample_size", [0, 2])
@pytest.mark.parametrize("orphans", [[], [f"{LONG_ID} ", LONG_ID.upper(), "b", "b"]])
def test_relation_profile_finds_same_orphans_with_compact_keys(
    spark, orphans, sample_size
):
    tables = {
        "child": frame(
            spark,
            {"id": "string"},
            [(key,) for key in (LONG_ID, LONG_ID, "a", "", None, *orphans)],
        ),
        "parent": frame(
            spark, {"id": "string"}, [(key,) for key in (LONG_ID, "a", "a", "", None)]
        ),
    }
    relations = [Relation.on("link", "child", "parent", "id")]
    compact_profile = profiling.relation_profile(
        tables, relations, sample_size, expect_clean=True
    ).first()
    assert (
        compact_profile.asDict()
        == profiling.relation_profile(tables, relations, sample_size).first().asDict()
    )
    assert (compact_profile.null_rows, compact_profile.orphan_rows) == (1, len(orphans))
