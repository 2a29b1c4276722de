import pytest

from tests.support import assert_same_rows, temporary_settings
from tradeloom.operators import joins
from tradeloom.operators.joins import (
    HotKeys,
    fits_broadcast,
    flag_matched,
    hot_keys,
    join_dimension,
    materialize_if_large,
)

ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and another third have a null key."""
    return spark.range(ROWS).selectExpr(
        "id", "CASE mod(id, 3) WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, ROWS, 2).selectExpr("id AS key", "id * 10 AS attribute")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(cluster_like, facts, dimension, how):
    assert_same_rows(
        join_dimension(facts, dimension, "key", "id", how).collect(),
        facts.join(dimension, "key", how).collect(),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, cluster_like, facts, dimension
):
    def get_max_partition_rows(joined_df):
        return max(
            row[1]
            for row in joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert get_max_partition_rows(facts.join(dimension, "key", "left")) > ROWS / 3
        assert (
            get_max_partition_rows(
                join_dimension(facts, dimension, "key", "id", "left")
            )
            < ROWS / 8
        )


def test_only_hot_keys_are_reported(facts, dimension):
    assert hot_keys(facts, ["key", "id"], 20) == {"key": [None, 0], "id": []}
    assert hot_keys(dimension, ["key"], 20) == {"key": []}


def test_dimension_joins_share_one_hot_key_scan(
    cluster_like, facts, dimension, monkeypatch
):
    scanned_keys = []
    monkeypatch.setattr(
        joins, "hot_keys", lambda *args: scanned_keys.append(args[1]) or hot_keys(*args)
    )
    shared_hot_keys = HotKeys(facts, "key", "id")
    joined_df = join_dimension(facts, dimension, "key", "id", keys_from=shared_hot_keys)
    assert (
        join_dimension(
            joined_df,
            dimension.selectExpr("key AS id"),
            "id",
            "key",
            keys_from=shared_hot_keys,
        ).count()
        == ROWS // 3
    )
    assert scanned_keys == [("key", "id")]


def test_dimension_is_broadcast_only_within_threshold(spark, facts, dimension):
    def has_broadcast_hint():
        return (
            "broadcast"
            in join_dimension(facts, dimension, "key", "id")
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert not has_broadcast_hint()


def test_small_aggregate_becomes_broadcastable_after_materialization(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        distinct_keys_df = (
            spark.range(1_000_000).selectExpr("mod(id, 7) AS key").distinct()
        )
        assert not fits_broadcast(distinct_keys_df)
        assert fits_broadcast(materialize_if_large(distinct_keys_df))


def test_null_keys_are_never_flagged_as_matched(facts):
    flagged_df = flag_matched(
        facts, facts.select("key").distinct(), "key", "is_known", "id"
    )
    assert dict(flagged_df.groupBy("is_known").count().collect()) == {
        True: 2 * ROWS // 3,
        False: ROWS // 3,
    }


def test_rejects_join_types_that_would_duplicate_salted_rows(facts, dimension):
    with pytest.raises(ValueError, match="inner or left"):
        join_dimension(facts, dimension, "key", "id", "full")
