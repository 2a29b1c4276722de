import json

from tests.awkward_data import generate_edge_case_tables
from tests.support import SQL, frame, run_sql, read_table_rows, write_tables
from tradeloom.marketplace import queries
from tradeloom.operators import profiling
from tradeloom.operators.profiling import Relation


def test_profiles_include_empty_tables(spark, empty_dir):
    column_stats = queries.column_profile(spark, empty_dir).collect()
    assert len(column_stats) == 52 and {row[3:] for row in column_stats} == {
        (0, 0, 0.0, 0)
    }
    time_stats = queries.time_profile(spark, empty_dir).collect()
    assert len(time_stats) == 8 and {row[2:] for row in time_stats} == {
        (0, 0, None, None)
    }


def test_composite_keys_do_not_collide(spark):
    columns = {"a": "string", "b": "string"}
    tables = {
        "child": frame(
            spark, columns, [("ab", "c"), ("a", "bc"), ("a", None), (None, "a")]
        ),
        "parent": frame(spark, columns, [("ab", "c"), ("ab", "c")]),
    }
    assert (
        profiling.key_profile(tables, [("child", ("a", "b"))]).first().distinct_keys
        == 4
    )
    relation = profiling.relation_profile(
        tables, [Relation.on("pair", "child", "parent", "a", "b")]
    ).first()
    assert (
        relation.child_rows,
        relation.null_rows,
        relation.orphan_rows,
        relation.parent_distinct,
    ) == (2, 2, 1, 1)


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        exact_stats = {
            row[:2]: row for row in run_sql(SQL["column_counts"], data_dir)[1]
        }
        estimates = queries.approx_column_profile(spark, data_dir).collect()
        assert len(estimates) == 46
        for row in estimates:
            _, _, row_count, missing_count, _, distinct_count = exact_stats[row[:2]]
            assert (row.row_count, row.missing) == (row_count, missing_count)
            assert abs(row.approx_distinct - distinct_count) <= max(
                2, 0.05 * distinct_count
            )


def test_approx_distinct_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(2_000_000).selectExpr("id", "string(NULL) AS nothing")
    estimates = dict(
        profiling.approx_column_profile({"t": df})
        .select("column_name", "approx_distinct")
        .collect()
    )
    assert estimates["nothing"] == 0 and abs(estimates["id"] - 2_000_000) < 100_000


def test_fingerprints_ignore_row_order_but_detect_value_moved_between_columns(
    spark, tmp_path, awkward_dir
):
    tables = {
        name: rows[::-1] for name, rows in generate_edge_case_tables(seed=7).items()
    }
    reviews = tables["mk_reviews"]
    index = next(
        i for i, row in enumerate(reviews) if row[3] is None and row[4] is not None
    )
    reviews[index] = (*reviews[index][:3], reviews[index][4], None, *reviews[index][5:])
    before = set(queries.source_fingerprints(spark, awkward_dir).collect())
    after = set(
        queries.source_fingerprints(spark, write_tables(tmp_path, tables)).collect()
    )
    assert len(before) == 9 and [row.source_name for row in before - after] == [
        "reviews"
    ]


def test_sample_rows_are_the_first_three_of_every_source(spark, awkward_dir):
    samples = queries.source_sample_rows(spark, awkward_dir).collect()
    customers = [
        tuple(json.loads(row.record).values())
        for row in samples
        if row.source_name == "customers"
    ]
    assert (
        len(samples) == 27
        and customers == sorted(read_table_rows(awkward_dir, "mk_customers"))[:3]
    )
