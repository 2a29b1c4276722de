import pytest

from tests.support import SQL, assert_matches_sql, read_csv_folder, run_sql
from tradeloom import cli

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_list_queries_prints_descriptions(capsys):
    assert run("list-queries") == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.QUERIES) and all(line.endswith(".") for line in lines)


def test_query_writes_full_result(spark, tiny_dir, tmp_path):
    assert (
        run(
            "query",
            "--name",
            "monthly_kpi",
            "--data",
            tiny_dir,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), SQL["monthly_kpi"], tiny_dir
    )


def test_measure_shop_supports_grouping_and_filters(tiny_dir, tmp_path):
    filter_args = [
        "--where",
        "year=2025",
        "--where",
        "month_key=2025-03",
        "--where",
        "month_key=2025-04",
    ]
    args = ["--data", tiny_dir, "--measures", "gmv", "--by", "month_key", *filter_args]
    assert run("measure-shop", *args, "--output", tmp_path / "out", "--csv") == 0
    expected_rows = [
        row
        for row in sorted(run_sql(SQL["monthly_kpi"], tiny_dir)[1])
        if row[0] in ("2025-03", "2025-04")
    ]
    assert read_csv_folder(tmp_path / "out") == [
        {"month_key": row[0], "gmv": str(row[1])} for row in expected_rows
    ]


def test_chart_and_pick_commands_support_date_range_and_multi_value_filters(
    spark, tiny_dir, tmp_path
):
    filters = (
        "category=Skincare",
        "category=Makeup",
        "category=Hair Care",
        "region=Norvale",
        "region=Eastmere",
    )
    args = [
        "--data",
        tiny_dir,
        "--between",
        "day=2025-03-15..2025-09-20",
        *(f"--where={value}" for value in filters),
    ]
    assert run("pick-shop", *args, "--output", tmp_path / "picks") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "picks")),
        SQL["shop_selection_picks"],
        tiny_dir,
    )
    assert (
        run(
            "chart-shop",
            *args,
            "--by",
            "category",
            "--order-by",
            "net_sales",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    expected_sql = f"SELECT * FROM ({SQL['shop_selection_report']}) WHERE chart IN ('total', 'category')"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), expected_sql, tiny_dir
    )
    assert run("pick-shop", "--data", tiny_dir, "--between", "day=2025-03-15") == 1


def test_marketplace_pipeline_runs_stage_by_stage(marketplace_csv, tmp_path, capsys):
    store_args = ["--store", tmp_path / "store"]
    assert run("build-warehouse", *store_args) == 1
    assert (
        run(
            "load-raw",
            "--sources",
            marketplace_csv,
            *store_args,
            "--file",
            "orders=absent.csv",
        )
        == 1
    )
    assert run("load-raw", "--sources", marketplace_csv, *store_args) == 0
    assert run("export-marts", *store_args, "--output", tmp_path / "export") == 1
    assert run("build-warehouse", *store_args) == 0
    assert run("build-marts", *store_args, "--output", tmp_path / "export") == 0
    assert (
        len(
            read_csv_folder(
                tmp_path / "export" / "current" / "analytics_metric_definitions"
            )
        )
        == 16
    )
    assert (
        run(
            "measure-marketplace",
            *store_args,
            "--measures",
            "rfm_customers",
            "--by",
            "rfm_segment",
        )
        == 0
    )
    assert "Hibernating" in capsys.readouterr().out
    assert (
        run("check-marts", *store_args) == 0
        and "repeat_rate_ratio" in capsys.readouterr().out
    )
    assert run("backfill-segments", *store_args, "--months", "2023-1") == 1
    assert (
        run("backfill-segments", *store_args, "--months", "2022-11") == 0
        and "(new)" in capsys.readouterr().out
    )


def test_profiles_csv_sources_before_loading(marketplace_csv, valid_dir, store):
    assert (
        run(
            "profile-sources", "--sources", marketplace_csv, "--output", store.root.path
        )
        == 0
    )
    assert_matches_sql(
        store.read("profile_summary"), SQL["source_profile_run"], valid_dir
    )


def test_normalize_products_processes_files_in_name_order(tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("b", "a"):
        (tmp_path / "in" / f"{name}.csv").write_text(
            f"sku,name,category,cost,rating,num_reviews\nX,{name},Hair,2,4,1\n"
        )
    args = [
        "normalize-products",
        "--products",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
    ]
    assert run(*args) == 1
    assert run(*args, "--column", "price=cost", "--price-multiplier", "0") == 1
    assert run(*args, "--column", "price=cost", "--price-multiplier", "1.5") == 0
    [product] = read_csv_folder(tmp_path / "out" / "current" / "products")
    assert (product["product_name"], product["price"]) == ("a", "3.00")


def test_failed_validation_or_missing_input_returns_exit_code_one(tiny_dir):
    assert run("check-shop", "--data", tiny_dir) == 1
    assert run("check-shop") == 1
