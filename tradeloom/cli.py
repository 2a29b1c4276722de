"""Command-line interface. Exits with status 1 if a job's preconditions or data quality checks fail."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import queries as catalog_queries
from tradeloom.catalog.feed import FEED, FeedOptions
from tradeloom.marketplace import queries as marketplace_queries
from tradeloom.marketplace.mart_rules import check_rules
from tradeloom.marketplace.measures import report_model
from tradeloom.marketplace.snapshot import SOURCES, read_snapshot
from tradeloom.operators.checks import GateFailed
from tradeloom.operators.measures import Between, Chart, Model, Selection
from tradeloom.plans import (
    delivery_ingest,
    history_backfill,
    incremental_refresh,
    marketplace_refresh,
    marts_build,
    product_intake,
    raw_load,
    shop_load,
    shop_refresh,
    shop_reports,
    source_profile,
    warehouse_build,
)
from tradeloom.plans import queries as job_queries
from tradeloom.plans.outcome import Outcome
from tradeloom.session import create_session
from tradeloom.shop import insights, quality, report
from tradeloom.shop import queries as shop_queries
from tradeloom.shop.measures import build_shop_model
from tradeloom.shop.tables import Shop, read_shop
from tradeloom.sources.csv_source import find_sources, require_sources
from tradeloom.sources.exports import CSV_OPTIONS
from tradeloom.sources.landing import LANDING_FILES, read_feed, read_as_landing_files
from tradeloom.sources.store import LayerNotReady, Store
from tradeloom.streaming.customer_totals import start_customer_totals
from tradeloom.streaming.daily_sales import start_daily_sales
from tradeloom.streaming.order_versions import start_order_upsert
from tradeloom.streaming.runner import Pace

Pairs = Sequence[tuple[str, str]]

MAX_DISPLAY_ROWS = 50

QUERIES = {
    name: function
    for module in (marketplace_queries, shop_queries, catalog_queries, job_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

log = logging.getLogger(__name__)


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_KEY_VALUE_OPTION = {"type": _pair, "action": "append", "metavar": "NAME=VALUE"}

# Each command parameter after `spark` becomes a CLI option. Parameters without a default are required.
OPTIONS: dict[str, dict[str, Any]] = {
    "name": {
        "help": "a query, as `list-queries` shows them",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "data": {"help": "folder of Parquet tables"},
    "sources": {
        "help": "folder that holds <source>.csv, or a folder <source>, for each source"
    },
    "file": {
        "help": "another file name for a source; may be repeated",
        **_KEY_VALUE_OPTION,
    },
    "store": {"help": "folder of the published tables"},
    "output": {"help": "folder to write to"},
    "csv": {"help": "write CSV instead of Parquet", "action": "store_true"},
    "last_stage": {"help": "stop after this stage"},
    "products": {"help": "outside product CSV file, or a folder of them"},
    "column": {
        "help": "the column of a product field, in place of its aliases; may be repeated",
        **_KEY_VALUE_OPTION,
    },
    "price_multiplier": {
        "help": "factor that converts outside prices to the shop's currency",
        "type": Decimal,
    },
    "measures": {"help": "measures to evaluate", "nargs": "+"},
    "by": {"help": "dimensions to group by", "nargs": "+"},
    "where": {
        "help": "a value of a dimension to keep; may be repeated",
        **_KEY_VALUE_OPTION,
    },
    "between": {
        "help": "a range of a dimension to keep, as NAME=FIRST..LAST; may be repeated",
        **_KEY_VALUE_OPTION,
    },
    "order_by": {
        "help": "order each chart by this falling measure instead of by label"
    },
    "months": {"help": "months to fill, as yyyy-MM; all if left out", "nargs": "+"},
    "orders": {"help": "folder in which order files arrive"},
    "items": {"help": "folder in which order item files arrive"},
    "ads": {"help": "folder in which ad files arrive"},
    "landing": {"help": "folder in which files of the landing table arrive"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "files_per_batch": {"help": "most files to take in one batch", "type": int},
}

COMMANDS: dict[str, Callable[..., Outcome | None]] = {}


def command(function: Callable[..., Outcome | None]) -> Callable[..., Outcome | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Run a query, and write its result to a new directory or show the first rows."""
    _output_result(QUERIES[name](spark, data), output, csv)


@command
def profile_sources(
    spark: SparkSession,
    output: str,
    sources: str | None = None,
    data: str | None = None,
    file: Pairs = (),
) -> Outcome:
    """Profile the marketplace's sources, given as CSV files or as tables."""
    _require_exactly_one(sources=sources, data=data)
    if data:
        snapshot = read_snapshot(spark, data)
    else:
        csv_sources = find_sources(spark, sources, SOURCES, dict(file))
        require_sources(csv_sources, SOURCES)
        snapshot = {
            name: source.typed_records(SOURCES[name])
            for name, source in csv_sources.items()
        }
    return source_profile.profile_sources(Store(spark, output), snapshot)


@command
def load_raw(
    spark: SparkSession, sources: str, store: str, file: Pairs = ()
) -> Outcome:
    """Load and validate the marketplace's nine CSV sources."""
    return raw_load.load_snapshot(
        Store(spark, store), find_sources(spark, sources, SOURCES, dict(file))
    )


@command
def build_warehouse(spark: SparkSession, store: str) -> Outcome:
    """Rebuild the star schema from the store's raw layer."""
    return warehouse_build.build_warehouse(Store(spark, store))


@command
def build_marts(spark: SparkSession, store: str, output: str) -> Outcome:
    """Rebuild the marts from the store's warehouse, and export them as CSV."""
    return marts_build.build_and_export_marts(Store(spark, store), output)


@command
def export_marts(spark: SparkSession, store: str, output: str) -> None:
    """Export the store's marts as CSV."""
    log.info(
        "exported rows: %s",
        marts_build.export_published_marts(Store(spark, store), output),
    )


@command
def check_marts(spark: SparkSession, store: str) -> Outcome:
    """Report rows in the store's marts that violate sign, required-value, currency or repeat-rate rules."""
    return Outcome(
        check_rules(marts_build.read_published_marts(Store(spark, store)).tables)
    )


@command
def backfill_segments(
    spark: SparkSession, store: str, months: Sequence[str] = ()
) -> Outcome:
    """Backfill each customer's month-end RFM segments from the store's warehouse."""
    return history_backfill.backfill_rfm_history(Store(spark, store), months)


@command
def refresh_marketplace(
    spark: SparkSession,
    sources: str,
    store: str,
    output: str,
    file: Pairs = (),
    last_stage: str = "export",
) -> Outcome:
    """Run any stale stages of the marketplace pipeline: raw, warehouse, marts and export."""
    csv_sources = find_sources(spark, sources, SOURCES, dict(file))
    return marketplace_refresh.refresh_marketplace(
        Store(spark, store), csv_sources, output, last_stage
    )


@command
def measure_marketplace(
    spark: SparkSession,
    store: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Pairs = (),
    between: Pairs = (),
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Evaluate report measures over the store's marts."""
    marts = marts_build.read_published_marts(Store(spark, store)).tables
    _output_result(
        _evaluate_measures(
            report_model(marts), measures, by, _build_selection(where, between)
        ),
        output,
        csv,
    )


@command
def ingest_reviews(spark: SparkSession, data: str, store: str) -> None:
    """Ingest landed review files as typed rows with lineage metadata."""
    delivery_ingest.ingest_reviews(Store(spark, store), LANDING_FILES.read(spark, data))


@command
def upsert_orders(spark: SparkSession, data: str, store: str) -> None:
    """Upsert landed order files into the store's order table, which is seeded from the orders snapshot."""
    delivery_ingest.seed_orders(
        Store(spark, store), read_snapshot(spark, data)["orders"]
    )
    delivery_ingest.upsert_orders(Store(spark, store), LANDING_FILES.read(spark, data))


@command
def merge_deliveries(
    spark: SparkSession, data: str, store: str, landing: str | None = None
) -> Outcome:
    """Merge landed orders, items, payments and reviews into the store's tables, and restate the monthly mart."""
    snapshot = read_snapshot(spark, data)
    files = (
        spark.read.schema(LANDING_FILES.schema).parquet(landing)
        if landing
        else LANDING_FILES.read(spark, data)
    )
    incremental_refresh.seed_tables(Store(spark, store), snapshot)
    return incremental_refresh.merge_deliveries(Store(spark, store), files, snapshot)


@command
def normalize_products(
    spark: SparkSession,
    output: str,
    products: str | None = None,
    data: str | None = None,
    column: Pairs = (),
    price_multiplier: Decimal = Decimal(1),
) -> None:
    """Normalize external products from files or the landing table into one CSV, and quarantine rejected records."""
    _require_exactly_one(products=products, data=data)
    options = FeedOptions(dict(column), price_multiplier)
    if not product_intake.normalize_products(
        _read_product_files(spark, products, data), output, options
    ).accepted_records:
        raise GateFailed("the files hold no valid product")


@command
def build_product_master(
    spark: SparkSession,
    data: str,
    store: str,
    products: str | None = None,
    column: Pairs = (),
    price_multiplier: Decimal = Decimal(1),
) -> None:
    """Overlay external products, read from the landing table by default, on the shop's catalog."""
    files = _read_product_files(spark, products, data)
    options = FeedOptions(dict(column), price_multiplier)
    catalog = read_shop(spark, data)["products"]
    product_intake.build_product_master(
        Store(spark, store), catalog, files, options
    ).or_raise()


@command
def load_shop(
    spark: SparkSession, sources: str, store: str, file: Pairs = ()
) -> Outcome:
    """Load the shop's five CSV sources, quarantining rows that violate a constraint."""
    return shop_load.load_shop(
        Store(spark, store),
        find_sources(spark, sources, shop_load.TABLE_SPECS, dict(file)),
    )


@command
def analyze_shop(
    spark: SparkSession, output: str, store: str | None = None, data: str | None = None
) -> Outcome:
    """Rebuild and overwrite the shop's reports and KPIs."""
    return shop_reports.analyze_shop(_load_shop(spark, store, data), output)


@command
def extract_dashboard(
    spark: SparkSession, output: str, store: str | None = None, data: str | None = None
) -> None:
    """Rebuild and overwrite the shop's dashboard panels."""
    shop_reports.extract_dashboard(_load_shop(spark, store, data), output)


@command
def check_shop(
    spark: SparkSession, store: str | None = None, data: str | None = None
) -> Outcome:
    """Run the shop's quality gate."""
    gate_result = quality.run_quality_gate(_load_shop(spark, store, data))
    return Outcome(gate_result.reports["rules"].frame(spark), gate_result.error)


@command
def refresh_shop(
    spark: SparkSession,
    sources: str,
    store: str,
    file: Pairs = (),
    last_stage: str = "quality",
) -> Outcome:
    """Run any incomplete stages of the shop pipeline: load, analysis, dashboard and quality."""
    csv_sources = find_sources(spark, sources, shop_load.TABLE_SPECS, dict(file))
    return shop_refresh.ShopRefresh(Store(spark, store), csv_sources).run(last_stage)


@command
def measure_shop(
    spark: SparkSession,
    measures: Sequence[str],
    store: str | None = None,
    data: str | None = None,
    by: Sequence[str] = (),
    where: Pairs = (),
    between: Pairs = (),
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Evaluate the shop's measures with optional grouping and filters."""
    _output_result(
        _evaluate_measures(
            build_shop_model(_load_shop(spark, store, data)),
            measures,
            by,
            _build_selection(where, between),
        ),
        output,
        csv,
    )


@command
def chart_shop(
    spark: SparkSession,
    store: str | None = None,
    data: str | None = None,
    by: Sequence[str] = (),
    measures: Sequence[str] = report.SALES_PAGE_MEASURES,
    order_by: str | None = None,
    where: Pairs = (),
    between: Pairs = (),
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Compute the shop's KPI cards and one sorted chart per dimension, with optional filters."""
    charts = {
        "total": Chart(None, measures),
        **{axis: Chart(axis, measures, order_by) for axis in by},
    }
    _output_result(
        build_shop_model(_load_shop(spark, store, data)).ordered_charts(
            charts, _build_selection(where, between)
        ),
        output,
        csv,
    )


@command
def pick_shop(
    spark: SparkSession,
    store: str | None = None,
    data: str | None = None,
    where: Pairs = (),
    between: Pairs = (),
    output: str | None = None,
    csv: bool = False,
) -> None:
    """List the shop's top-10 rankings and month, category, product and channel highlights, with optional filters."""
    _output_result(
        insights.select_highlights(
            build_shop_model(_load_shop(spark, store, data)),
            _build_selection(where, between),
        ),
        output,
        csv,
    )


@command
def stream_daily_sales(
    spark: SparkSession,
    orders: str,
    ads: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Run a streaming job that updates the shop's daily sales and ad spend."""
    start_daily_sales(
        Store(spark, store), orders, ads, Pace(files_per_batch, interval)
    ).awaitTermination()


@command
def stream_orders(
    spark: SparkSession,
    landing: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Run a streaming job that upserts the latest version of each marketplace order."""
    start_order_upsert(
        Store(spark, store), landing, Pace(files_per_batch, interval)
    ).awaitTermination()


@command
def stream_customer_totals(
    spark: SparkSession,
    orders: str,
    items: str,
    data: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Run a streaming job that updates each marketplace customer's totals. Customers are read from the snapshot."""
    customers = read_snapshot(spark, data)["customers"]
    trigger_config = Pace(files_per_batch, interval)
    start_customer_totals(
        Store(spark, store), orders, items, customers, trigger_config
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    if name not in COMMANDS:
        sys.stdout.write(
            "".join(
                f"{function.__name__:30} {function.__doc__}\n"
                for function in QUERIES.values()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    try:
        job_result = COMMANDS[name](
            SparkSession.getActiveSession() or create_session(), **options
        )
        if job_result:
            job_result.report.show(MAX_DISPLAY_ROWS, truncate=False)
            job_result.or_raise()
    except (GateFailed, LayerNotReady, FileNotFoundError, ValueError) as error:
        log.error("%s failed: %s", name, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list-queries", help="Show every query with what it returns.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def _require_exactly_one(**alternatives: str | None) -> None:
    if sum(value is not None for value in alternatives.values()) != 1:
        raise ValueError(
            f"give exactly one of {' and '.join(f'--{name}' for name in alternatives)}"
        )


def _load_shop(spark: SparkSession, store: str | None, data: str | None) -> Shop:
    _require_exactly_one(store=store, data=data)
    return (
        read_shop(spark, data)
        if data
        else shop_load.read_published_shop(Store(spark, store))
    )


def _read_product_files(
    spark: SparkSession, products: str | None, data: str | None
) -> DataFrame:
    return (
        read_as_landing_files(spark, products)
        if products
        else read_feed(spark, data, FEED)
    )


def _build_selection(where: Pairs, between: Pairs) -> Selection:
    selection = {
        dimension: [value for name, value in where if name == dimension]
        for dimension, _ in where
    }
    for dimension, bounds in between:
        lower, _, upper = bounds.partition("..")
        if dimension in selection or not lower or not upper:
            raise ValueError(
                f"{dimension} takes either values or one range, written FIRST..LAST"
            )
        selection[dimension] = Between(lower, upper)
    return selection


def _evaluate_measures(
    model: Model, measures: Sequence[str], by: Sequence[str], selection: Selection
) -> DataFrame:
    result = model.evaluate(measures, by, selection)
    return result.orderBy(*by) if by else result


def _output_result(result: DataFrame, output: str | None, csv: bool) -> None:
    if output is None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif csv:
        result.write.options(**CSV_OPTIONS).csv(output)
    else:
        result.write.parquet(output)
