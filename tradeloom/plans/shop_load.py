"""Reload the shop's five tables from CSV, quarantining rows that violate a constraint."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tradeloom.functions.expressions import (
    concat_matching_labels,
    any_null,
    violates,
    literal,
    integer_sum,
)
from tradeloom.functions.parsing import parse_to_local_time
from tradeloom.operators.checks import GateFailed, evaluate_gate
from tradeloom.operators.concurrency import map_concurrently, run_concurrently
from tradeloom.operators.frames import aggregate, project_once, project, union_all
from tradeloom.operators.joins import HotKeys, fits_broadcast, flag_matched
from tradeloom.operators.profiling import Relation
from tradeloom.plans.outcome import COMPLETED, Outcome, conclude, write_gate_reports
from tradeloom.shop import quality
from tradeloom.shop.calendar import CALENDAR
from tradeloom.shop.metrics import pick
from tradeloom.shop.tables import CURRENCY, TABLES, TIME_ZONE, Shop
from tradeloom.sources.csv_source import CsvSource, require_sources
from tradeloom.sources.store import Store
from tradeloom.sources.workspace import materialize_as_parquet

TABLE_SPECS = {**TABLES, "calendar": CALENDAR}

# Orders and ads have foreign keys to the tables in the first stage, so those are loaded first.
LOAD_STAGES = (("products", "users", "calendar"), ("orders", "ads"))

_CALENDAR_REFERENCE = ("calendar", CALENDAR.key)
FOREIGN_KEYS = {
    "orders": (
        Relation("date_known", ("orders", ("order_date",)), _CALENDAR_REFERENCE),
        *quality.ORDER_FOREIGN_KEYS,
    ),
    "ads": (Relation("date_known", ("ads", ("ad_date",)), _CALENDAR_REFERENCE),),
}

_ROW_RULES = quality.build_row_rules()
CONSTRAINTS = {
    "products": _ROW_RULES["products"],
    "users": pick(_ROW_RULES["users"], "propensity_range"),
    "calendar": {},
    "orders": {
        "quantity_and_price_positive": "quantity > 0 AND unit_price > 0",
        "amounts_not_negative": "least(gross_amount, refund_amount, net_sales, cost) >= 0",
        **pick(_ROW_RULES["orders"], "discount_range", "status_known", "amounts_fit"),
    },
    "ads": {
        "counts_not_negative": "conversions >= 0",
        **pick(
            _ROW_RULES["ads"],
            "clicks_within_impressions",
            "conversions_within_clicks",
            "amounts_not_negative",
        ),
    },
}

TIME_COLUMNS = {
    "products": "crawl_time",
    "users": "register_date",
    "calendar": "calendar_date",
    "orders": "order_date",
    "ads": "ad_date",
}

AUDIT_TABLE = "load_audit"
AUDIT_COLUMNS = {
    "table_name": "string",
    "source_rows": "bigint",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
}


def load_shop(store: Store, sources: Mapping[str, CsvSource]) -> Outcome:
    """Replace the five tables atomically. The report is the audit table, with one row per table.

    Rows that violate a constraint go to `<table>_rejected` with their file, record number and reason.
    A duplicate key fails the whole load because the correct row is ambiguous. A row count mismatch also fails it.
    """
    spark = store.spark
    with store.begin("shop load") as build:
        require_sources(sources, TABLE_SPECS)
        loaded_tables, rejected_tables = {}, {}

        def load_table(name: str) -> None:
            validated_df = _with_rejection_reason(
                name, sources[name].typed_records(TABLE_SPECS[name]), loaded_tables
            )
            loaded_tables[name], rejected_tables[name] = build.write_sorted_out(
                name, validated_df, TABLE_SPECS[name].columns
            )

        for stage_tables in LOAD_STAGES:
            map_concurrently(spark, stage_tables, load_table)
        gate_result, audit_rows = run_concurrently(
            spark,
            lambda: evaluate_gate(
                spark,
                "shop keys",
                {"keys": lambda: quality.check_keys(loaded_tables, TABLE_SPECS)},
            ),
            lambda: map_concurrently(
                spark,
                TABLE_SPECS,
                lambda name: _build_audit_row(
                    name, sources[name], loaded_tables[name], rejected_tables[name]
                ),
            ),
        )
        write_gate_reports(build, "load_check", gate_result)
        audit_df = build.write_rows(AUDIT_TABLE, AUDIT_COLUMNS, audit_rows.values())
        build.upsert_metadata(
            currency_code=CURRENCY,
            load_status=COMPLETED,
            load_batch_id=build.id,
            loaded_at=build.started_at,
        )
        mismatched_tables = [
            name
            for name, row in audit_rows.items()
            if row.source_rows != row.loaded_rows + row.rejected_rows
        ]
        error = gate_result.error or (
            GateFailed(
                f"records of {', '.join(mismatched_tables)} were lost or doubled"
            )
            if mismatched_tables
            else None
        )
        conclude(build, error)
        return Outcome(audit_df, error, gate_result)


def read_published_shop(store: Store) -> Shop:
    """Return the tables published by `load_shop`."""
    layer = store.layer()
    layer.require(TABLE_SPECS, load_status=COMPLETED, currency_code=CURRENCY)
    return layer.tables


def _with_rejection_reason(
    name: str, df: DataFrame, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `reason` column listing every rule that each record violates."""
    spec = TABLE_SPECS[name]
    if name == "products":
        df = project_once(
            df,
            "* EXCEPT (crawl_time)",
            crawl_time=parse_to_local_time("crawl_time", TIME_ZONE),
        )
    foreign_keys = FOREIGN_KEYS.get(name, ())
    rules = {
        "fields_present": f"NOT {any_null(spec.columns)}",
        **CONSTRAINTS[name],
        **{foreign_key.name: foreign_key.name for foreign_key in foreign_keys},
    }
    reason_expr = concat_matching_labels(
        {rule: violates(condition) for rule, condition in rules.items()}
    )
    lineage_columns = ("file_name", "record_number", "unreadable_fields")
    return project_once(
        _with_foreign_key_flags(df, foreign_keys, loaded_tables),
        *spec.columns,
        *lineage_columns,
        reason=reason_expr,
    )


def _with_foreign_key_flags(
    df: DataFrame,
    foreign_keys: Sequence[Relation],
    loaded_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a boolean column named after each foreign key, indicating whether the parent row was loaded."""
    parent_keys = {
        name: loaded_tables[parent].select(*key).toDF(*columns)
        for name, (_, columns), (parent, key) in foreign_keys
    }
    # A parent too large to broadcast triggers hot key detection, so materialize first to avoid reparsing the files.
    flagged_df = (
        df
        if all(map(fits_broadcast, parent_keys.values()))
        else materialize_as_parquet(df)
    )
    hot_keys = HotKeys(
        flagged_df, *(keys_df.columns[0] for keys_df in parent_keys.values())
    )
    for name, keys_df in parent_keys.items():
        flagged_df = flag_matched(
            flagged_df,
            keys_df,
            keys_df.columns[0],
            name,
            "file_name, record_number",
            keys_from=hot_keys,
        )
    return flagged_df


def _build_audit_row(
    name: str, source: CsvSource, loaded_df: DataFrame, rejected_df: DataFrame
) -> Row:
    time_column = TIME_COLUMNS[name]
    written_dfs = [
        project(loaded_df, time_column, is_loaded="true"),
        project(rejected_df, is_loaded="false"),
    ]
    return aggregate(
        union_all([*written_dfs, source.files().select("records")], fill_missing=True),
        table_name=literal(name),
        source_rows=integer_sum("records"),
        loaded_rows="count_if(is_loaded)",
        rejected_rows="count_if(NOT is_loaded)",
        first_time=f"CAST(min({time_column}) AS timestamp_ntz)",
        last_time=f"CAST(max({time_column}) AS timestamp_ntz)",
    ).first()
