"""Normalize external product files and build the product master from them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom.catalog import feed, master
from tradeloom.catalog.feed import FeedOptions
from tradeloom.functions.expressions import literal
from tradeloom.operators.concurrency import run_concurrently
from tradeloom.operators.frames import aggregate
from tradeloom.plans.outcome import Outcome, conclude, write_gate_reports
from tradeloom.sources.exports import Export
from tradeloom.sources.landing import FEED_SORT_COLUMNS
from tradeloom.sources.store import Store
from tradeloom.sources.workspace import checkpoint_frame

MANIFEST = "product_master_manifest"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NormalizedFeed:
    """The result of normalizing a feed. Every input record is in either `products` or `rejects`."""

    products: DataFrame
    rejects: DataFrame
    accepted_records: int
    rejected_records: int


def normalize_products(
    files_df: DataFrame, output_dir: str, options: FeedOptions = FeedOptions()
) -> NormalizedFeed:
    """Export accepted records to the `products` CSV in feed order, and rejected records to `quarantine`."""
    spark = files_df.sparkSession
    validated_df = checkpoint_frame(feed.validate_records(files_df, options))
    products_df = checkpoint_frame(feed.get_accepted_records(validated_df))
    rejected_df = feed.get_rejected_records(validated_df, products_df)
    export = Export(spark, output_dir)
    total_count, accepted_count, *_ = run_concurrently(
        spark,
        validated_df.count,
        products_df.count,
        lambda: export.write_csv(
            "products", products_df.orderBy(*FEED_SORT_COLUMNS).select(*feed.FIELDS)
        ),
        lambda: export.write_csv("quarantine", rejected_df),
    )
    export.publish(
        accepted_records=accepted_count,
        rejected_records=total_count - accepted_count,
        price_multiplier=options.price_multiplier,
    )
    log.info(
        "accepted %d products and rejected %d records",
        accepted_count,
        total_count - accepted_count,
    )
    return NormalizedFeed(
        products_df, rejected_df, accepted_count, total_count - accepted_count
    )


def build_product_master(
    store: Store,
    catalog_df: DataFrame,
    files_df: DataFrame,
    options: FeedOptions = FeedOptions(),
) -> Outcome:
    """Overlay valid external products on the catalog, validate the written table, and publish it.

    With no valid external products, the master is the scored catalog. The report is the master table.
    """
    with store.begin("product master build") as build:
        external_df = master.filter_mappable_products(
            checkpoint_frame(
                feed.get_accepted_records(feed.validate_records(files_df, options))
            )
        )
        master_df = build.write(
            master.TABLE, master.overlay_external_products(catalog_df, external_df)
        )
        is_external = (
            f"data_source_type = {literal(master.EXTERNAL_LABELS['data_source_type'])}"
        )
        gate_result, counts = run_concurrently(
            store.spark,
            lambda: master.validate_master(master_df),
            aggregate(
                master_df, rows="count(*)", outside=f"count_if({is_external})"
            ).first,
        )
        write_gate_reports(build, "product_master_check", gate_result)
        build.write_rows(
            MANIFEST,
            {
                "build_id": "string",
                "row_count": "bigint",
                "outside_rows": "bigint",
                "product_source": "string",
            },
            [(build.id, *counts, "outside_products" if counts.outside else "catalog")],
        )
        conclude(build, gate_result.error)
        return Outcome(master_df, gate_result.error, gate_result)
