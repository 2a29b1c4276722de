"""Profile the marketplace sources and store the results as tables."""

from tradeloom.marketplace import profiles
from tradeloom.marketplace.snapshot import Snapshot
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.plans.outcome import Outcome
from tradeloom.sources.store import Store

PROFILES = {
    "column_profile": profiles.columns,
    "key_profile": profiles.keys,
    "relation_profile": profiles.relations,
    "time_profile": profiles.times,
    "cardinality_profile": profiles.cardinalities,
    "unmatched_categories": profiles.unmatched_categories,
    "sample_rows": profiles.sample_rows,
}
SUMMARY_TABLE = "profile_summary"


def profile_sources(store: Store, snapshot: Snapshot) -> Outcome:
    """Publish all profiles atomically without modifying the sources. The report has one row per source."""
    with store.begin("source profile") as build:
        profile_tables = map_concurrently(
            store.spark,
            PROFILES,
            lambda name: build.write(name, PROFILES[name](snapshot)),
        )
        duplicate_counts = profiles.count_duplicate_rows(
            snapshot, profile_tables["key_profile"]
        )
        summary_df = build.write(
            SUMMARY_TABLE,
            profiles.summarize_profiles(
                profile_tables["column_profile"],
                profile_tables["key_profile"],
                duplicate_counts,
            ),
        )
        build.publish()
        return Outcome(summary_df)
