"""Streaming upsert that maintains the latest version of each marketplace order."""

from pyspark.sql.streaming import StreamingQuery

from tradeloom.plans.delivery_ingest import merge_order_files
from tradeloom.sources.landing import LANDING_FILES
from tradeloom.sources.store import Store
from tradeloom.streaming.runner import Pace, read_stream, start


def start_order_upsert(
    store: Store, landing_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Merge order files into the stored order table as they are added to the landing table.

    An order can be updated at any time, so a watermark cannot bound the streaming state. The stored
    table holds the state instead, using the same merge logic as the batch job.
    """
    return start(
        store,
        "order_upsert",
        read_stream(store.spark, LANDING_FILES, landing_dir, trigger),
        merge_order_files,
        trigger,
    )
