"""Run file streams that apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeloom.sources.store import Build, LayerNotReady, Store
from tradeloom.sources.tables import TableSpec


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a file stream.

    Without an `interval` (e.g. `1 minute`), the query processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(
    spark: SparkSession, spec: TableSpec, source_dir: str, trigger: Pace
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema."""
    reader = spark.readStream.schema(spec.schema)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    return reader.parquet(source_dir)


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[Build, DataFrame], None],
    trigger: Pace,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a build with `write_batch` and publishes it.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a crash
    is skipped if it was already published. Batch IDs are scoped to a checkpoint, so the query
    refuses to resume if the original checkpoint is missing or has been replaced.
    """
    last_batch_key = f"{name}_last_batch"
    query_id_key = f"{name}_query_id"
    checkpoint = store.root / "streams" / name

    def read_query_id() -> str | None:
        return (
            (checkpoint / "metadata").read_json()["id"]
            if (checkpoint / "metadata").exists()
            else None
        )

    store_metadata = store.layer().metadata
    if query_id_key in store_metadata:
        last_batch_is_logged = (
            checkpoint / "offsets" / store_metadata[last_batch_key]
        ).exists()
        if read_query_id() != store_metadata[query_id_key] or not last_batch_is_logged:
            raise LayerNotReady(
                f"{checkpoint.path} is not the checkpoint that fed this store; restore it, or start a new store"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.begin(name) as build:
            if batch_id <= int(build.inputs.metadata.get(last_batch_key, -1)):
                # A stateful query commits its state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(build, batch_df)
            build.upsert_metadata(
                **{last_batch_key: batch_id, query_id_key: read_query_id()}
            )
            build.publish()

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
        .start()
    )
