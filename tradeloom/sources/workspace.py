"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.filesystem import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    lasts as long as this process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None):
            if not (
                current_dir
                and current_dir.startswith(f"{Location(spark, configured_dir).uri}/")
            ):
                sc.setCheckpointDir(configured_dir)
            return configured_dir
        if current_dir:
            return current_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tradeloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory.

    An application's paths are all under `scratch/<application id>`, which can be cleaned up after it ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/scratch/{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which provides size statistics and enables column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
