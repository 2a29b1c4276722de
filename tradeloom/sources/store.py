"""A directory of Parquet tables that are published atomically.

    builds/<build id>/<table>/   immutable output of a run
    releases/<number>.json       manifest of each table's paths; the highest number is current
    failures/<build id>.json     error details for a failed run

Publishing renames a single manifest file, so a reader sees all of a build or none of it. Files are
never deleted, so in-flight reads of an earlier release can finish.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.expressions import literal
from tradeloom.operators.frames import project
from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import LazyTables, to_ddl

PARTITION_COLUMN = "stored_in"
METADATA_TABLE = "dataset_metadata"
METADATA_COLUMNS = {"metadata_key": "string", "metadata_value": "string"}
FAILURE_COLUMNS = {
    "build_id": "string",
    "job": "string",
    "started_at": "timestamp_ntz",
    "failed_at": "timestamp_ntz",
    "error_type": "string",
    "error_message": "string",
}

# Tables are mostly IDs and hashes. They lack the repeated sequences Snappy relies on, but their
# small alphabet compresses well with zstd.
TABLE_CODEC = "zstd"

log = logging.getLogger(__name__)


class LayerNotReady(RuntimeError):
    """Raised when a job's input tables are missing, incomplete or in a different currency."""


@dataclass(frozen=True)
class Layer:
    """A job's input tables and the metadata used to validate them."""

    tables: Mapping[str, DataFrame]
    metadata: Mapping[str, str | None]

    def require(self, names: Iterable[str], **expected: str) -> None:
        """Raise `LayerNotReady` unless all named tables exist and the metadata has the expected values."""
        errors = [
            f"table {name} is missing" for name in names if name not in self.tables
        ]
        for key, value in expected.items():
            if self.metadata.get(key) != value:
                errors.append(
                    f"{key} is {self.metadata.get(key)!r} instead of {value!r}"
                )
        if errors:
            raise LayerNotReady("; ".join(errors))


@dataclass(frozen=True)
class StoredTable:
    """A table's schema, format and data paths (relative to the store root, oldest first).

    Partitioned tables record the partition value of each path. Keyed tables also record the row
    count of each path and the number of hash buckets.
    """

    paths: list[str]
    columns: dict[str, str]
    format: str = "parquet"
    partitions: list[int | str] = field(default_factory=list)
    rows: list[int] = field(default_factory=list)
    buckets: int = 1


@dataclass(frozen=True)
class PartitionedWrite:
    """The output directory of a partitioned write and the metrics observed during it."""

    folder: str
    figures: Mapping[str, Any]

    def path_of(self, partition: int | str) -> str:
        return f"{self.folder}/{PARTITION_COLUMN}={partition}"


@dataclass(frozen=True)
class Release:
    """A versioned snapshot of the store's tables."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)


class Store:
    """The published tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, str(root))

    def release(self) -> Release:
        """Return the current release, or an empty one if nothing has been published."""
        latest = (self.root / "releases").last_match("*.json")
        if latest is None:
            return Release()
        manifest = latest.read_json()
        return Release(
            manifest["number"],
            {name: StoredTable(**table) for name, table in manifest["tables"].items()},
        )

    def layer(self, release: Release | None = None) -> Layer:
        """Return the tables and metadata of a release, defaulting to the current one."""
        release = release or self.release()
        tables = LazyTables(
            {name: partial(self.load, table) for name, table in release.tables.items()}
        )
        metadata_table = release.tables.get(METADATA_TABLE)
        rows = (
            (self.root / metadata_table.paths[0]).read_json() if metadata_table else []
        )
        return Layer(
            tables, {row["metadata_key"]: row["metadata_value"] for row in rows}
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the current release."""
        layer = self.layer()
        layer.require([name])
        return layer.tables[name]

    def load(self, table: StoredTable) -> DataFrame:
        reader = (
            self.spark.read.format(table.format)
            .schema(to_ddl(table.columns))
            .option("multiLine", True)
        )
        return reader.load([(self.root / path).path for path in table.paths])

    def failures(self) -> DataFrame:
        """Return one row per failed run."""
        paths = ["failures"] if (self.root / "failures").exists() else []
        return self.load(StoredTable(paths, FAILURE_COLUMNS, "json"))

    def begin(self, job: str) -> "Build":
        """Start a build. Use it as a context manager so that failures are recorded."""
        return Build(self, job)


class Build:
    """Tables staged by one run. They are not visible to readers until `publish` is called."""

    def __init__(self, store: Store, job: str):
        self.store = store
        self.job = job
        self.started_at = utc_now()
        self.id = new_run_id()
        self.base = store.release()
        self.inputs = store.layer(self.base)
        self._written: dict[str, StoredTable] = {}
        self._metadata: dict[str, str | None] = {}

    def __enter__(self) -> "Build":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if isinstance(error, Exception):
            self.record_failure(error)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add audit columns with this build's ID and start time."""
        return project(
            df, "*", _build_id=literal(self.id), _built_at=literal(self.started_at)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a full replacement of a table and return the stored result."""
        table = StoredTable([self._path(name)], dict(df.dtypes))
        df.write.parquet(
            (self.store.root / table.paths[0]).path, compression=TABLE_CODEC
        )
        self.register(name, table)
        return self.store.load(table)

    def write_split(
        self,
        folder: str,
        df: DataFrame,
        partition_expr: str,
        sort_columns: Sequence[str] = (),
        **metrics: str,
    ) -> PartitionedWrite:
        """Write rows partitioned by a SQL expression. Use `register` to add the output to a table.

        `metrics` are aggregate expressions over the rows and can reference `PARTITION_COLUMN`.
        Their results may be missing if the input is empty.
        """
        path = self._path(folder)
        observation = Observation()
        output_df = project(df, "*", **{PARTITION_COLUMN: partition_expr}).hint(
            "rebalance", PARTITION_COLUMN
        )
        if metrics:
            # Observe in the write stage, where Spark counts each task once even if it is retried.
            output_df = output_df.observe(
                observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
            )
        sorted_df = output_df.sortWithinPartitions(PARTITION_COLUMN, *sort_columns)
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(
            (self.store.root / path).path
        )
        return PartitionedWrite(path, observation.get if metrics else {})

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Collection[str]
    ) -> DataFrame:
        """Overwrite the partitions for the given path-safe `values` with `df` and return the full table."""
        write_result = self.write_split(name, df, column)
        base_table = self.base.tables.get(name)
        paths = (
            dict(zip(base_table.partitions, base_table.paths, strict=True))
            if base_table
            else {}
        )
        for value in values:
            paths[value] = write_result.path_of(value)
            (self.store.root / paths[value]).make_folder()
        self.register(
            name,
            StoredTable(list(paths.values()), dict(df.dtypes), partitions=list(paths)),
        )
        return self.store.load(self._written[name])

    def register(self, name: str, table: StoredTable) -> None:
        """Register a table for the next release. Its paths may come from this or earlier builds."""
        self._written[name] = table

    def pending(self) -> Release:
        """Return the next release, including the tables staged so far."""
        return Release(self.base.number + 1, {**self.base.tables, **self._written})

    def write_sorted_out(
        self, name: str, df: DataFrame, columns: Iterable[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Write rows with a null `reason` to `name` and the rest to `<name>_rejected` in a single pass.

        The accepted table exposes only `columns`. Returns the accepted and rejected tables.
        """
        path, dtypes = self._path(name), dict(df.dtypes)
        flagged_df = project(df, "*", accepted="reason IS NULL")
        flagged_df.write.partitionBy("accepted").parquet((self.store.root / path).path)
        accepted = StoredTable(
            [f"{path}/accepted=true"], {column: dtypes[column] for column in columns}
        )
        rejected = StoredTable([f"{path}/accepted=false"], dtypes)
        for table in (accepted, rejected):
            (self.store.root / table.paths[0]).make_folder()
        self._written.update({name: accepted, f"{name}_rejected": rejected})
        return self.store.load(accepted), self.store.load(rejected)

    def write_rows(
        self, name: str, columns: Mapping[str, str], rows: Iterable[Sequence[object]]
    ) -> DataFrame:
        """Write a small control table as a single JSON file and return it."""
        table = StoredTable([self._path(f"{name}.json")], dict(columns), "json")
        (self.store.root / table.paths[0]).write_json(
            [dict(zip(columns, row, strict=True)) for row in rows]
        )
        self._written[name] = table
        return self.store.load(table)

    def upsert_metadata(self, **values: object) -> None:
        """Stage an upsert of the given metadata keys. Other keys are left unchanged."""
        self._metadata.update(
            {
                key: None if value is None else str(value)
                for key, value in values.items()
            }
        )

    def publish(self) -> None:
        """Publish all staged tables atomically. Raises if another build was published since this one began."""
        if self._metadata:
            self.write_rows(
                METADATA_TABLE,
                METADATA_COLUMNS,
                {**self.inputs.metadata, **self._metadata}.items(),
            )
        release = self.pending()
        staged_manifest = self.store.root / self._path("release.json")
        staged_manifest.write_json(asdict(release))
        staged_manifest.move_to(
            self.store.root / "releases" / f"{release.number:012d}.json"
        )
        log.info(
            "%s: published build %s as release %d", self.job, self.id, release.number
        )

    def record_failure(self, error: Exception) -> None:
        """Log the error and write a failure record unless this build already has one."""
        log.error("%s: build %s failed: %s", self.job, self.id, error)
        values = (
            self.id,
            self.job,
            self.started_at,
            utc_now(),
            type(error).__name__,
            str(error),
        )
        failure_file = self.store.root / "failures" / f"{self.id}.json"
        if not failure_file.exists():
            failure_file.write_json(dict(zip(FAILURE_COLUMNS, values, strict=True)))

    def _path(self, name: str) -> str:
        return f"builds/{self.id}/{name}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"
