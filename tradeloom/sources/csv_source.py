"""CSV sources with row-level lineage (source file and record number)."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.expressions import concat_matching_labels, literal, literals
from tradeloom.functions.parsing import strict_cast
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.operators.frames import aggregate, project_once, project, union_all
from tradeloom.session import clone_session
from tradeloom.sources.filesystem import Location
from tradeloom.sources.landing import (
    parse_csv_records,
    header_position_exprs,
    with_text_and_header,
    record_count_expr,
)
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.workspace import materialize_as_parquet

_FILE_COLUMNS = ("file_id", "file_name")
_SOURCE_FILE_COLUMNS = ("source_name", *_FILE_COLUMNS)
_LINEAGE_COLUMNS = (*_FILE_COLUMNS, "record_number")

# Set lineSep explicitly. With auto-detection, the reader also normalizes line endings inside quoted fields.
_READ_OPTIONS = {"escape": '"', "lineSep": "\n", "recursiveFileLookup": "true"}
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_BLOCK_ID = "xxhash64(_metadata.file_path, _metadata.file_block_start)"

# Per-line checks used to detect a file's format. Line-by-line parsing requires one record per line,
# and in that mode Spark drops whitespace-only lines.
_LINE_FLAGS = {
    "not_utf8": "NOT is_valid_utf8(value)",
    "carriage_return": r"endswith(value, '\r')",
    "not_by_lines": r"""(contains(value, '"') AND (octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1)
        OR (value < '!' AND value RLIKE '\\A[\\x00- ]+\\z')""",
}


class CsvSource(ABC):
    """The CSV files for one table. Each file has its own header, and headers may differ."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file that has a header: `file_id`, `file_name`, `header`, `size_bytes` and `records`."""

    @abstractmethod
    def records(self, columns: Collection[str]) -> DataFrame:
        """Return one row per record: `file_id`, `file_name`, `record_number`, and `columns` as strings."""

    @abstractmethod
    def has_changed(self) -> bool:
        """Return whether any file was added, removed or modified since this source was created."""

    def typed_records(self, spec: TableSpec) -> DataFrame:
        """Cast records to their declared types and add a `record_hash` of the raw values.

        Values that fail to cast become null, and their columns are listed in `unreadable_fields`.
        """
        raw_df = project_once(
            self.records(spec.columns),
            *_LINEAGE_COLUMNS,
            **{f"_{name}": name for name in spec.columns},
        )
        typed_df = project_once(
            raw_df,
            "*",
            **{
                name: strict_cast(f"_{name}", data_type)
                for name, data_type in spec.columns.items()
            },
        )
        cast_failure_exprs = {
            name: f"{name} IS NULL AND _{name} IS NOT NULL" for name in spec.columns
        }
        hash_inputs = ", ".join(f"coalesce(_{name}, '')" for name in spec.columns)
        return project(
            typed_df,
            *spec.columns,
            *_LINEAGE_COLUMNS,
            record_hash=f"xxhash64({hash_inputs})",
            unreadable_fields=concat_matching_labels(cast_failure_exprs),
        )


@dataclass(frozen=True)
class LandingCsvSource(CsvSource):
    """A CSV source backed by rows of the landing table."""

    landed: DataFrame

    def files(self) -> DataFrame:
        files_with_header = with_text_and_header(self.landed).where(
            "header <> array('')"
        )
        return project(
            files_with_header,
            *_FILE_COLUMNS,
            "header",
            size_bytes="bigint(length(content))",
            records=record_count_expr("text"),
        )

    def records(self, columns: Collection[str]) -> DataFrame:
        return parse_csv_records(self.landed, columns, *_FILE_COLUMNS)

    def has_changed(self) -> bool:
        return False


class _ReadPlan(NamedTuple):
    """Reader settings for a source, plus one metadata row per block (input split)."""

    width: int
    by_lines: bool
    has_returns: bool
    blocks: DataFrame


class FileCsvSource(CsvSource):
    """A UTF-8 file or directory tree read with Spark's CSV reader. Files are identified by relative path.

    The first pass counts the records in each block so the second can number them without a shuffle.
    Files are split across tasks unless there are multiline records, in which case tasks read whole files.
    Invalid UTF-8 raises ValueError. If the source has CRLF line endings, a trailing CR in a record's last
    value is treated as part of the line ending, even inside quotes.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Pin the minimum partition count so both passes use the same splits, even if the cluster scales down.
        min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
            spark.sparkContext.defaultParallelism
        )
        self._spark = clone_session(spark, {_MIN_PARTITIONS_SETTING: min_partitions})
        self._path = path
        self._listed = self._listing()

    def files(self) -> DataFrame:
        first_blocks = self._layout.blocks.where("rows_before = 0")
        return project(
            first_blocks,
            "bigint(NULL) AS file_id",
            "file_name",
            "header",
            "size_bytes",
            "records",
        )

    def records(self, columns: Collection[str]) -> DataFrame:
        plan = self._layout
        blocks = project(
            plan.blocks,
            "block",
            "file_name",
            "first_id",
            "rows",
            "rows_before",
            **header_position_exprs(columns),
        )
        record_number_expr = """if(row_id - first_id BETWEEN 0 AND rows - 1, rows_before + row_id - first_id,
            raise_error('the source files changed during the load'))"""
        fields = ", ".join(_field_names(plan.width))
        numbered = project(
            self._rows(plan).join(blocks, "block", "left"),
            "bigint(NULL) AS file_id",
            "file_name",
            record_number=record_number_expr,
            **{name: f"elt(int(nullif({name}, 0)), {fields})" for name in columns},
        )
        return numbered.where("record_number > 0")

    def has_changed(self) -> bool:
        listings = project(self._listed, "file", sign="1").unionByName(
            project(self._listing(), "file", sign="-1")
        )
        return any(
            aggregate(
                listings, surplus="sum(sign)", differences="bit_xor(file)"
            ).first()
        )

    def _listing(self) -> DataFrame:
        """Snapshot the current file listing as a hash of each file's path, size and modification time."""
        files = (
            self._spark.read.format("binaryFile")
            .options(**_READ_OPTIONS)
            .load(self._path)
        )
        return project(
            files.select("_metadata.*"),
            file="xxhash64(file_path, file_size, file_modification_time)",
        )

    @cached_property
    def _layout(self) -> _ReadPlan:
        lines = (
            self._spark.read.options(**_READ_OPTIONS)
            .text(self._path)
            .where(r"value NOT IN ('', '\r')")
        )
        block_stats = _summarize_blocks(
            _with_block_position(lines),
            "value",
            concat_matching_labels(_LINE_FLAGS),
            self._file_name(),
        )
        has_flag = {flag: f"contains(traits, '{flag}')" for flag in _LINE_FLAGS}
        metric_exprs = {
            "undecodable": f"min(if({has_flag['not_utf8']}, file_name, NULL))",
            "commas": "max(regexp_count(header, ','))",
            "not_by_lines": f"max({has_flag['not_by_lines']})",
            "has_returns": f"max({has_flag['carriage_return']})",
        }
        observation = Observation()
        line_blocks = materialize_as_parquet(
            block_stats.observe(
                observation,
                *(F.expr(sql).alias(name) for name, sql in metric_exprs.items()),
            )
        )
        metrics = observation.get
        if metrics.get("undecodable"):
            raise ValueError(f"{metrics['undecodable']} in {self._path} is not UTF-8")

        field_names = _field_names((metrics.get("commas") or 0) + 1)
        plan = _ReadPlan(
            len(field_names),
            not metrics.get("not_by_lines"),
            bool(metrics.get("has_returns")),
            line_blocks,
        )
        if not plan.by_lines:
            record_blocks = _summarize_blocks(
                self._rows(plan),
                f"array({', '.join(field_names)})",
                "''",
                self._file_name(),
            )
            return plan._replace(blocks=materialize_as_parquet(record_blocks))
        options_expr = f"map({literals(part for option in _READ_OPTIONS.items() for part in option)})"
        parse_expr = rf"from_csv(trim(TRAILING '\r' FROM header), {literal(_build_string_schema(plan.width))}, {options_expr})"
        header_expr = f"array({', '.join(f'parts.{name}' for name in field_names)})"
        return plan._replace(
            blocks=project(line_blocks, "*", parts=parse_expr).withColumn(
                "header", F.expr(header_expr)
            )
        )

    def _rows(self, plan: _ReadPlan) -> DataFrame:
        """Read the header and records of every file into positional columns."""
        reader = self._spark.read.options(**_READ_OPTIONS, multiLine=not plan.by_lines)
        raw_df = reader.schema(_build_string_schema(plan.width)).csv(self._path)
        field_names = _field_names(plan.width)
        if not plan.has_returns:
            return _with_block_position(raw_df)
        is_last = {
            name: f"coalesce({', '.join([*field_names[index + 1 :], 'NULL'])}) IS NULL"
            for index, name in enumerate(field_names)
        }
        strip_cr_exprs = {
            name: F.expr(
                rf"if(endswith({name}, '\r') AND {is_last_expr}, nullif(left({name}, len({name}) - 1), ''), {name})"
            )
            for name, is_last_expr in is_last.items()
        }
        non_empty_df = (
            raw_df
            if plan.by_lines
            else raw_df.where(rf"NOT (_c0 <=> '\r' AND {is_last['_c0']})")
        )
        return _with_block_position(non_empty_df).withColumns(strip_cr_exprs)

    def _file_name(self) -> str:
        """Return SQL for `place.path` relative to the source, or its base name for a single-file source."""
        depth = len(
            [part for part in Location(self._spark, self._path).uri.split("/") if part]
        )
        parts_expr = (
            "array_remove(split(url_decode(replace(place.path, '+', '%2B')), '/'), '')"
        )
        return f"array_join(slice({parts_expr}, least({depth + 1}, size({parts_expr})), size({parts_expr})), '/')"


def find_sources(
    spark: SparkSession,
    source_dir: str,
    names: Iterable[str],
    file_names: Mapping[str, str] | None = None,
) -> dict[str, CsvSource]:
    """Find each named source in `source_dir`, as either `<name>.csv` or a `<name>` directory.

    `file_names` overrides the file name for individual sources. Missing sources are omitted.
    """

    def find_source(name: str) -> CsvSource | None:
        candidates = (
            [file_names[name]]
            if file_names and name in file_names
            else [f"{name}.csv", name]
        )
        locations = (
            Location(spark, source_dir) / candidate for candidate in candidates
        )
        return next(
            (
                FileCsvSource(spark, location.path)
                for location in locations
                if location.exists()
            ),
            None,
        )

    return {
        name: source
        for name, source in map_concurrently(spark, names, find_source).items()
        if source
    }


def require_sources(sources: Mapping[str, CsvSource], names: Iterable[str]) -> None:
    """Raise FileNotFoundError if any of the named sources is missing."""
    if missing := [name for name in names if name not in sources]:
        raise FileNotFoundError(f"missing sources: {', '.join(missing)}")


def list_source_files(sources: Mapping[str, CsvSource]) -> DataFrame:
    """Union the file metadata of all sources, adding a `source_name` column."""
    return union_all(
        project(source.files(), "*", source_name=literal(name))
        for name, source in sources.items()
    )


def compute_file_hashes(
    records: Mapping[str, DataFrame], /, *columns: str, **figures: str
) -> DataFrame:
    """Compute an order-sensitive content hash (`file_hash`) per file from each source's typed `records`.

    Extra aggregates in `figures` run in the same pass. They may use `columns`, which are null if a source lacks them.
    """
    row_hash_expr = "CAST(xxhash64(record_number, record_hash) AS decimal(20,0))"

    def hash_rows(name: str) -> DataFrame:
        available_columns = [
            column for column in columns if column in records[name].columns
        ]
        return project(
            records[name],
            *_FILE_COLUMNS,
            *available_columns,
            source_name=literal(name),
            share=row_hash_expr,
        )

    row_hashes = union_all(map(hash_rows, records), fill_missing=True)
    return aggregate(
        row_hashes, *_SOURCE_FILE_COLUMNS, file_hash="string(sum(share))", **figures
    )


def build_manifest(files: DataFrame, hashes: DataFrame) -> DataFrame:
    """Merge the output of `list_source_files` and `compute_file_hashes` into one row per file."""
    metadata_exprs = {
        name: f"max({name})"
        for name in ("header", "size_bytes", "records", "file_hash")
    }
    return aggregate(
        union_all([files, hashes], fill_missing=True),
        *_SOURCE_FILE_COLUMNS,
        **metadata_exprs,
    )


def compute_manifest_fingerprint(manifest: DataFrame) -> str:
    """Return a fingerprint that changes when a file in the manifest is added, removed, renamed or modified."""
    hash_expr = "CAST(xxhash64(source_name, file_name, header, size_bytes, file_hash) AS decimal(20,0))"
    return (
        aggregate(manifest, value=f"concat_ws(':', count(*), sum({hash_expr}))")
        .first()
        .value
    )


def compute_source_fingerprint(
    spark: SparkSession,
    sources: Mapping[str, CsvSource],
    specs: Mapping[str, TableSpec],
) -> str:
    """Return the manifest fingerprint that loading these sources would produce."""
    records = map_concurrently(
        spark, sources, lambda name: sources[name].typed_records(specs[name])
    )
    return compute_manifest_fingerprint(
        build_manifest(list_source_files(sources), compute_file_hashes(records))
    )


def _with_block_position(df: DataFrame) -> DataFrame:
    """Add the `block` ID, the block's file metadata (`place`), and a `row_id` that is consecutive within a block."""
    metadata_expr = "struct(_metadata.file_path AS path, _metadata.file_block_start AS start, _metadata.file_size AS size)"
    return project(
        df,
        "*",
        block=_BLOCK_ID,
        place=metadata_expr,
        row_id="monotonically_increasing_id()",
    )


def _summarize_blocks(
    df: DataFrame, content_expr: str, flags_expr: str, file_name_expr: str
) -> DataFrame:
    """Return one row per block with its row flags (`traits`) and `header` (`content_expr` of the file's first row)."""
    # Including collect_set makes Spark use hash aggregation instead of sorting all rows.
    block_stats = aggregate(
        df,
        "block",
        place="first(place)",
        rows="count(*)",
        first_id="min(row_id)",
        opening=f"min_by({content_expr}, row_id)",
        traits=f"array_join(collect_set({flags_expr}), ',')",
    )
    partition_by_file = "PARTITION BY place.path"
    return project(
        block_stats,
        "block",
        "rows",
        "first_id",
        "traits",
        file_name=file_name_expr,
        size_bytes="place.size",
        header=f"first(opening) OVER ({partition_by_file} ORDER BY place.start)",
        rows_before=f"sum(rows) OVER ({partition_by_file} ORDER BY place.start) - rows",
        records=f"sum(rows) OVER ({partition_by_file}) - 1",
    )


def _field_names(num_fields: int) -> list[str]:
    return [f"_c{index}" for index in range(num_fields)]


def _build_string_schema(num_fields: int) -> str:
    return ", ".join(f"{name} string" for name in _field_names(num_fields))
