"""Readers and CSV parsers for the landing table, which stores each raw file's bytes in one row."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions import csv_text
from tradeloom.functions.expressions import literal
from tradeloom.functions.text import decode_bytes
from tradeloom.operators.frames import project_once, project
from tradeloom.operators.ranking import with_position
from tradeloom.sources.tables import TableSpec

LANDING_FILES = TableSpec(
    "landing_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    key=("file_id",),
)

# Sort key that puts records in arrival order.
FEED_SORT_COLUMNS = ("file_id", "record_number")


def filter_feed_files(landing: DataFrame, feed: str) -> DataFrame:
    """Filter the landing table to the files of one feed."""
    return landing.where(f"feed = {literal(feed)}")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed's files from the Parquet landing table in `data_dir`."""
    return filter_feed_files(LANDING_FILES.read(spark, data_dir), feed)


def read_as_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a directory of small files as landing rows, assigning `file_id` in path order."""
    files = spark.read.format("binaryFile").load(path)
    file_positions = with_position(files.select("path"), ["path"])
    return project(
        files.join(file_positions, "path"),
        "content",
        file_id="position",
        file_name="substring_index(path, '/', -1)",
    )


def with_text_and_header(files: DataFrame) -> DataFrame:
    """Add each CSV file's decoded `text` and its `header` as an array of column names."""
    return project(
        project(files, "*", text=decode_bytes("content")),
        "*",
        header=csv_text.parse_header("text"),
    )


def record_count_expr(text_expr: str) -> str:
    """Return SQL that counts the records in CSV text, excluding the header."""
    return f"bigint(greatest(size({csv_text.records(text_expr)}) - 1, 0))"


def missing_columns_expr(required: str) -> str:
    """Return SQL for the sorted, comma-separated names in array `required` missing from `header`, or null if none."""
    return f"nullif(array_join(sort_array(array_except({required}, header)), ','), '')"


def header_position_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Return SQL for each column's 1-based position in `header`, or 0 if the column is missing."""
    return {name: f"array_position(header, {literal(name)})" for name in columns}


def parse_csv_records(
    files: DataFrame, columns: Iterable[str], *passthrough_columns: str
) -> DataFrame:
    """Parse CSV files into one row per record: `passthrough_columns`, `record_number`, and `columns` as strings.

    Columns are resolved by name against each file's header. Empty and missing fields are null.
    """
    return parse_records_by_position(
        with_text_and_header(files),
        header_position_exprs(columns),
        *passthrough_columns,
    )


def parse_records_by_position(
    decoded_files: DataFrame,
    position_exprs: Mapping[str, str],
    *passthrough_columns: str,
) -> DataFrame:
    """Parse records like `parse_csv_records`, using column position expressions evaluated once per file."""
    files_with_positions = project(
        decoded_files, *passthrough_columns, "text", **position_exprs
    )
    explode_expr = f"posexplode({csv_text.records('text')}) AS (record_number, record)"
    return _extract_fields(
        files_with_positions.selectExpr(
            *passthrough_columns, *position_exprs, explode_expr
        ),
        position_exprs,
        *passthrough_columns,
    )


def _extract_fields(
    records: DataFrame, columns: Collection[str], *passthrough_columns: str
) -> DataFrame:
    """Replace the position in each of `columns` with that field of `record`, and drop the header (record 0)."""
    split_df = project_once(
        records.where("record_number > 0"),
        "* EXCEPT (record)",
        _fields=csv_text.split_fields("record"),
    )
    field_exprs = {name: f"get(_fields, int({name}) - 1)" for name in columns}
    extracted_df = project(
        split_df,
        *passthrough_columns,
        record_number="bigint(record_number)",
        **field_exprs,
    )
    return project(
        extracted_df,
        *passthrough_columns,
        "record_number",
        **{name: csv_text.field_value(name) for name in columns},
    )
