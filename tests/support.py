"""Shared test helpers."""

import csv
import io
import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tradeloom import expected_sql
from tradeloom.marketplace.snapshot import SOURCES, TABLE_SOURCES
from tradeloom.shop.tables import TABLES
from tradeloom.sources.landing import LANDING_FILES

SQL = expected_sql.load_statements()
SPECS = {
    spec.name: spec
    for spec in (
        *(SOURCES[name] for name in TABLE_SOURCES),
        *TABLES.values(),
        LANDING_FILES,
    )
}

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Santiago",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


@contextmanager
def temporary_settings(spark, settings):
    """Override Spark session settings within a `with` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_rows_read(spark, action):
    """Run `action` and return its result and the number of rows it read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long session, Spark evicts skipped stages from the status store first. They read no rows, so ignore them.
    retained_stages = filter(tracker.getStageInfo, stages)
    return result, sum(
        scala_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stages
    )


def to_arrow_table(columns, rows):
    """Build an Arrow table with the given SQL column types from tuples or dicts. Dicts may omit columns."""
    schema = pa.schema(
        (
            name,
            _ARROW_TYPES.get(dtype)
            or pa.decimal128(*map(int, dtype[len("decimal(") : -1].split(","))),
        )
        for name, dtype in columns.items()
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def frame(spark, columns, rows):
    return spark.createDataFrame(
        to_arrow_table(columns, rows),
        ", ".join(f"{n} {dtype}" for n, dtype in columns.items()),
    )


def landed(spark, feed, *contents):
    """Create a landing table DataFrame for a feed, with one row per file and sequential IDs starting at 1."""
    rows = [
        (
            file_id,
            feed,
            f"{feed}_{file_id}",
            datetime(2024, 6, 1),
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, content in enumerate(contents, 1)
    ]
    return frame(spark, LANDING_FILES.columns, rows)


def write_tables(data_dir, rows_by_table):
    """Write all input tables to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, spec in SPECS.items():
        pq.write_table(
            to_arrow_table(spec.columns, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def to_csv_text(rows, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def write_csv_file(path, columns, rows):
    """Write typed rows to a CSV file without Spark, simulating an export from an external system."""

    def format_value(value):
        special_floats = {"nan": "NaN", "inf": "Infinity"}
        return (
            special_floats.get(repr(value), value)
            if isinstance(value, float)
            else value
        )

    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(
        to_csv_text(
            [list(columns), *([*map(format_value, row)] for row in rows)], "\r\n"
        ).encode()
    )


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression with `values` as column `x` and return the results in input order."""
    result_df = frame(
        spark, {"place": "int", "x": data_type}, list(enumerate(values))
    ).selectExpr("place", expression)
    return [row[1] for row in sorted(result_df.collect())]


def read_csv_folder(csv_dir):
    """Read the records of all CSV files in a directory, in file name order."""
    records = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert actual_df.columns == columns, f"{actual_df.columns} instead of {columns}"
    assert_same_rows(actual_df.collect(), rows)


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Doubles allow for rounding error; other values must match exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int | Decimal):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    def normalize(value):
        return (
            f"{float(value) + 0.0:.10g}"
            if isinstance(value, float | Decimal)
            else str(value)
        )

    return [normalize(value) for value in row]
