"""Helpers for running Arrow and NumPy kernels in Spark tasks, on batches of a few megabytes of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tradeloom.llm.ragged import slice_by_size
from tradeloom.sources.filesystem import Location
from tradeloom.sources.workspace import new_scratch_path

# Keep batches small: each has several off-heap copies across the executor and its Python worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Maximum texts and bytes per sub-batch. The byte limit excludes the last text.
SUB_BATCH_TEXTS = 512
SUB_BATCH_BYTES = 2 << 20

Columns = dict[str, pa.Array | np.ndarray | list]

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and reduce the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it doesn't have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        target = Location(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.uri)
        _shipped_app_ids.add(sc.applicationId)


def map_texts(
    spark: SparkSession,
    text: Column,
    kernel: Callable[[pa.Array], Columns],
    schema_ddl: str,
) -> Column:
    """Apply `kernel` to sub-batches of texts and return a struct column matching `schema_ddl`.

    Nulls become empty strings and invalid UTF-8 becomes replacement characters before the kernel runs.
    """
    prepare_workers(spark)
    result_type = DataType.fromDDL(schema_ddl)
    schema = pa.schema(to_arrow_type(result_type))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        result_batches = [
            _to_record_batch(kernel(texts[chunk]), schema)
            for chunk in _sub_batch_slices(texts)
        ]
        return pa.concat_batches(result_batches).to_struct_array()

    return F.arrow_udf(apply_kernel, result_type)(sanitize_text(text))


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `kernel` to each partition's Arrow batches and return a DataFrame matching `schema_ddl`."""
    prepare_workers(df.sparkSession)
    result_type = DataType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(result, schema) for result in kernel(batches))

    return df.mapInArrow(apply_kernel, result_type)


def sanitize_text(text: Column | str) -> Column:
    """Convert text to the non-null, valid UTF-8 that kernels expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches based on the size of the `text` column."""
    return (
        batch[chunk] for batch in batches for chunk in _sub_batch_slices(batch["text"])
    )


def batch_rows(
    rows: Iterator[dict[str, object]], batch_size: int = 128
) -> Iterator[Columns]:
    """Group rows into columnar batches, the format that kernels return."""
    while batch := list(islice(rows, batch_size)):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def _sub_batch_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    return slice_by_size(
        np.maximum(sizes, SUB_BATCH_BYTES // SUB_BATCH_TEXTS), SUB_BATCH_BYTES
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
