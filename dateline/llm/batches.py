"""Helpers for running NumPy code on size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dateline.llm.arrays import lengths_to_offsets

# Intermediate arrays use up to about 40 times as much memory as the input text.
BATCH_BYTES = 2 << 20


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text, F.lit("")).cast("binary")


def valid_text_bytes(text: Column | str = "text") -> Column:
    """Like ``text_bytes``, but replace invalid UTF-8 with U+FFFD."""
    return text_bytes(F.make_valid_utf8(text))


def make_batch_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a binary or array column.

    Each slice has at most ``batch_size`` bytes or elements, unless it is a single oversized value.
    A struct column is measured by its first field.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, length in iter_slices(column, batch_size):
                yield function(column.slice(start, length)).cast(arrow_type)
        release_memory()

    return F.arrow_udf(apply_to_slices, spark_type)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, batch_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with up to ``batch_size`` bytes or elements in ``column``."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        *full_batches, pending = (
            batch.slice(*span) for span in iter_slices(batch[column], batch_size)
        )
        yield from full_batches
    if pending is not None:
        yield pending
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, as this worker may idle while others are busy."""
    pa.default_memory_pool().release_unused()


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Lower Spark's Arrow batch limit from 64 MB to 4 MB, unless the session already sets it.

    Both the JVM and Python hold each batch off-heap, and the operators split it up anyway.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * BATCH_BYTES)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from arrays or lists of equal length."""
    return pa.record_batch(fields).to_struct_array()


def make_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, keeping its output rows and ``text`` along with the other input columns.

    All columns except ``doc_id``, ``text`` and ``source`` are temporarily renamed, so the
    transform's result columns cannot overwrite them.
    """
    visible_columns = "doc_id", "text", "source"
    aliases = [
        name if name in visible_columns else temp_column_name()
        for name in documents.columns
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def iter_slices(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` slices of up to ``limit`` bytes or elements, or a single row."""
    column = column.field(0) if pa.types.is_struct(column.type) else column
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(column):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, end - start
        start = end
