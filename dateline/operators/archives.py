"""Extract downloaded exports: ZIP archives whose first member contains the event lines."""

import io
import zipfile
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dateline.functions.stamps import stamp_from_file_name
from dateline.operators.files import expand_and_rebalance
from dateline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

OK = "ok"
ABSENT = "absent"
FAILED = "failed"
UNREADABLE = "unreadable"

BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_url", pa.string()),
        ("status", pa.string()),
        ("problem", pa.string()),
        ("file_name", pa.string()),
        ("first_row_idx", pa.int64()),
        ("lines", pa.list_(pa.string())),
    ]
)


def read_archive_blocks(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Decompress ``(archive_url, zip_bytes)`` rows into blocks of non-empty lines.

    Every archive yields a block with ``first_row_idx`` 0. Large archives yield additional blocks,
    so a task never holds a whole decompressed member in memory. A failed download or corrupt
    archive yields only the first block, with ``status`` and ``problem`` set and null ``lines``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for url, content in zip(*batch.columns):
                for block in _iter_blocks(content.as_py(), block_bytes):
                    buffer.append(
                        {"archive_url": url.as_py(), "first_row_idx": 0, **block}
                    )
                    buffer_size += len(url.as_py()) + sum(
                        map(len, block.get("lines", ()))
                    )
                    if buffer_size >= block_bytes:
                        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                        buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)

    projected = archives.select("archive_url", "zip_bytes")
    return projected.mapInArrow(read_partition, from_arrow_schema(_BLOCK_SCHEMA))


def unpack(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per line, with its archive's status.

    An archive with no lines yields a single row with a null ``line``.
    """
    return explode_lines(read_balanced_blocks(archives, block_bytes))


def read_balanced_blocks(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``read_archive_blocks`` and rebalance the blocks of large archives across tasks."""
    return expand_and_rebalance(
        archives, "zip_bytes", lambda df: read_archive_blocks(df, block_bytes)
    )


def explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, in the output schema of ``unpack``."""
    return blocks.select(
        "*", F.posexplode_outer("lines").alias("position", "line")
    ).select(
        "archive_url",
        "file_name",
        stamp_from_file_name(F.col("file_name")).alias("publish_date"),
        (F.col("first_row_idx") + F.coalesce("position", F.lit(0))).alias("row_idx"),
        "line",
        "status",
        "problem",
    )


def numbered_lines(unpacked: DataFrame) -> DataFrame:
    """Return the non-null lines from ``unpack``, each with its member's file name and timestamp."""
    return unpacked.where(F.col("line").isNotNull()).drop("status", "problem")


def archive_statuses(unpacked: DataFrame) -> DataFrame:
    """Return one row per archive from ``unpack``, with its status, any error, and its timestamp."""
    first_rows = unpacked.where(F.col("row_idx") == 0)
    return first_rows.select("archive_url", "status", "problem", "publish_date")


def _iter_blocks(content: bytes | None, block_bytes: int) -> Iterator[dict]:
    if content is None:
        yield {"status": FAILED, "problem": "the download failed"}
        return
    try:
        file_name, stream = _open_verified_first_member(content, block_bytes)
    except MemoryError:
        raise
    except Exception as error:
        # Each ZIP codec raises its own exception types for corrupt data.
        yield {"status": UNREADABLE, "problem": ascii(error)}
        return

    metadata = {"status": OK, "file_name": file_name}
    n_lines = 0
    with stream:
        while block := stream.read(block_bytes) + stream.readline():
            text = block.decode("utf-8", "replace").replace("\r\n", "\n")
            if lines := list(filter(None, text.split("\n"))):
                yield {**metadata, "first_row_idx": n_lines, "lines": lines}
                n_lines += len(lines)
    if n_lines == 0:
        yield {**metadata, "lines": []}


def _open_verified_first_member(
    content: bytes, block_bytes: int
) -> tuple[str, IO[bytes]]:
    """Verify the first member's checksum and return its file name and an open stream.

    The checksum can only be verified by reading to the end. A member is decompressed a second time
    only if it is larger than one block.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    if not archive.infolist():
        raise zipfile.BadZipFile("The archive has no member")
    member = archive.infolist()[0]
    with archive.open(member) as stream:
        first_block, is_single_block = stream.read(block_bytes), True
        while stream.read(block_bytes):
            is_single_block = False
    return member.filename, (
        io.BytesIO(first_block) if is_single_block else archive.open(member)
    )
