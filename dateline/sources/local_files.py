"""Writer for large numbers of small text files on a local or mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
it creates there. For small files, this overhead far exceeds the write time.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_files(lines_df: DataFrame, staging_dir: str, header: str) -> None:
    """Write each ``line`` to its ``file`` in a new staging directory, ordered by ``line_no``.

    Files are renamed atomically once complete, so task retries cannot duplicate or truncate output.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            target_path = Path(staging_dir, file_name)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
            with temp_path.open("xb") as stream:
                stream.write(f"{header}\n".encode())
                stream.writelines(line + b"\n" for _, line in file_rows)
            temp_path.replace(target_path)
        yield from ()

    sorted_df = lines_df.repartition("file").sortWithinPartitions("file", "line_no")
    encoded_df = sorted_df.select("file", F.col("line").cast("binary"))
    encoded_df.mapInArrow(write_partition, "file string").collect()
