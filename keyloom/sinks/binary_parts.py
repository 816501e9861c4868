"""Binary part files of bounded size written by Spark tasks.

Protobuf list and map files are concatenations of encoded entries, and
concatenated lists are themselves valid lists.  Each task receives its rows of
``data`` bytes already sorted and starts a new file once ``most_bytes`` are
written.  Files are named from the task's partition and their number in it, padded so
that name order is row order, and each gives one summary row.

A file is written under a name of the task attempt's own and moved to its final name
when it is whole, so neither a failed nor a second attempt leaves a damaged part.  Files
go through ``pyarrow.fs``, so any filesystem pyarrow can reach (local, HDFS, S3, GCS)
works the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MOST_BYTES = 64_000_000
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)
_SUMMARY_ARROW = pa.schema(
    [
        pa.field("part", pa.int32()),
        pa.field("file_name", pa.string()),
        pa.field("rows", pa.int64()),
        pa.field("bytes", pa.int64()),
    ]
)


def _filesystem(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def open_part(path: str):
    """A part file opened for reading from its start."""
    fs, own = _filesystem(path)
    return fs.open_input_stream(own)


def _writer(path: str, pattern: str, most_bytes: int | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        part = task.partitionId()
        fs, base = _filesystem(path)
        fs.create_dir(base, recursive=True)
        values = (value for batch in batches for value in batch.column("data").to_pylist() if value is not None)
        value, number = next(values, None), 0
        while number == 0 or value is not None:
            name, rows, size = pattern.format(part=part, number=number), 0, 0
            own = f"{base}/_{name}.{task.taskAttemptId()}"
            with fs.open_output_stream(own) as out:
                while value is not None and (most_bytes is None or size < most_bytes):
                    out.write(value)
                    rows, size = rows + 1, size + len(value)
                    value = next(values, None)
            fs.move(own, f"{base}/{name}")
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file_name": [name], "rows": [rows], "bytes": [size]}, schema=_SUMMARY_ARROW
            )
            number += 1

    return write


def write_parts(
    data: DataFrame, path: str, pattern: str = "part-{part:010d}-{number:010d}.pro", most_bytes: int | None = MOST_BYTES
) -> list:
    """Write the non-null ``data`` values of each partition in order; returns the per-file summaries.

    Without ``most_bytes`` every partition gives exactly one file.
    """
    summaries = data.select("data").mapInArrow(
        _writer(path.rstrip("/"), pattern, most_bytes), SUMMARY_SCHEMA
    )
    return summaries.collect()
