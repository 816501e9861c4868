"""Token ids stored as compressed bit or byte planes.

Documents are written in ascending key order.  A chunk holds whole documents; its ids
are cut into blocks of fixed size, each block is transposed so that equal bytes (or
bits) of all its ids lie together, and every plane is compressed by itself with
zstandard.  High planes are nearly constant, so they shrink to almost nothing.

The chunks are rows of a Parquet folder, which gives atomic commits, retried tasks and
any file system that Spark can write.  Beside its planes each row holds the chunk's
index: part, chunk number, first id, document keys and document lengths.  Readers that
want some documents or positions skip the other chunks by these columns.

Null texts count as empty.  Rows with an equal or null key are kept; null comes first.
An empty table gives an empty folder.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tokenizing import encoded_rows, ship

BLOCK_IDS = 65_536
CHUNK_SCHEMA = (
    "part int, chunk long, first_id long, n_ids long, keys array<long>, lengths array<long>, "
    "block_ids int, bits boolean, width int, planes array<binary>"
)
CHUNK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("chunk", pa.int64()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("keys", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("block_ids", pa.int32()),
        ("bits", pa.bool_()),
        ("width", pa.int32()),
        ("planes", pa.list_(pa.binary())),
    ]
)


def to_planes(ids: np.ndarray, bits: bool, width: int) -> list[bytes]:
    """The ``width`` low planes of one block, lowest first."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [octets[:, k].tobytes() for k in range(width)]
    return [np.packbits(octets[:, k // 8] >> (k % 8) & 1).tobytes() for k in range(width)]


def from_planes(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    octets = np.zeros((n, 4), dtype=np.uint8)
    for k, plane in enumerate(planes):
        raw = np.frombuffer(plane, dtype=np.uint8)
        if bits:
            octets[:, k // 8] |= np.unpackbits(raw, count=n) << (k % 8)
        else:
            octets[:, k] = raw
    return octets.reshape(-1).view("<u4")


def pack_chunk(ids: np.ndarray, bits: bool, block_ids: int, compress) -> tuple[int, list[bytes]]:
    """(planes per block, compressed planes of all blocks in order)."""
    top = int(ids.max(initial=0)).bit_length()
    width = max(1, top if bits else -(-top // 8))
    blocks = (ids[i : i + block_ids] for i in range(0, len(ids), block_ids))
    return width, [compress(p) for block in blocks for p in to_planes(block, bits, width)]


def unpack_chunk(planes: list[bytes], n: int, width: int, bits: bool, block_ids: int, decompress) -> np.ndarray:
    blocks = [
        from_planes([decompress(p) for p in planes[k : k + width]], min(block_ids, n - k // width * block_ids), bits)
        for k in range(0, len(planes), width)
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_ids(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    bits: bool = False,
    block_ids: int = BLOCK_IDS,
    level: int = 3,
) -> None:
    """Encode every text and write the ids below ``path`` in ascending key order."""
    definition = ship(docs.sparkSession, tokenizer_file)

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=level).compress
        part, number, first = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        held: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            width, planes = pack_chunk(ids, bits, block_ids, compress)
            row = (part, number, first, len(ids), keys, [len(b) // 4 for b in held], block_ids, bits, width, planes)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, CHUNK_ARROW)], schema=CHUNK_ARROW)

        for some_keys, some_ids in encoded_rows(batches, definition.value, end_id):
            for k, ids in zip(some_keys, some_ids):
                keys.append(k)
                held.append(ids)
                size += len(ids) // 4
                if size >= block_ids:
                    yield flush()
                    number, first, size = number + 1, first + size, 0
                    keys, held = [], []
        if keys:
            yield flush()

    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
    )
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the folder: key, start, n_tokens and its ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.  Each chunk is decoded by itself, so nothing is shuffled.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = unpack_chunk(row["planes"], row["n_ids"], row["width"], row["bits"], row["block_ids"], decompress)
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - np.asarray(row["lengths"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["keys"], pa.int64()),
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(starts + row["first_id"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["key", "part", "in_part", "n_tokens", "ids"],
                )

    rows = chunks.mapInArrow(documents, "key long, part int, in_part long, n_tokens long, ids binary")
    # One row per written file part: small whatever the corpus holds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    offsets = parts.select("part", F.coalesce(F.sum("ids_in_part").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "key", (F.col("in_part") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
