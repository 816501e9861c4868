"""Training sequences of power-of-two length that never cross documents.

A document's ids are cut by the binary digits of their number: as many longest pieces
as fit, then one piece for each set bit, longest first.  Each piece is a sequence of its
own, so it needs no padding and no mask between documents.  ``bucket`` names the group
of sequences of equal length from which a training step draws its batch.

Null texts count as empty.  Equal and null keys stay apart as rows of their own.  Other
columns of the input are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.tokenizing import encoded_rows, ship

LONGEST = 4096


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Piece lengths of a document of ``n`` ids; ``longest`` is a power of two."""
    rest = n % longest
    bits = (1 << k for k in range(rest.bit_length() - 1, -1, -1))
    return [longest] * (n // longest) + [b for b in bits if rest & b]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    longest: int = LONGEST,
    keep_encoder: bool = True,
) -> DataFrame:
    """One row per piece: key, start, length, doc_tokens, bucket, sequence_id, offset, ids.

    ``sequence_id`` is unique within one result; write the result before reading it twice.
    Without ``keep_encoder`` workers take less memory and free the tokenizer's after each task,
    for jobs that go on with other work.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = ship(docs.sparkSession, tokenizer_file)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, encoded in encoded_rows(batches, definition.value, end_id, keep_encoder):
            rows = []
            for k, ids in zip(keys, encoded):
                start, n = 0, len(ids) // 4
                for length in binary_lengths(n, longest):
                    rows.append((k, start, length, n, ids[4 * start : 4 * (start + length)]))
                    start += length
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=["key", "start", "length", "doc_tokens", "ids"]
            )

    found = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        pieces, "key long, start long, length long, doc_tokens long, ids binary"
    )
    return found.select(
        "key",
        "start",
        "length",
        "doc_tokens",
        F.log2("length").cast("int").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences with one folder per length, for loaders that draw equal lengths."""
    pieces.write.partitionBy("bucket").parquet(path)
