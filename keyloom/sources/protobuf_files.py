"""Protobuf record lists and maps: writing part files and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.protobuf import decode_record_col, encode_record, iter_entries, list_element, map_entry, map_item
from keyloom.operators.sharding import with_shard
from keyloom.schema import INT_FIELDS, RECORD_FIELDS
from keyloom.sinks import binary_parts

ELEMENTS_AT_ONCE = 5_000


def write_list(
    records: DataFrame, path: str, parts: int | None = None, most_bytes: int = binary_parts.MOST_BYTES
) -> list:
    """Write records (nine fields + position) as an ``OrgList`` split over ordered parts.

    Each part is a contiguous range of positions, so reading parts in name order
    and elements in file order restores the list.
    """
    encoded = records.select("position", encode_record().alias("_p"))
    elements = encoded.select("position", list_element(F.col("_p")).alias("data"))
    ranged = elements.repartitionByRange(*([parts] if parts else []), "position").sortWithinPartitions("position")
    return binary_parts.write_parts(ranged, path, most_bytes=most_bytes)


def write_map(keyed: DataFrame, path: str, parts: int | None = None) -> list:
    """Write one record per key as an ``OrgMap``; each key lands in exactly one part."""
    encoded = keyed.select("org", encode_record().alias("_p"))
    entries = encoded.select("org", map_entry(F.col("org"), F.col("_p")).alias("data"))
    ranged = entries.repartitionByRange(*([parts] if parts else []), "org").sortWithinPartitions("org")
    return binary_parts.write_parts(ranged, path)


def shard_file(path: str, shard: int) -> str:
    return f"{path}/Org{shard}.pro"


def fetch_from_shard_files(spark: SparkSession, path: str, keys: DataFrame, n: int = 32) -> DataFrame:
    """The last record of each distinct key in the shard files, misses included.

    Only files that a key hashes to are opened; one that is missing or damaged fails the job.
    Returns org, shard, found, position (in the file, from 0) and the other fields.
    """
    wanted = with_shard(keys.select(F.coalesce("org", F.lit("")).alias("org")).distinct(), n)
    # No more numbers than there are files.
    touched = sorted(r.shard for r in wanted.select("shard").distinct().collect())
    others = [f for f in RECORD_FIELDS if f != "org"]
    if not touched:
        empty = ", ".join(f"{f} {'int' if f in INT_FIELDS else 'string'}" for f in others)
        return spark.createDataFrame([], f"org string, shard int, found boolean, position long, {empty}")
    elements = read_elements(spark, [shard_file(path, s) for s in touched])
    stored = elements.select("element", decode_record_col("payload").alias("d"))
    sound = F.when(F.col("d.ok"), F.col("d.org")).otherwise(F.raise_error(F.lit("a shard file holds a damaged record")))
    last = stored.groupBy(sound.alias("org")).agg(
        F.max(F.struct("element", *[F.col(f"d.{f}").alias(f) for f in others])).alias("r")
    )
    found = wanted.join(last, "org", "left")
    return found.select(
        "org", "shard", F.col("r").isNotNull().alias("found"), F.col("r.element").alias("position"), *[F.col(f"r.{f}") for f in others]
    )


def write_shard_files(records: DataFrame, path: str, n: int = 32) -> list:
    """Write ``Org<n>.pro`` for every shard, empty shards included, records in seq order."""
    encoded = records.select("shard", "seq", encode_record().alias("_p"))
    elements = encoded.select("shard", "seq", list_element(F.col("_p")).alias("data"))
    routed = elements.repartitionById(n, F.col("shard")).sortWithinPartitions("seq")
    return binary_parts.write_parts(routed, path, pattern="Org{part}.pro", most_bytes=None)


ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("element", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
_ELEMENT_ARROW = pa.schema(
    [
        pa.field("file_name", pa.string()),
        pa.field("element", pa.int64()),
        pa.field("key", pa.string()),
        pa.field("payload", pa.binary()),
    ]
)


def _split_files(batches: Iterator[pa.RecordBatch], as_map: bool) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch.column("path").to_pylist()):
        with binary_parts.open_part(name) as part:
            entries, first = iter_entries(part.read), 0
            while some := list(islice(entries, ELEMENTS_AT_ONCE)):
                keys, payloads = zip(*map(map_item, some)) if as_map else ([None] * len(some), some)
                cols = [[name] * len(some), range(first, first + len(some)), keys, payloads]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(cols, _ELEMENT_ARROW)], schema=_ELEMENT_ARROW
                )
                first += len(some)


def read_elements(spark: SparkSession, path: str | list[str], as_map: bool = False) -> DataFrame:
    """Of a folder's ``.pro`` files or of listed files, (file_name, element, key, payload) of every list element or map entry.

    A file that is not a valid list or map fails the job.  Spark lists the files and deals them
    to tasks, which read them piece by piece, so a file may be larger than a task's memory.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pro").load(path)
    return files.select("path").mapInArrow(lambda it: _split_files(it, as_map), ELEMENT_SCHEMA)
