"""64-bit FNV-1a over a key's UTF-8 bytes, and shard numbers derived from it.

Shard numbers appear in file names and must be stable across engines, so the hash
is the standard FNV-1a-64 (offset basis 14695981039346656037, prime 1099511628211,
xor then multiply per byte, modulo 2^64), taken as unsigned and reduced modulo the
shard count.

Spark has no built-in FNV and ANSI arithmetic refuses 64-bit wrap-around, so the
hash runs as an Arrow-batched UDF: it reads the Arrow string buffer directly and
walks byte positions with NumPy ``uint64`` arithmetic, doing work proportional to
the total key bytes in the batch.  Everything around it (modulo, hex formatting)
stays in JVM expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard FNV-1a 64-bit parameters.
FNV64_OFFSET = 14695981039346656037
FNV64_PRIME = 1099511628211
DEFAULT_SHARDS = 32


def fnv1a64(key: str | bytes) -> int:
    """Unsigned 64-bit FNV-1a of a key (str is hashed as UTF-8); for single keys on the driver."""
    data = key.encode("utf-8") if isinstance(key, str) else key
    h = FNV64_OFFSET
    for b in data:
        h = ((h ^ b) * FNV64_PRIME) & 0xFFFFFFFFFFFFFFFF
    return h


def shard_for_key(key: str, shards: int = DEFAULT_SHARDS) -> int:
    return fnv1a64(key) % shards


def fnv1a64_arrow(values: pa.Array) -> pa.Array:
    """Vectorized FNV-1a-64 of an Arrow string array, returned as signed int64 bits."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_string())
    n = len(values)
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[
        values.offset : values.offset + n + 1
    ]
    data_buf = values.buffers()[2]
    data = (
        np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    )
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    h = np.full(n, FNV64_OFFSET, dtype=np.uint64)
    if n and lengths.max(initial=0) > 0:
        # Visit rows longest first so position j touches only rows longer than j.
        order = np.argsort(-lengths, kind="stable")
        sorted_len = lengths[order]
        prime = np.uint64(FNV64_PRIME)
        for j in range(int(sorted_len[0])):
            active = int(np.searchsorted(-sorted_len, -j, side="left"))
            idx = order[:active]
            h[idx] = (h[idx] ^ data[starts[idx] + j].astype(np.uint64)) * prime
    mask = values.is_null()
    return pa.array(h.view(np.int64), type=pa.int64(), mask=mask.to_numpy(zero_copy_only=False))


@F.arrow_udf(T.LongType())
def _fnv1a64_udf(values: pa.Array) -> pa.Array:
    return fnv1a64_arrow(values)


def fnv1a64_col(key: Column | str) -> Column:
    """FNV-1a-64 of a string column as a bigint holding the unsigned hash's bits."""
    return _fnv1a64_udf(F.col(key) if isinstance(key, str) else key)


def unsigned_mod(bits: Column, n: int) -> Column:
    """``bits`` read as an unsigned 64-bit integer, modulo ``n``, as int."""
    if n <= 0:
        raise ValueError("shard count must be positive")
    if n & (n - 1) == 0:
        return (bits.bitwiseAND(F.lit(n - 1).cast("long"))).cast("int")
    half = F.shiftrightunsigned(bits, 1) % F.lit(n).cast("long")
    low = bits.bitwiseAND(F.lit(1).cast("long"))
    return ((half * 2 + low) % F.lit(n).cast("long")).cast("int")


def hash_hex(bits: Column) -> Column:
    """The 64 hash bits as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def shard_col(key: Column | str, n: int = DEFAULT_SHARDS) -> Column:
    """Shard number of a key column: FNV-1a-64 of its UTF-8 bytes, unsigned, modulo n."""
    return unsigned_mod(fnv1a64_col(key), n)
