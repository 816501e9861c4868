"""A blocked Bloom filter kept as a table of bitmap blocks.

Each key picks one block of 32,768 bits with one hash and sets ``hashes`` bits in
it with double hashing.  Blocks are built with ``bitmap_construct_agg`` (partial
aggregation per task), so the filter is a table of (block, bitmap) that probes
join on the block id: the filter never has to fit on one machine, and Spark
broadcasts a small one.  A key that was added always answers
true; other keys answer true with a small false-positive rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768


def _positions(key: Column, blocks: int, hashes: int) -> tuple[Column, Column]:
    h1 = F.xxhash64(key, F.lit("block"))
    h2 = F.xxhash64(key, F.lit("bits"))
    block = F.pmod(h1, F.lit(blocks).cast("long"))
    step = F.shiftrightunsigned(h2, 32).bitwiseOR(F.lit(1).cast("long"))
    # 48 bits of the start leave room for all steps in a bigint.
    start = h2.bitwiseAND(F.lit((1 << 48) - 1))
    bits = F.array(
        *[F.pmod(start + F.lit(i).cast("long") * step, F.lit(BLOCK_BITS).cast("long")) for i in range(hashes)]
    )
    return block, bits


def size_for(n_keys: int, bits_per_key: int = 12) -> int:
    return max(1, math.ceil(n_keys * bits_per_key / BLOCK_BITS))


def build(keys: DataFrame, blocks: int, hashes: int = 8) -> DataFrame:
    """(block, bitmap) rows for the distinct keys in column ``org``."""
    block, bits = _positions(F.col("org"), blocks, hashes)
    exploded = keys.select(block.alias("block"), F.explode(bits).alias("bit"))
    return exploded.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def _bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), 1)), 16, 10).cast("int")
    return F.bit_get(byte, (bit % 8).cast("int")) == F.lit(1)


def might_contain(probes: DataFrame, bloom: DataFrame, blocks: int, hashes: int = 8) -> DataFrame:
    """Add ``maybe``: the filter's answer for the probe's ``org``."""
    block, bits = _positions(F.col("org"), blocks, hashes)
    staged = probes.withColumn("_block", block).withColumn("_bits", bits)
    side = bloom.withColumnRenamed("block", "_block")
    joined = staged.join(side, "_block", "left")
    maybe = F.when(F.col("bitmap").isNull(), F.lit(False)).otherwise(
        F.forall("_bits", lambda b: _bit_set(F.col("bitmap"), b))
    )
    return joined.withColumn("maybe", maybe).drop("_block", "_bits", "bitmap")
