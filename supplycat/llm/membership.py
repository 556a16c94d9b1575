"""A blocked Bloom filter over 64-bit keys in Spark SQL, of a fixed size that can always be broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 4


def _bits(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key, and its bits within the 64 of that block."""
    spread = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 20 + 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(spread, F.lit(blocks)), bits


def possible_members(rows: DataFrame, key: str, listed: DataFrame, blocks: int = 1 << 16) -> DataFrame:
    """The rows whose ``key`` may be in the column of the same name of ``listed``.

    Never loses a listed key; lets some others through, more the fuller the
    filter is, so an exact join has to follow. The filter has at most
    ``blocks`` rows of 16 bytes, however many keys are listed.
    """
    block, bits = _bits(F.col(key), blocks)
    filled = listed.groupBy(block.alias("filter_block")).agg(F.bit_or(bits).alias("filter_filled"))
    held = rows.select(F.struct("*").alias("row"), F.col(key)).select("row", block.alias("filter_block"), bits.alias("filter_bits"))
    hits = held.join(F.broadcast(filled), "filter_block").filter(F.col("filter_filled").bitwiseAND(F.col("filter_bits")) == F.col("filter_bits"))
    return hits.select("row.*")
