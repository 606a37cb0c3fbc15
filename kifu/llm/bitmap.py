"""A small bitmap of key hashes that every task holds, to pass over most rows before a join.

Rows whose key is in the set always pass. Others pass only by chance, so the join that
follows still decides; it just has far fewer rows to move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kifu.llm.common import saved

#: Bits for each key, and the most bits there are, whatever the number of keys: 32 MB.
BITS_A_KEY, MOST_BITS = 32, 1 << 28
#: Spark's bitmap functions deal bits to blocks of this size.
BLOCK_BITS = 1 << 15


def _bit(key_hash: Column, bits: int) -> Column:
    return F.pmod(key_hash, F.lit(bits)) + 1


def likely_in(rows: DataFrame, row_hash: Column, keys: DataFrame, key_hash: Column) -> DataFrame:
    """The rows whose 64-bit hash may be among those of ``keys``, which is a saved table."""
    bits = BLOCK_BITS
    while bits < min(MOST_BITS, keys.count() * BITS_A_KEY):
        bits *= 2
    at = keys.select(_bit(key_hash, bits).alias("bit"))
    blocks = at.groupBy(F.bitmap_bucket_number("bit").alias("__block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("__bits"))
    blocks = saved(blocks, "key_bits")
    place = F.bitmap_bit_position(_bit(row_hash, bits))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__block", F.bitmap_bucket_number(_bit(row_hash, bits))).join(F.broadcast(blocks), "__block")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("__block", "__bits")
