"""A blocked Bloom filter as a Spark table: one row per 256-bit block, probed by a broadcast join.

Each key's 64-bit hash names one block and one bit in each of the block's four words. A probe
therefore touches one row. The table never has more than ``blocks`` rows, whatever the number of
keys, so it can always be broadcast; more keys only raise the share of false positives, which
callers remove with an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 16
WORDS = 4


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    place = F.shiftrightunsigned(key, 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def build_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter over the 64-bit hashes in column ``key``: ``block`` and four words of 64 bits."""
    column = F.col(key)
    bits = keys.where(column.isNotNull()).select(
        _block(column, blocks).alias("block"), *[_bit(column, i).alias(f"word{i}") for i in range(WORDS)]
    )
    return bits.groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])


def flag_possible(rows: DataFrame, key: str, block_filter: DataFrame, flag: str, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with boolean ``flag``: false where the filter proves that ``key`` isn't in it."""
    names = {"block": f"_{flag}_block"} | {f"word{i}": f"_{flag}_word{i}" for i in range(WORDS)}
    probe = F.broadcast(block_filter.withColumnsRenamed(names))
    held = [F.col(names[f"word{i}"]).bitwiseAND(_bit(F.col(key), i)) != 0 for i in range(WORDS)]
    hit = held[0] & held[1] & held[2] & held[3]
    joined = rows.join(probe, _block(F.col(key), blocks) == F.col(names["block"]), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(hit, F.lit(False)).alias(flag))
