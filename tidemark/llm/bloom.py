"""Blocked Bloom filters as small tables.

A filter is a table of blocks of 1024 bits: ``block`` and ``bits``, sixteen
longs.  All bits of a key lie in one block, so a lookup is one hash join on
``block`` and needs no other data.  A filter has at most ``blocks`` rows of
about 170 bytes, which bounds what a broadcast of it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest filter: 2^20 blocks, about 180 MB as a table.  A filter that is
#: too small for its keys lets more rows through; no result depends on it.
MAX_BLOCKS = 1 << 20


def blocks_for(keys: int, bits_per_key: int = 16) -> int:
    """Blocks for so many keys, a power of two up to ``MAX_BLOCKS``."""
    blocks = 1
    while blocks * 1024 < keys * bits_per_key and blocks < MAX_BLOCKS:
        blocks *= 2
    return blocks


def block(key_hash: Column, blocks: int) -> Column:
    return F.pmod(F.shiftright(key_hash, 40), F.lit(blocks))


def positions(key_hash: Column, count: int) -> list[Column]:
    """Up to four bit positions of a key within its block."""
    return [F.shiftrightunsigned(key_hash, 10 * i).bitwiseAND(F.lit(1023)) for i in range(count)]


def build(bits: DataFrame) -> DataFrame:
    """Filter from rows of ``block`` and ``position``."""
    word = F.shiftright("position", 6)
    mask = F.expr("shiftleft(1L, cast(position & 63 AS int))")
    words = [F.coalesce(F.bit_or(F.when(word == i, mask)), F.lit(0).cast("long")) for i in range(16)]
    return bits.groupBy("block").agg(F.array(*words).alias("bits"))


def contains(bits: Column, key_hash: Column, count: int) -> Column:
    """Whether the joined block holds all bits of the key."""
    found = F.lit(True)
    for position in positions(key_hash, count):
        word = F.get(bits, F.shiftright(position, 6).cast("int"))
        # the bit is moved to the lowest place, as shifts by a column need SQL's function
        moved = F.call_function("shiftrightunsigned", word, position.bitwiseAND(F.lit(63)).cast("int"))
        found = found & (moved.bitwiseAND(F.lit(1)) == 1)
    return F.coalesce(found, F.lit(False))
