"""Bloom filters built and tested with Spark's own functions."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
PROBES = 7
# ``bloom_test`` writes its filter into the query plan, so that has to stay short.
MAX_KEYS = 20_000
# ``marked_likely`` broadcasts 10 bits for each key and some more for the table: about 250 MB for so many.
MAX_BROADCAST_KEYS = 100_000_000
_BLOCK_KEYS, _BLOCK_BITS = 200, 2048


def _probes(key: Column, seed: int, bits: int) -> list[Column]:
    """The places of a key's bits."""
    code = F.xxhash64(F.lit(seed), key)
    one, two = code.bitwiseAND(0x7FFFFFFF), F.shiftrightunsigned(code, 33)
    return [(one + two * k) % bits for k in range(PROBES)]


def bloom_test(keys: DataFrame, number: int, seed: int = 0) -> Callable[[Column], Column]:
    """A test that is true for every ``key`` of the table, and for about 1 % of all others.

    ``number`` is how many keys there are, at most MAX_KEYS. Executors set the
    bits; the driver puts the words together. Filters of different seeds err
    independently.
    """
    if number > MAX_KEYS:
        raise ValueError(f"a filter holds {MAX_KEYS} keys at most, not {number}")
    bits = 64 * math.ceil(max(number, 1) * BITS_PER_KEY / 64)
    places = keys.select(F.explode(F.array(*_probes(F.col("key"), seed, bits))).alias("place"))
    words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    )
    filled = [0] * (bits // 64)
    for word, value in words.toLocalIterator():
        filled[word] = value
    table = F.split(F.lit(",".join(map(str, filled))), ",").cast("array<bigint>")

    def test(key: Column) -> Column:
        bit = [F.getbit(table[F.floor(p / 64).cast("int")], (p % 64).cast("int")) == 1 for p in _probes(key, seed, bits)]
        return reduce(lambda a, b: a & b, bit)

    return test


def marked_likely(rows: DataFrame, column: str, keys: DataFrame, number: int, mark: str) -> DataFrame:
    """``rows`` with a column that is true if ``column`` is a ``key`` of the other table, and for a few per cent of the others.

    The filter is a broadcast table of small blocks, each with the bits of the keys
    that fall into it. More than MAX_BROADCAST_KEYS keys are taken in several parts,
    each with the rows that can only match there.
    """
    parts = math.ceil(number / MAX_BROADCAST_KEYS)
    if parts > 1:
        part = lambda key: F.pmod(F.xxhash64(F.lit(-2), key), F.lit(parts))
        each = [marked_likely(rows.where(part(F.col(column)) == i), column, keys.where(part(F.col("key")) == i), number // parts, mark) for i in range(parts)]
        return reduce(DataFrame.union, each)
    blocks = max(1, number // _BLOCK_KEYS)

    def block(key: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(-1), key), F.lit(blocks)).alias("_block")

    places = keys.select(block(F.col("key")), F.explode(F.array(*_probes(F.col("key"), 0, _BLOCK_BITS)[:4])).alias("place"))
    words = places.groupBy("_block", F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    )
    table = words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words"))
    bit = [
        F.getbit(F.coalesce(F.col("_words")[F.floor(p / 64)], F.lit(0).cast("long")), (p % 64).cast("int")) == 1
        for p in _probes(F.col(column), 0, _BLOCK_BITS)[:4]
    ]
    found = rows.withColumn("_block", block(F.col(column))).join(F.broadcast(table), "_block", "left")
    return found.select(*rows.columns, F.coalesce(F.col("_words").isNotNull() & reduce(lambda a, b: a & b, bit), F.lit(False)).alias(mark))


def likely_in(rows: DataFrame, column: str, keys: DataFrame, number: int) -> DataFrame:
    """The rows whose ``column`` is a ``key`` of the other table, and a few per cent of the others.

    Put before an exact join, it spares most rows the shuffle.
    """
    return marked_likely(rows, column, keys, number, "_likely").where("_likely").select(rows.columns)
