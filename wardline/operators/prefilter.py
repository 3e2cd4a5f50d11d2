"""Joins of large rows with few keys that move only the rows that may match.

Each key sets one of ``SLOTS`` bits. These are at most ``SLOTS / 64`` numbers, however many keys there are, so every
task can have them and pass over most rows without a match before a join shuffles the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SLOTS = 1 << 25


def _slot(key: Column) -> tuple[Column, Column]:
    """The number that holds a key's bit, and the place of the bit in it."""
    slot = F.xxhash64(key.cast("long")).bitwiseAND(F.lit(SLOTS - 1))
    return F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")


def _join(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    number, place = _slot(keys[key])
    bits = keys.select(number.alias("number"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("bit"))
    bits = F.broadcast(bits.groupBy("number").agg(F.bit_or("bit").alias("bits")))
    number, place = _slot(rows[key])
    is_set = F.call_function("shiftrightunsigned", bits["bits"], place).bitwiseAND(F.lit(1)) == 1
    return rows.join(bits, (number == bits["number"]) & is_set, how)


def may_match(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """All rows whose ``key`` is in ``keys``, and few others. ``keys`` is read once more by the join that follows."""
    return _join(rows, key, keys, "left_semi")


def without(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``; only those that may be are shuffled."""
    return _join(rows, key, keys, "left_anti").union(may_match(rows, key, keys).join(keys, key, "left_anti").select(*rows.columns))
