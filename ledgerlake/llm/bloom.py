"""Bloom filters as plain column expressions."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Level(NamedTuple):
    """One Bloom filter: its bits in words of 64, and how keys are hashed into it."""

    words: list[int]
    bits: int
    hashes: int
    seed: int


def contains(key: Column, level: Level) -> Column:
    """Whether the level may hold the key: always true for its own keys."""
    words = F.from_json(F.lit(json.dumps(level.words)), "array<bigint>")
    return _all_set(words, _places(key, level.bits, level.hashes, level.seed))


def _all_set(words: Column, places: list[Column]) -> Column:
    hit = F.lit(True)
    for place in places:
        hit = hit & (F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1)
    return hit


def _places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def keep_possible(rows: DataFrame, keys: DataFrame, key: str, bits_per_key: float, max_bits: int) -> DataFrame:
    """The rows whose ``key`` is among the ``keys``, and few others.

    The filter is a broadcast row, so neither the query plan nor Python on the
    driver holds its bits.
    """
    bits = max(64, min(max_bits, 64 * math.ceil(keys.count() * bits_per_key / 64)))
    hashes = max(1, round(bits_per_key * math.log(2)))
    places = keys.select(F.explode(F.array(*_places(F.col(key), bits, hashes, 0))).alias("place"))
    value = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    filled = places.select(F.shiftright("place", 6).alias("word"), value.alias("value"))
    every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("value"))
    words = filled.unionByName(every).groupBy("word").agg(F.bit_or("value").alias("value"))
    words = words.agg(F.sort_array(F.collect_list(F.struct("word", "value")))["value"].alias("_words"))
    return rows.join(F.broadcast(words), _all_set(F.col("_words"), _places(F.col(key), bits, hashes, 0)), "left_semi")


def bloom_level(keys: DataFrame, key: str, count: int, bits_per_key: float, seed: int = 0, max_bits: int = 1 << 62) -> Level:
    """Filter over a column of ``count`` keys; Spark sets the bits, and the driver gets only the filled words.

    With ``max_bits`` a filter for very many keys lets more others pass.
    """
    bits = max(64, min(max_bits, 64 * math.ceil(count * bits_per_key / 64)))
    hashes = max(1, round(bits_per_key * math.log(2)))
    places = keys.select(F.explode(F.array(*_places(F.col(key), bits, hashes, seed))).alias("place"))
    words = [0] * (bits // 64)
    filled = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))).alias("value"))
    for row in filled.collect():
        words[row["word"]] = row["value"]
    return Level(words, bits, hashes, seed)
