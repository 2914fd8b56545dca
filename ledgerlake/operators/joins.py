"""Skew-safe equi-join of a large table with a one-row-per-key lookup.

One company can hold a large share of all filings. A plain shuffle join
sends every row of that key to one task. Here keys holding more than
``1 / max_hot_keys`` of the rows are "hot": their large-side rows are
spread over ``salts`` buckets by a hash of a row column, and the lookup row
of each hot key is copied once per bucket. Cold keys join unchanged.

At most ``max_hot_keys`` keys can pass that threshold, so the hot list is
bounded by construction; it is fetched once (two key-only aggregations) and
applied as a literal ``isin`` filter, not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, max_hot_keys: int = 64) -> list:
    """Keys holding more than ``1 / max_hot_keys`` of the non-null-key rows."""
    keys = big.select(key).filter(F.col(key).isNotNull())
    total = keys.count()
    if total == 0:
        return []
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.filter(F.col("_n") * max_hot_keys > F.lit(total)).select(key).collect()]


def salted_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    salts: int = 32,
    max_hot_keys: int = 64,
) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``key``) without a hot-key task.

    ``spread_by`` is a column of ``big`` whose hash spreads a hot key's rows.
    With no hot key this is a plain equi-join (AQE may still broadcast a
    small lookup at run time or split a skewed partition).
    """
    hot = hot_keys(big, key, max_hot_keys)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    big_s = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    lookup_s = lookup.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    )
    return big_s.join(lookup_s, [key, "_salt"], how).drop("_salt")


def split_lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner", max_hot_keys: int = 64) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``key``), moving no row of a hot key.

    The lookup rows of hot keys, at most ``max_hot_keys``, are broadcast to
    where those rows are; all others are joined by a shuffle. ``big`` is read
    once for each.
    """
    hot = hot_keys(big, key, max_hot_keys)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    few = F.broadcast(lookup.filter(F.col(key).isin(hot)))
    return big.filter(is_hot).join(few, key, how).unionByName(big.filter(~is_hot).join(lookup, key, how))
