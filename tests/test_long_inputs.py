"""Numbering over many partitions, and values far longer than usual."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions.amounts import value_kind
from ledgerlake.operators.enrich import position_in_order


def test_every_row_has_one_position(spark):
    wide = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), *(F.sha2(F.concat("id", F.lit(i)), 512).alias(f"c{i}") for i in range(3)))
    found = position_in_order(wide, "id").agg(F.count(F.lit(1)), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (400_000, 400_000, 1, 400_000)


def test_a_long_number_is_numeric(spark):
    rows = spark.createDataFrame([("7" * 100_000,), ("1_0.5e3",), ("1__0",), ("(5)",)], "v string")
    assert [r[0] for r in rows.select(value_kind("v")).collect()] == ["numeric", "numeric", "text", "text"]
