"""Column functions on hand-built rows, including odd and edge-case values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import clean_amount, value_kind
from ledgerlake.functions.dates import filing_route_date, half_of, normalize_date, recent_halves
from ledgerlake.functions.ids import canonical_number, digits_key, padded_number
from ledgerlake.functions.sic import pack_sic, sic_division, sic_section


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


ID_CASES = [
    # input, digits key, canonical, padded
    ("00088092", "88092", "00088092", "00088092"),
    ("88092", "88092", None, "00088092"),
    ("123456", "123456", "00123456", "00123456"),
    ("sc123456", "123456", "SC123456", "sc123456"),
    ("No. 01234567", "1234567", "01234567", "No. 01234567"),
    ("123456789", "123456789", None, "123456789"),
    ("00000000", None, "00000000", "00000000"),
    ("SC 123456", "123456", "00123456", "SC 123456"),
    ("04512345\t", "4512345", "04512345", "04512345"),
    ("", None, None, None),
    (None, None, None, None),
]


def test_id_forms(spark):
    values = [c[0] for c in ID_CASES]
    assert one_column(spark, values, digits_key) == [c[1] for c in ID_CASES]
    assert one_column(spark, values, canonical_number) == [c[2] for c in ID_CASES]
    assert one_column(spark, values, padded_number) == [c[3] for c in ID_CASES]


AMOUNT_CASES = [
    ("1,234.50", 1234.5, "numeric"),
    ("£1,234.50", 1234.5, "text"),
    ("(1,234)", -1234.0, "text"),
    ("(-5)", 5.0, "text"),
    ("£(5)", 5.0, "text"),
    ("1e3", 13.0, "numeric"),
    ("-", None, "text"),
    ("5-", None, "text"),
    ("1.2.3", None, "text"),
    ("", None, "text"),
    ("  12 345 ", 12345.0, "numeric"),
    ("nan", None, "numeric"),
    ("-Infinity", None, "numeric"),
    ("1_000", 1000.0, "numeric"),
    ("1__0", 10.0, "text"),
]


def test_amounts_and_kinds(spark):
    values = [c[0] for c in AMOUNT_CASES]
    assert one_column(spark, values, clean_amount) == [c[1] for c in AMOUNT_CASES]
    assert one_column(spark, values, value_kind) == [c[2] for c in AMOUNT_CASES]


DATE_CASES = [
    ("31 March 2024", dt.date(2024, 3, 31)),
    ("03/04/2020", dt.date(2020, 4, 3)),
    ("31/02/2020", None),
    ("31.3.24", dt.date(2024, 3, 31)),
    ("31.3.2024", dt.date(2024, 3, 31)),
    ("31 Mar 2024", dt.date(2024, 3, 31)),
    ("March 31, 2024", dt.date(2024, 3, 31)),
    ("mar 5, 2024", dt.date(2024, 3, 5)),
    ("2024-3-1", dt.date(2024, 3, 1)),
    (" 2024-03-01\t", dt.date(2024, 3, 1)),
    ("n/a", None),
    ("", None),
    ("31 Sept 2024", None),
    ("29/02/2023", None),
]


def test_normalize_dates(spark):
    assert one_column(spark, [c[0] for c in DATE_CASES], normalize_date) == [c[1] for c in DATE_CASES]


def test_route_half_parses_each_candidate_on_its_own(spark):
    rows = [
        ("2024-06-30", None, "H1", 2024),
        ("2024-07-01", None, "H2", 2024),
        ("not a date", "31 December 2023", "H2", 2023),
        (None, "n/a", "H1", 2025),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "bsd string, pe string")
    d = filing_route_date(F.col("bsd"), F.col("pe"), F.lit(dt.date(2025, 3, 1)))
    got = df.select(F.year(d), half_of(d)).collect()
    assert [(r[0], r[1]) for r in got] == [(r[3], r[2]) for r in rows]


def test_recent_halves():
    assert recent_halves("2025-03-01") == [(2025, "H1"), (2024, "H2"), (2024, "H1"), (2023, "H2")]
    assert recent_halves("2025-07-01")[0] == (2025, "H2")


SIC_CASES = [
    ("01110", 1, "A"),
    ("35110", 35, "D"),
    ("62020 - IT", 62, "J"),
    ("04000", 4, None),
    ("None Supplied", None, None),
    ("4000", 40, None),
    (" 10710 ", 10, "C"),
    ("99", 0, None),
]


def test_sic_sections(spark):
    values = [c[0] for c in SIC_CASES]
    assert one_column(spark, values, sic_division) == [c[1] for c in SIC_CASES]
    assert one_column(spark, values, sic_section) == [c[2] for c in SIC_CASES]


@pytest.mark.parametrize(
    "cols,expected",
    [
        ((" 62020 - IT ", "", None, "62020 - IT"), ["62020 - IT", "62020 - IT"]),
        (("None Supplied", None, None, None), ["None Supplied"]),
        (("", " ", None, " "), None),
    ],
)
def test_pack_sic(spark, cols, expected):
    df = spark.createDataFrame([cols], "a string, b string, c string, d string")
    assert df.select(pack_sic("a", "b", "c", "d")).first()[0] == expected
