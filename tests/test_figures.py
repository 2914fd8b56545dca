"""This year's and last year's amounts, from documents made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerlake.operators import facts as X
from ledgerlake.operators import figures


def document(number: str, day: str, *amounts: str, end: str = "") -> bytes:
    texts = f"<ix:nonNumeric name='bus:UKCompaniesHouseRegisteredNumber'>{number}</ix:nonNumeric><ix:nonNumeric name='bus:BalanceSheetDate'>{day}</ix:nonNumeric>"
    return f"<html><body>{texts}{''.join(amounts)}{end}".encode()


def amount(concept: str, context: str, text: str, more: str = "") -> str:
    return f"<ix:nonFraction name='core:{concept}' contextRef='{context}' {more}>{text}</ix:nonFraction>"


@pytest.fixture(scope="module")
def by_year(spark):
    documents = {
        1: document("01234567", "31 March 2023", amount("Debtors", "cy", "100"), amount("CurrentAssets", "cy", "5")),
        2: document("01234567", "30 March 2023", amount("Debtors", "cy", "1")),
        3: document(
            " 123 4567",
            "31 March 2024",
            amount("Debtors", "py", " "),
            amount("Debtors", "py", "1.2", "scale='2'"),
            amount("Debtors", "cy", "7", "sign='-' scale='x'"),
            amount("CurrentAssets", "py", "5.5"),
            amount("CurrentAssets", "other", "9"),
            end="<ix:nonFraction name='core:CurrentAssets' contextRef='cy'>8",
        ),
        4: b"no facts",
    }
    rows = spark.createDataFrame([*documents.items(), (3, documents[3]), (5, None)], "seq long, content binary")
    return figures.figures_by_year(X.parse_documents(rows)).cache()


def test_years_are_kept_apart(by_year):
    found = {(r["seq"], r["field"]): (r["this_year"], r["last_year"]) for r in by_year.collect()}
    assert found == {
        (1, "debtors"): (100.0, None),
        (1, "current_assets"): (5.0, None),
        (2, "debtors"): (1.0, None),
        (3, "debtors"): (-7.0, 120.0),
        (3, "current_assets"): (None, 5.5),
    }
    assert by_year.count() == 5


def test_restated_figures_compare_with_the_latest_filing_of_the_month(by_year):
    rows = [tuple(r) for r in figures.restated_figures(by_year).collect()]
    assert rows == [("01234567", dt.date(2024, 3, 31), "debtors", 3, 1, 100.0, 120.0, 20.0)]
