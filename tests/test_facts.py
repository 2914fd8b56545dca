"""Round trips for fact extraction: render known values as iXBRL, extract them back.

All documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.operators import facts as X
from ledgerlake.operators.ixbrl import scan_facts
from ledgerlake.sources.documents import expand_archives

DOC_MAIN = (
    "\ufeff<?xml version='1.0' encoding='UTF-8'?>"
    "<html xmlns:ix='urn:i'><body>"
    "<ix:nonNumeric name='bus:UKCompaniesHouseRegisteredNumber' contextRef='c1'>No. 01234567</ix:nonNumeric>"
    "<ix:nonNumeric name='bus:EntityCurrentLegalRegisteredName'>ACME &amp; SONS Ltd</ix:nonNumeric>"
    "<ix:nonNumeric name='bus:BalanceSheetDate'>31 March 2024</ix:nonNumeric>"
    "<IX:NONFRACTION NAME='core:Debtors' contextRef='py' unitRef='GBP'>9</IX:NONFRACTION>"
    "<ix:nonFraction name='core:Debtors' contextRef='cy' unitRef='GBP' sign='-' scale='3'><span>1</span>,234</ix:nonFraction>"
    "<ix:nonNumeric name='core:Debtors'>text first? no</ix:nonNumeric>"
    "<ix:nonFraction name='core:CurrentAssets'>  </ix:nonFraction>"
    "<ix:nonFraction name='ns5:CurrentAssets'>5</ix:nonFraction>"
    "<ix:nonFraction concept='core:CashBankOnHand'>(2,000)</ix:nonFraction>"
    "<ix:nonFraction>77</ix:nonFraction>"
    "<ix:nonNumeric x:name='bus:Other'> a <b>b</b>\n c </ix:nonNumeric>"
    "<ix:nonNumeric name='outer'>x<ix:nonFraction name='inner'>4</ix:nonFraction>y</ix:nonNumeric>"
    "</body></html>"
).encode("utf-8")

DOC_TRUNCATED = (
    b"<html><ix:nonFraction name='core:Debtors'>10</ix:nonFraction>"
    b"<ix:nonFraction name='core:CurrentAssets'>2\xa3"
)


def test_scanner_reads_names_text_and_attributes():
    facts = scan_facts(DOC_MAIN)
    by_pos = {f[0]: f for f in facts if f[0] is not None}
    assert by_pos[0][3] == "bus:UKCompaniesHouseRegisteredNumber" and by_pos[0][5] == "No. 01234567"
    assert by_pos[1][5] == "ACME & SONS Ltd"
    assert by_pos[3][2] == "nonFraction" and by_pos[3][7] == "py"
    assert by_pos[4][5] == "1,234" and by_pos[4][9] == "-" and by_pos[4][10] == "3"
    assert by_pos[8][3] == "core:CashBankOnHand"
    concepts = [f[3] for f in facts]
    assert None in concepts  # the x:name fact is profiled but not extracted
    profiled = [f for f in facts if f[3] is None]
    assert profiled[0][4] == "bus:Other" and profiled[0][5] == "abc" and profiled[0][6] == "a b\n c"
    nested = {f[3]: f for f in facts if f[3] in ("outer", "inner")}
    assert nested["outer"][5] == "x4y" and nested["inner"][5] == "4"
    assert all(f[3] != "77" for f in facts)


def test_truncated_document_keeps_closed_facts():
    facts = scan_facts(DOC_TRUNCATED)
    assert facts[0][3] == "core:Debtors" and facts[0][5] == "10"
    assert all(f[3] in ("core:Debtors", "core:CurrentAssets") for f in facts)


def _rows():
    landed = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    return [
        (1, "Accounts_Bulk_Data-2024-05-01.zip", "a/A.HTML", "2024-05-01", landed, DOC_MAIN),
        (1, "Accounts_Bulk_Data-2024-05-01.zip", "a/A.HTML", "2024-05-01", landed, DOC_MAIN),
        (2, "Accounts_Bulk_Data-2024-05-01.zip", "inner.zip::b.xhtml", "2024-05-01", landed, DOC_TRUNCATED),
        (3, "Accounts_Bulk_Data-2024-05-01.zip", "c.xml", "2024-05-01", landed, DOC_MAIN),
        (4, "Accounts_Bulk_Data-2024-05-01.zip", "d.htm", "2024-05-01", landed, b"<html>no facts</html>"),
        (
            5,
            "Accounts_Monthly_Data-JanuaryToDecember2009.zip",
            "Accounts_Bulk_Data-2009-03-05.zip::e.html",
            "2009-03-05",
            landed,
            DOC_MAIN,
        ),
    ]


def test_fused_fields_equal_long_form(spark, sf01):
    from ledgerlake.plans.document_reports import parsed_ingestible

    parsed = parsed_ingestible(spark, sf01).cache()
    fused = X.resolve_fields(parsed.select("seq", "facts"))
    fields = list(X.concept_map())
    long_from_fused = fused.select(
        "seq",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f"_f_{f}.concept").alias("concept"), F.col(f"_f_{f}.text").alias("text"))
                    for f in fields
                ]
            )
        ).alias("x"),
    ).select("seq", "x.*").filter(F.col("concept").isNotNull())
    long_form = X.resolve_concepts(X.first_fact(X.extract_facts(parsed)), X.concept_map_frame(spark))
    a = sorted(tuple(r) for r in long_from_fused.collect())
    b = sorted(tuple(r) for r in long_form.select("seq", "field", "concept", "text").collect())
    assert a == b and len(a) > 0
    parsed.unpersist()


def test_marked_sections():
    page = (
        b"<html><![foo[ x ]]><ix:nonNumeric name='a:B'>one <![CDATA[ & two ]]></ix:nonNumeric>"
        b"<ix:nonFraction name='a:C'>3</ix:nonFraction></html>"
    )
    assert [(f[3], f[5]) for f in scan_facts(page)] == [("a:B", "one& two"), ("a:C", "3")]


def test_a_large_batch_gives_its_facts_in_small_runs():
    contents = [DOC_MAIN + b" " * (i % 5 * 100_000) for i in range(40)] + [None, b""]
    batch = pa.RecordBatch.from_pydict({"seq": list(range(42)), "content": pa.array(contents, pa.binary())})
    runs = list(X._scan_batches(["seq"])(iter([batch])))
    assert max(run.num_rows for run in runs) < 20
    rows = [row for run in runs for row in run.to_pylist()]
    assert [row["seq"] for row in rows] == list(range(42))
    assert [tuple(fact.values()) for fact in rows[39]["facts"]] == scan_facts(DOC_MAIN)
    assert [row["error"] is None for row in rows] == [True] * 40 + [False, True]
