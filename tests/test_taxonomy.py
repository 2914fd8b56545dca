"""Namespaces of facts: scopes, spelling, damaged documents, and an XML parser as a second opinion."""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow as pa

from ledgerlake.operators.taxonomy import _count, coverage, scan_namespaces
from ledgerlake.plans.document_reports import extract_facts, ingestible_docs, taxonomy_coverage

PAGE = b"""<html xmlns:ix="ix" xmlns:a="urn:one" xmlns:A='urn:Upper' xmlns="plain"><br>
<ix:nonFraction name="a:X">1</ix:nonFraction><ix:nonFraction name="A:X">1</ix:nonFraction>
<div xmlns:a="urn:two &amp; more"><p><ix:nonNumeric name="a:X">t<ix:nonFraction name="a:Y" xmlns:a="urn:three"/></ix:nonNumeric></div>
<ix:nonFraction name="a:X">1</ix:nonFraction><ix:nonFraction name="b:X">1</ix:nonFraction><ix:nonFraction name="X">1</ix:nonFraction>
<ix:nonFraction>1</ix:nonFraction></nothing><ix:nonFraction name="a:Cut">1"""


def test_innermost_binding_counts():
    assert scan_namespaces(PAGE) == [
        ("urn:one", "a:X"), ("urn:Upper", "A:X"), ("urn:two & more", "a:X"), ("urn:three", "a:Y"), ("urn:one", "a:X"), (None, "b:X"), (None, "X"),
    ]
    assert scan_namespaces(None) == scan_namespaces(b"") == []


def test_rows_are_split_by_namespace_and_copies_count_once(spark):
    docs = spark.createDataFrame([(1, PAGE), (1, PAGE), (2, PAGE), (3, None)], "seq long, content binary")
    found = {r["namespace"]: tuple(r)[1:] for r in coverage(docs, {"field": ["a:X", "X"]}).collect()}
    assert found == {"urn:one": (2, 4, 1, 4), "urn:Upper": (2, 2, 1, 0), "urn:two & more": (2, 2, 1, 2), "urn:three": (2, 2, 1, 0), None: (2, 4, 1, 2)}


def _by_xml(content: bytes) -> list[tuple[str | None, str]] | None:
    """The same from a strict XML parser; None if it can't read the document."""
    bound, found = defaultdict(list), []
    try:
        for event, value in ET.iterparse(io.BytesIO(content), ("start", "start-ns", "end-ns")):
            if event == "start-ns":
                bound[value[0]].append(value[1])
                order = bound.setdefault("", [])
                order.append(value[0])
            elif event == "end-ns":
                bound[bound[""].pop()].pop()
            elif value.tag.rsplit("}", 1)[-1] in ("nonFraction", "nonNumeric") and (name := value.get("name")):
                prefix, colon, _ = name.partition(":")
                found.append((bound[prefix][-1] if colon and bound[prefix] else None, name))
    except ET.ParseError:
        return None
    return found


def test_landed_documents_agree_with_an_xml_parser(spark, sf01):
    contents = [r["content"] for r in ingestible_docs(spark, sf01).select("seq", "content").dropDuplicates(["seq"]).collect()]
    read = [(scan_namespaces(c), expected) for c in contents if (expected := _by_xml(c)) is not None]
    assert len(read) > len(contents) / 4
    assert all(Counter(found) == Counter(expected) for found, expected in read)


def test_a_large_batch_is_counted_in_small_runs():
    contents = [PAGE + b" " * 200_000] * 30
    batch = pa.RecordBatch.from_pydict({"seq": list(range(30)), "content": pa.array(contents, pa.binary())})
    runs = list(_count(iter([batch])))
    assert max(run.num_rows for run in runs) < 10
    rows = [row for run in runs for row in run.to_pylist()]
    assert [row["seq"] for row in rows] == list(range(30))
    assert all(row["uses"] == rows[0]["uses"] for row in rows) and sum(use["facts"] for use in rows[0]["uses"]) == 7
