"""Document reports against brute-force Python versions over the same landed documents."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from ledgerlake.operators.ixbrl import scan_facts
from ledgerlake.plans import document_reports as D
from ledgerlake.functions.amounts import value_kind


def _docs(root):
    t = pq.read_table(os.path.join(root, "ixbrl_docs.parquet")).to_pylist()
    by_seq = {}
    for r in t:
        by_seq.setdefault(r["seq"], r)
    return list(t), by_seq


def _ingestible(member):
    return member.split("::")[-1].lower().endswith((".html", ".xhtml", ".htm"))


def _first_fact_text(facts):
    best = {}
    for f in facts:
        pos, _ppos, element, concept, _pc, text = f[:6]
        if concept is None:
            continue
        rank = (0 if element == "nonFraction" else 1, pos)
        if concept not in best or rank < best[concept][0]:
            best[concept] = (rank, text)
    return {c: v[1] for c, v in best.items()}


def test_concept_profile_brute_force(spark, sf01):
    _, by_seq = _docs(sf01)
    occ = []
    for seq in sorted(by_seq):
        m = by_seq[seq]["member"]
        if "::" in m or not m.lower().endswith((".html", ".xml")):
            continue
        for f in scan_facts(by_seq[seq]["content"]):
            if f[4] is not None:
                occ.append((seq, f[1], f[4], f[6]))
    occ.sort(key=lambda o: (o[0], o[1]))
    count = Counter(o[2] for o in occ)
    first = {}
    for o in occ:
        first.setdefault(o[2], o)
    order = sorted(first, key=lambda c: (first[c][0], first[c][1]))
    want = {
        c: (count[c], first[c][3][:120].replace("\n", " "), order.index(c) + 1) for c in first
    }
    got = {r["concept"]: (r["count"], r["sample"], r["first_seen"]) for r in D.concept_profile(spark, sf01).collect()}
    assert got == want


def _profile_brute(by_seq, seqs):
    occ = []
    for seq in sorted(seqs):
        for f in scan_facts(by_seq[seq]["content"]):
            if f[4] is not None:
                occ.append((seq, f[1], f[4]))
    count = Counter(o[2] for o in occ)
    first = {}
    for o in sorted(occ, key=lambda o: (o[0], o[1])):
        first.setdefault(o[2], o)
    order = sorted(first, key=lambda c: (first[c][0], first[c][1]))
    return count, order


def test_top_concepts_brute_force(spark, sf01):
    _, by_seq = _docs(sf01)
    seqs = [s for s, r in by_seq.items() if "::" not in r["member"] and r["member"].lower().endswith((".html", ".xml"))]
    count, order = _profile_brute(by_seq, seqs)
    want = sorted(order, key=lambda c: (-count[c], order.index(c)))[:30]
    got = [r["concept"] for r in D.top_concepts(spark, sf01).orderBy("rank").collect()]
    assert got == want


def test_concept_profile_sample_uses_first_documents(spark, sf01):
    _, by_seq = _docs(sf01)
    archive = "Accounts_Monthly_Data-July2024.zip"
    seqs = sorted(
        s for s, r in by_seq.items()
        if r["archive"] == archive and "::" not in r["member"] and r["member"].lower().endswith((".html", ".xml"))
    )[:2]
    count, order = _profile_brute(by_seq, seqs)
    got = {r["concept"]: (r["count"], r["first_seen"]) for r in D.concept_profile_sample(spark, sf01, archive, 2).collect()}
    assert got == {c: (count[c], order.index(c) + 1) for c in order}


def test_kinds_of_profiled_values(spark):
    kinds = {
        "1,234": "numeric", "1 234.5": "numeric", "-7e3": "numeric", "1_000": "numeric", "nan": "numeric",
        "": "text", "(5)": "text", "12 March 2024": "text", "1__0": "text", "0x10": "text", "-": "text",
    }
    rows = spark.createDataFrame([(value,) for value in kinds], "value string")
    assert {r["value"]: r["kind"] for r in rows.select("value", value_kind("value").alias("kind")).collect()} == kinds
