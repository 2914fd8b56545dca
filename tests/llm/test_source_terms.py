"""Divergence of sources, against plain Python counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerlake.llm.source_terms import audit_sources, sort_pointers

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LONG = "abcdefgh" * 3


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [bytes(b + 32 if 65 <= b <= 90 else b for b in term) for term in TERM.findall((text or "").encode())]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, held in documents.items():
        kept = [term for term, n in held.items() if n >= least]
        sources = [source for other, source in counts if other == lang]

        def shares(count: Counter, kept: list = kept) -> dict:
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        own = {source: shares(counts[lang, source]) for source in sources}
        every = shares(sum((counts[lang, source] for source in sources), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((p[t] - every[t]) ** 2 // every[t]), t) for t in kept if counts[lang, source][t] and p[t] > every[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_audit_agrees_with_plain_counts(spark):
    chosen = random.Random(3)
    terms = ["Ab", "ab", "abc", LONG, LONG + "x", LONG[:8], LONG[:16], "über", "Über", "x1y", "\x00z"]
    rows = [(chosen.choice(["en", "de", None, ""]), chosen.choice(["a", "b", None, "Ü"]), " ".join(chosen.choices([*terms, f"own{chr(97 + i % 26)}"], k=i % 20))) for i in range(200)]
    rows += [("fr", "a", None), ("fr", "b", "one"), ("alone", "a", "one one")]
    documents = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    for least, top in ((3, 200), (1, 3)):
        found = [tuple(r) for r in audit_sources(documents, least, top).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows, least, top)
    assert audit_sources(documents.limit(0)).count() == 0


def test_pointers_sort_like_their_bytes():
    chosen = random.Random(4)
    terms = [bytes(chosen.choices(b"ab\xff", k=chosen.choice([1, 2, 7, 8, 9, 16, 17, 30]))) for _ in range(500)] * 2
    ends = np.cumsum([len(t) for t in terms])
    order, begins = sort_pointers(np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms], ends)
    assert order.tolist() == sorted(range(len(terms)), key=lambda i: terms[i])
    assert begins.sum() == len(set(terms))
