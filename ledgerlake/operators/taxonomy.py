"""Which taxonomies filings take their concepts from.

A concept such as ``core:Equity`` belongs to the namespace that its prefix is
bound to where the fact stands. Filing software binds prefixes as it likes, and
may bind one again further inside, so the scanner keeps the bindings of all open
elements. Each document gives counts only; Spark adds them up.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import ixbrl
from ledgerlake.session import ship_by_value

_ATTRIBUTE = re.compile(r"""([^\s/>=]+)\s*(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?""")
_BINDING = "xmlns:"
_USE = pa.struct([("namespace", pa.string()), ("concept", pa.string()), ("facts", pa.int64()), ("first", pa.int64())])


class _ScopedScanner(ixbrl._FactScanner):
    """Also notes the namespace of every fact, and whether it was closed."""

    def __init__(self) -> None:
        super().__init__()
        self.elements: list[tuple[str, list[str], int | None]] = []
        self.waiting: Counter[str] = Counter()
        self.bound: defaultdict[str, list[str]] = defaultdict(list)
        self.namespaces: list[str | None] = []
        self.closed: set[int] = set()

    def _bindings(self, attrs: list[tuple[str, str | None]]) -> dict[str, str]:
        """Prefixes that the start tag binds. The parser lower-cases names, so they are read again as written."""
        if not any(name.startswith(_BINDING) for name, _ in attrs):
            return {}
        written = [name for name in _ATTRIBUTE.findall(self.get_starttag_text())[1:] if name]
        found: dict[str, str] = {}
        for name, (lowered, value) in zip(written, attrs, strict=False):
            if lowered.startswith(_BINDING):
                found.setdefault(name[len(_BINDING) :], value or "")
        return found

    def handle_starttag(self, tag, attrs):
        bindings = self._bindings(attrs)
        for prefix, namespace in bindings.items():
            self.bound[prefix].append(namespace)
        before = len(self.facts)
        super().handle_starttag(tag, attrs)
        fact = before if len(self.facts) > before else None
        if fact is not None:
            prefix, colon, _ = (self.facts[fact][1] or "").partition(":")
            held = self.bound.get(prefix) if colon else None
            self.namespaces.append(held[-1] if held else None)
        self.elements.append((tag, list(bindings), fact))
        self.waiting[tag] += 1

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        if not self.waiting[tag]:
            return
        while True:
            name, bindings, fact = self.elements.pop()
            self.waiting[name] -= 1
            for prefix in bindings:
                self.bound[prefix].pop()
            if fact is not None:
                self.closed.add(fact)
            if name == tag:
                return


def scan_namespaces(content: bytes | None) -> list[tuple[str | None, str]]:
    """Namespace and concept of each fact that has one, in document order.

    The namespace is null if the concept has no prefix or nothing binds it. A
    fact still open where a truncated document ends is left out.
    """
    lowered = (content or b"").lower()
    if b"nonfraction" not in lowered and b"nonnumeric" not in lowered:
        return []
    scanner = _ScopedScanner()
    scanner.feed(ixbrl.decode_document(content))
    scanner.close()
    return [(namespace, fact[1]) for i, (namespace, fact) in enumerate(zip(scanner.namespaces, scanner.facts, strict=True)) if fact[1] is not None and i in scanner.closed]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in ixbrl.document_runs(batch)):
        documents = []
        for content in run.column("content"):
            met: set[str | None] = set()
            uses = []
            for (namespace, concept), number in Counter(scan_namespaces(content.as_py())).items():
                uses.append({"namespace": namespace, "concept": concept, "facts": number, "first": int(namespace not in met)})
                met.add(namespace)
            documents.append(uses)
        yield pa.RecordBatch.from_arrays([run.column("seq"), pa.array(documents, pa.list_(_USE))], ["seq", "uses"])


def coverage(docs: DataFrame, concepts: dict[str, list[str]]) -> DataFrame:
    """Per namespace its documents, facts and concepts, and the facts that ``concepts`` map to a field.

    Documents are told apart by ``seq``; repeated ones count once. One row
    stands for facts without a namespace. Two prefixes for one namespace share a
    row, and a prefix that means two namespaces is split.
    """
    ship_by_value(ixbrl, sys.modules[__name__])
    uses = docs.select("seq", "content").mapInArrow(_count, "seq long, uses array<struct<namespace:string,concept:string,facts:long,first:long>>")
    uses = uses.dropDuplicates(["seq"]).select(F.inline("uses"))
    mapped = F.col("concept").isin(sorted({name for names in concepts.values() for name in names}))
    by_concept = uses.groupBy("namespace", "concept").agg(F.sum("first").alias("documents"), F.sum("facts").alias("facts"))
    name = F.expr("substring(concept, instr(concept, ':') + 1)")
    return by_concept.groupBy("namespace").agg(
        F.sum("documents").alias("documents"),
        F.sum("facts").alias("facts"),
        F.count_distinct(name).alias("concepts"),
        F.sum(F.when(mapped, F.col("facts")).otherwise(0)).alias("mapped_facts"),
    )
