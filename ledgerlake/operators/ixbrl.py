"""Per-document inline-XBRL fact scanner, run inside Arrow batches on executors.

This is the one step that needs Python: markup is tolerant HTML/XHTML that
Spark's XML functions reject. It uses the standard library's ``html.parser``
(lower-cases tag and attribute names, decodes entities, never raises on bad
nesting) and reports, for every ``nonFraction``/``nonNumeric`` element of any
prefix, its attributes and text. Everything after this — picking values,
cleaning amounts, routing, merging — is done by Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACT_TAGS = {"nonfraction": "nonFraction", "nonnumeric": "nonNumeric"}
RUN_BYTES = 1 << 20
"""Bytes of documents whose facts are in memory at once."""


def document_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of about ``RUN_BYTES`` of ``content``.

    Facts take many times the space of their markup, and a batch of a large
    table holds thousands of documents.
    """
    upto = np.cumsum(pc.binary_length(batch.column("content")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = [0, *(np.flatnonzero(np.diff(upto // RUN_BYTES)) + 1).tolist(), batch.num_rows]
    for first, end in zip(borders, borders[1:]):
        yield batch.slice(first, end - first)


class _FactScanner(HTMLParser):
    """Collects fact elements with their text nodes, in start-tag order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.facts: list[list] = []
        self.open: list[tuple[str, int]] = []
        self.nodes: list[list[str]] = []
        self.pending: list[str] = []

    def _flush(self) -> None:
        if self.pending and self.open:
            node = "".join(self.pending)
            for _tag, idx in self.open:
                self.nodes[idx].append(node)
        self.pending = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        local = tag.rsplit(":", 1)[-1]
        element = FACT_TAGS.get(local)
        if element is None:
            return
        values: dict[str, str] = {}
        for k, v in attrs:
            if k not in values:
                values[k] = v if v is not None else ""
        profile_name = values.get("name") or values.get("concept")
        if not profile_name:
            for k, v in values.items():
                if k.rsplit(":", 1)[-1] == "name" and v:
                    profile_name = v
                    break
        idx = len(self.facts)
        self.facts.append(
            [
                element,
                values.get("name") or values.get("concept") or None,
                profile_name or None,
                values.get("contextref"),
                values.get("unitref"),
                values.get("sign"),
                values.get("scale"),
            ]
        )
        self.nodes.append([])
        self.open.append((tag, idx))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if self.open:
            self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        """Text in a CDATA section counts as a text node of its own."""
        self._flush()
        if self.open and data.startswith("CDATA["):
            self.pending.append(data.removeprefix("CDATA["))
            self._flush()

    def parse_marked_section(self, i, report=1):
        """Sections of a kind that HTML doesn't know are skipped."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self._flush()
            return self.parse_bogus_comment(i, 0)


def decode_document(content: bytes) -> str:
    """UTF-8 text of a document; a leading BOM dropped, bad bytes as U+FFFD."""
    text = content.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


def scan_facts(content: bytes) -> list[tuple]:
    """Facts of one document in start-tag order.

    Each fact is ``(pos, ppos, element, concept, profile_concept, text,
    text_joined, context_ref, unit_ref, sign, scale, cut)``. ``concept`` is the
    name attribute, else the concept attribute, and ``pos`` numbers the facts
    that have one; ``profile_concept`` also accepts any attribute locally
    named ``name`` and ``ppos`` numbers those facts. ``text`` joins the
    stripped text nodes with nothing; ``text_joined`` strips the joined text.
    A fact still open where a truncated document ends keeps its text so far and is ``cut``.
    Bytes that never name a fact element are not parsed at all.
    """
    lowered = content.lower()
    if b"nonfraction" not in lowered and b"nonnumeric" not in lowered:
        return []
    scanner = _FactScanner()
    scanner.feed(decode_document(content))
    scanner.close()
    scanner._flush()
    cut = {index for _tag, index in scanner.open}
    out = []
    pos = 0
    ppos = 0
    for index, (fact, nodes) in enumerate(zip(scanner.facts, scanner.nodes)):
        element, concept, profile_concept, context_ref, unit_ref, sign, scale = fact
        if concept is None and profile_concept is None:
            continue
        text = "".join(s.strip() for s in nodes)
        joined = "".join(nodes).strip()
        out.append(
            (
                pos if concept is not None else None,
                ppos if profile_concept is not None else None,
                element,
                concept,
                profile_concept,
                text,
                joined,
                context_ref,
                unit_ref,
                sign,
                scale,
                index in cut,
            )
        )
        if concept is not None:
            pos += 1
        if profile_concept is not None:
            ppos += 1
    return out
