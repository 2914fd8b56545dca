"""Benchmark passages in training documents, found with a positional index.

The index is sharded by document: a task takes a run of documents and stores,
for every term that the benchmark uses, the places where it stands. A phrase
is looked up in each shard by starting from the places of its rarest term and
keeping those whose neighbours, shifted by their offsets, are in the lists of
the other terms. With ``slack`` the other terms may stand up to so many words
from their place, which finds loose quotations too.

Benchmarks are small beside a corpus. A large one is taken in blocks of
``BLOCK_CHARS`` characters of text, so what a task holds stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged
from ledgerlake.llm.words import ALPHANUMERIC, find_words, pieces

BLOCK_CHARS = 8_000_000


class Phrases(NamedTuple):
    """Distinct word windows of a block of items."""

    terms: np.ndarray
    """Sorted hashes of all terms."""
    words: np.ndarray
    """For each window its terms as places in ``terms``, filled up with -1."""
    window: np.ndarray
    """Windows of the items, and for each ..."""
    item: np.ndarray
    """... the item it belongs to, sorted by window."""


def read_phrases(texts: pa.Array, size: int) -> Phrases:
    """All windows of ``size`` words of the texts; a shorter text is one window, an empty one none."""
    found = find_words(texts, ALPHANUMERIC)
    terms, places = np.unique(found.hash, return_inverse=True)
    rows, items = [], []
    for item in np.unique(found.text):
        own = places[found.text == item]
        for start in range(max(1, len(own) - size + 1)):
            row = np.full(size, -1, np.int64)
            row[: min(size, len(own))] = own[start : start + size]
            rows.append(row)
            items.append(item)
    if not rows:
        return Phrases(terms, np.zeros((0, size), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    words, window = np.unique(np.array(rows), axis=0, return_inverse=True)
    order = np.argsort(window, kind="stable")
    return Phrases(terms, words, window.ravel()[order], np.array(items)[order])


def build_index(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Postings of ``terms`` in the ``text`` of the documents, one row per run of documents.

    ``doc_ids`` and ``n_words`` describe the documents; ``term`` and ``count``
    the terms that occur; ``places`` holds their word positions, counted
    through the run, as 32-bit integers.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), ALPHANUMERIC)
                slot = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
                place = np.flatnonzero(terms[slot] == words.hash) if len(terms) else np.zeros(0, np.int64)
                order = np.argsort(slot[place], kind="stable")
                term, count = np.unique(slot[place], return_counts=True)
                row = {
                    "doc_ids": pa.array([piece.column("doc_id")], pa.list_(piece.schema.field("doc_id").type)),
                    "n_words": pa.array([np.bincount(words.text, minlength=piece.num_rows).astype(np.int32)]),
                    "term": pa.array([term.astype(np.int32)], pa.list_(pa.int32())),
                    "count": pa.array([count.astype(np.int32)], pa.list_(pa.int32())),
                    "places": pa.array([place[order].astype(np.int32).tobytes()]),
                }
                yield pa.RecordBatch.from_pydict(row)

    return documents.select("doc_id", "text").mapInArrow(index, f"doc_ids array<{kind}>, n_words array<int>, term array<int>, count array<int>, places binary")


def look_up(phrases: Phrases, n_words: np.ndarray, term: np.ndarray, count: np.ndarray, places: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches in one shard: window, document (its place in the shard) and first word in the document."""
    size = phrases.words.shape[1]
    gap = size + slack  # keeps matches from running into the next document
    first = np.cumsum(n_words) - n_words
    document = np.searchsorted(first, places, "right") - 1
    spaced = places + document * gap
    span = np.int64(n_words.sum() + (len(n_words) + 2) * gap)
    postings = np.repeat(term.astype(np.int64), count) * span + spaced + gap
    lists = np.zeros(len(phrases.terms) + 1, np.int64)  # the last one is for -1, which fills up short windows
    lists[term] = count
    begins = np.zeros(len(phrases.terms) + 1, np.int64)
    begins[term] = np.cumsum(count) - count
    lengths = np.where(phrases.words < 0, np.iinfo(np.int64).max, lists[phrases.words])
    order = np.argsort(lengths, axis=1, kind="stable")
    rarest = order[:, 0]
    some = np.flatnonzero(lengths[np.arange(len(lengths)), rarest] > 0)
    if not len(some):
        return some, some, some
    how_many = lists[phrases.words[some, rarest[some]]]
    window = np.repeat(some, how_many)
    within = np.arange(len(window)) - np.repeat(np.cumsum(how_many) - how_many, how_many)
    start = spaced[np.repeat(begins[phrases.words[some, rarest[some]]], how_many) + within] - rarest[window]
    for rank in range(1, size):
        offset = order[window, rank]
        wanted = phrases.words[window, offset]
        target = wanted * span + start + offset + gap
        near = np.searchsorted(postings, target - slack)
        found = (near < len(postings)) & (postings[np.minimum(near, len(postings) - 1)] <= target + slack)
        keep = found | (wanted < 0)
        window, start = window[keep], start[keep]
    begin = first + np.arange(len(first)) * gap
    document = np.searchsorted(begin - slack, start, "right") - 1
    return window, document, np.maximum(start - begin[document], 0)


def find_passages(documents: DataFrame, items: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """Per document its ``n_words`` and ``matches``: the items' windows of ``size`` words that it holds.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the items. Words are runs of ASCII letters, digits and non-ASCII
    characters; A-Z count as a-z. A match is (item_id, start, end), in words of
    the document. Documents and items without words match nothing. Equal
    document ids are matched row by row unless the items need several blocks.
    """
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        part = _find_block(documents, rows["item_id"].combine_chunks(), items.schema["item_id"].dataType.simpleString(), read_phrases(rows["text"].combine_chunks(), size), slack)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found


def _find_block(documents: DataFrame, ids: pa.Array, kind: str, phrases: Phrases, slack: int) -> DataFrame:
    index = staged(build_index(documents, phrases.terms), "postings")
    length = (phrases.words >= 0).sum(axis=1)
    document_kind = documents.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                n_words, term, count = (batch.column(name)[i].values.to_numpy(zero_copy_only=False).astype(np.int64) for name in ("n_words", "term", "count"))
                places = np.frombuffer(batch.column("places")[i].as_py(), np.int32).astype(np.int64)
                window, document, start = look_up(phrases, n_words, term, count, places, slack)
                begin, end = np.searchsorted(phrases.window, window), np.searchsorted(phrases.window, window, "right")
                row = np.repeat(np.arange(len(window)), end - begin)
                item = phrases.item[np.arange(len(row)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[row]] if len(row) else row
                order = np.lexsort((start[row], document[row]))
                row, item = row[order], item[order]
                matches = pa.StructArray.from_arrays(
                    [ids.take(pa.array(item)), pa.array(start[row], pa.int32()), pa.array(start[row] + length[window[row]], pa.int32())],
                    ["item_id", "start", "end"],
                )
                offsets = np.searchsorted(document[row], np.arange(len(n_words) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(n_words), pa.ListArray.from_arrays(pa.array(offsets), matches)], ["doc_id", "n_words", "matches"]
                )

    return index.mapInArrow(search, f"doc_id {document_kind}, n_words long, matches array<struct<item_id:{kind}, start:int, end:int>>")


def words_hit(matches):
    """Number of words that the matches cover; overlapping matches count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total"))
    return F.aggregate(
        spans,
        start,
        lambda held, s: F.struct(
            F.greatest(held["upto"], s["end"]).alias("upto"), (held["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(held["upto"], s["start"]))).alias("total")
        ),
        lambda held: held["total"],
    ).cast("long")
