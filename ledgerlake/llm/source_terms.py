"""How the sources of a corpus differ in their words.

Term counts come from sorted pointers. A pointer to the beginning of every term
is put over the Arrow buffer of a piece of texts, so no string is made for a
term. The pointers are sorted by eight bytes at a time: those with equal bytes
stay together, and only they are compared by the next eight. Equal terms then
stand in runs, from which document frequencies and counts per source are read
off. Each piece sends one row for a term and source, which Spark sums up.

All shares are whole numbers, so results don't depend on the order in which
anything is added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged
from ledgerlake.llm.words import buffers, byte_class, find_words, pieces

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""Bytes of terms: letters of ASCII, and everything beyond it."""
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
"""Shares are counted in parts of this."""
PIECE_BYTES = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FIRST_BYTES = np.array([0, *((1 << 64) - (1 << 8 * (8 - i)) for i in range(1, 9))], np.uint64)
_CELLS = 1 << 20


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order pointers by the bytes from ``start`` to ``end``, and tell where each run of equal ones begins.

    Equal ones keep their order. No byte is 0.
    """
    eight = np.ndarray((len(data) + 1,), ">u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))

    def part(pointers: np.ndarray, depth: int) -> np.ndarray:
        """Eight bytes of each, with zeros after its end."""
        at = start[pointers] + 8 * depth
        return eight[np.minimum(at, len(data))].astype(np.uint64) & _FIRST_BYTES[np.clip(end[pointers] - at, 0, 8)]

    key = part(np.arange(len(start)), 0)
    order = np.argsort(key, kind="stable")
    key = key[order]
    begins = np.ones(len(order), bool)
    begins[1:] = key[1:] != key[:-1]
    open_places, depth = np.arange(len(order)), 0
    while len(open_places):
        run = np.cumsum(begins[open_places])
        alone = np.bincount(run)[run] == 1
        more = ~alone & (key & np.uint64(0xFF) != 0)  # these may go on with other bytes
        open_places, run, depth = open_places[more], run[more], depth + 1
        pointers = order[open_places]
        key = part(pointers, depth)
        sorted_ = np.lexsort((key, run))
        order[open_places], key = pointers[sorted_], key[sorted_]
        begins[open_places[1:]] |= key[1:] != key[:-1]
    return order, begins


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    ends = np.cumsum(size)
    chosen = data[np.arange(size.sum()) + np.repeat(start - (ends - size), size)]
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(chosen))


def _count_piece(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term, by language and source."""
    found = find_words(piece.column("text"), LETTERS)
    data = _LOWER[buffers(piece.column("text"))[0]]
    langs, sources = (piece.column(name).dictionary_encode() for name in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    by_group = np.argsort(group[found.text], kind="stable")
    start, end, text = found.start[by_group], found.end[by_group], found.text[by_group]
    order, begins = sort_pointers(data, start, end)
    text = text[order]
    new_group, new_text = begins.copy(), begins.copy()
    new_group[1:] |= group[text[1:]] != group[text[:-1]]
    new_text[1:] |= text[1:] != text[:-1]
    first = np.flatnonzero(new_group)
    held = group[text[first]]
    return pa.RecordBatch.from_pydict(
        {
            "lang": langs.dictionary.take(pa.array(held // len(sources.dictionary))) if len(held) else pa.array([], pa.string()),
            "source": sources.dictionary.take(pa.array(held % len(sources.dictionary))) if len(held) else pa.array([], pa.string()),
            "term": _strings(data, start[order[first]], end[order[first]]),
            "n": pa.array(np.diff(np.append(first, len(text))), pa.int64()),
            "documents": pa.array(np.add.reduceat(new_text, first, dtype=np.int64) if len(first) else first, pa.int64()),
        }
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term`` its occurrences ``n`` and the ``documents`` that hold it.

    Only A-Z are lower-cased. Null texts have no terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                yield _count_piece(piece)

    counted = documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column) -> Column:
    """A smoothed share in parts of ``UNIT``; decimals hold the product for any count."""
    return 1 + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), total.cast("decimal(19,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of each source from each other one of its language, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.column("shares").take(pa.array(np.flatnonzero(langs.indices.to_numpy() == i)))
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            count = shares.shape[1]
            held = sums.setdefault(lang, np.zeros((count, count), np.int64))
            for first in range(0, len(shares), max(1, _CELLS // count)):
                some = np.ascontiguousarray(shares[first : first + max(1, _CELLS // count)].T)
                for source in range(count):
                    held[source] += ((some[source] - some) ** 2 // some).sum(axis=1)
    for lang, held in sums.items():
        ours, theirs = np.indices(held.shape)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * held.size), "ours": pa.array(ours.ravel(), pa.int32()), "theirs": pa.array(theirs.ravel(), pa.int32()), "value": pa.array(held.ravel())}
        )


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language diverges from the others, and by which terms it stands out.

    Takes ``lang``, ``source`` and ``text``; nulls count as empty. Each language
    keeps the terms of ``least_documents`` of its documents or more. A term's
    share is smoothed, so it is never 0. The divergence of share p from q is
    (p - q)² / q, rounded down. Rows of part ``pair`` name another source of the
    language as ``item`` and sum the divergence from it over all kept terms;
    those of part ``term`` name the ``top`` terms that are more usual in the source than
    in its language. ``rank`` goes by falling ``value``, then by ``item``.

    A source without terms is compared like any other; a source that is alone in
    its language gives no rows. Work on pairs grows with the kept terms times the
    square of a language's sources.
    """
    documents = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = count_terms(documents).groupBy("lang", "term")
    kept = counts.agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"))
    kept = staged(kept.filter(F.col("documents") >= least_documents).drop("documents"), "kept-terms")
    totals = kept.select("lang", F.explode("held").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "total")
    groups = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total"))
    groups = staged(groups.join(terms, "lang", "left").fillna(0, "terms"), "sources")

    def share(source: Column) -> Column:
        n = F.coalesce(F.try_element_at("held", source["source"]), F.lit(0))
        return F.struct(source["source"].alias("source"), n.alias("n"), _share(n, source["total"] + F.col("terms")).alias("p"))

    shares = kept.join(groups, "lang").select("lang", "term", _share(F.col("n"), F.col("total") + F.col("terms")).alias("q"), F.transform("sources", share).alias("shares"))
    usual = shares.select("lang", "term", "q", F.explode(F.filter("shares", lambda s: (s["n"] > 0) & (s["p"] > F.col("q")))).alias("s"))
    usual = usual.select("lang", "s.source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("s.p"), F.col("q")).alias("value"))
    sums = shares.select("lang", F.transform("shares", lambda s: s["p"]).alias("shares")).mapInArrow(_sum_pairs, "lang string, ours int, theirs int, value long")
    sums = sums.groupBy("lang", "ours", "theirs").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "sources", F.posexplode("sources").alias("ours", "our")).select("lang", "ours", "our", F.posexplode("sources").alias("theirs", "their"))
    pairs = pairs.filter("ours != theirs").join(sums, ["lang", "ours", "theirs"], "left")
    pairs = pairs.select("lang", F.col("our.source").alias("source"), F.lit("pair").alias("part"), F.col("their.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionByName(usual.withColumn("rank", rank).filter(F.col("rank") <= top))
