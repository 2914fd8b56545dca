"""Passages that stand more than once in a corpus, found by relative Lempel-Ziv parsing.

Every run of ``WINDOW`` words belongs to one reference block: the one of its
anchor, the piece of ``GRAM`` words with the least hash inside the run. Equal
runs have equal anchors, so all places of a passage meet in one block, and no
document needs comparing with blocks that can't hold any of its passages.

Each block is indexed by sorted hashes, and what came from a document is
factored against it greedily: where a run of words also stands elsewhere, the
parser follows that source as long as both agree. Such a factor is at least
``WINDOW`` words long. Where it ends, the runs that cross its boundary are
looked up too, so a passage is found whole even if no single source has all of
it.

Tasks first parse the texts they read against each other and send each distinct
passage once. A passage that a third of all documents share therefore reaches
its block as one row from each piece of the input. The other hot case, an
anchor that stands in many different runs (the words at the edge of such a
passage), is dealt out by whole runs instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged
from ledgerlake.llm.words import NOT_SPACE, buffers, find_words, mix, pieces, running_sums, span_hashes

WINDOW = 35
"""Fewest words of a repeated passage."""
GRAM = 8
"""Words of an anchor."""
PIECE_BYTES = 4 << 20
"""Text that a task parses at once."""
_RUN = 1024
_HASH_BYTES = 6
"""A run of words is told from others with its anchor by so much of its hash."""
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


class Windows(NamedTuple):
    """All runs of a fixed number of words, in text order."""

    text: np.ndarray
    """Index of the text that holds the run."""
    place: np.ndarray
    """Number of its first word in that text, from 0."""
    hash: np.ndarray
    anchor: np.ndarray


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def windows_of(texts: pa.Array, size: int) -> Windows:
    """Runs of ``size`` words of each text; upper and lower case differ."""
    found = find_words(texts, NOT_SPACE)
    count = len(found.text) - size + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return Windows(none, none, none.astype(np.uint64), none.astype(np.uint64))
    sums = running_sums(span_hashes(running_sums(_BYTE_VALUES[buffers(texts)[0]]), found.start, found.end))
    at = np.flatnonzero(found.text[:count] == found.text[size - 1 :])
    gram = min(GRAM, size)
    first = np.arange(len(found.text) - gram + 1)
    anchors = _least_within(span_hashes(sums, first, first + gram), size - gram + 1)
    text = found.text[at]
    return Windows(text, at - np.searchsorted(found.text, text), span_hashes(sums, at, at + size), anchors[at])


def _elsewhere(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash the index of an equal one, or -1; and which ones are the first of their kind."""
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    source = np.full(len(hashes), -1)
    source[order[same]] = order[same + 1]
    source[order[same + 1]] = order[same]
    first = np.ones(len(hashes), bool)
    first[order[same + 1]] = False
    return source, first


def _factors(owner: np.ndarray, place: np.ndarray, source: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Follow each source as far as it goes: owner, first word, word after the last, and a window of the source."""
    at = np.flatnonzero(source >= 0)
    text, word, other = owner[at], place[at], source[at]
    follows = (text[1:] == text[:-1]) & (word[1:] == word[:-1] + 1) & (owner[other[1:]] == owner[other[:-1]]) & (place[other[1:]] == place[other[:-1]] + 1)
    first = np.flatnonzero(np.concatenate(([True], ~follows)))[: len(at)]
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return text[first], word[first], word[last] + size, other[first]


def _sent(found: Windows, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and end of each stretch with one anchor that holds a passage not sent yet."""
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = (found.text[1:] != found.text[:-1]) | (found.anchor[1:] != found.anchor[:-1]) | (found.place[1:] % _RUN == 0)
    start = np.flatnonzero(np.concatenate(([True], change)))
    end = np.append(start[1:], len(first))
    new = np.logical_or.reduceat(first, start)
    return start[new], end[new]


def _packed(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The hashes of each stretch as bytes."""
    size = end - start
    ends = np.cumsum(size)
    chosen = hashes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]
    data = np.ascontiguousarray(chosen.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
    offsets = np.append(0, ends * _HASH_BYTES).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _common_anchors(documents: DataFrame, size: int) -> np.ndarray:
    """Anchors of so many different stretches that one task shouldn't get them all.

    They hold more than a quarter of an even share of a shuffle partition, so
    there are at most four to a partition. A task reports those that are as
    common among its own stretches; an anchor that is common in the whole corpus
    is so in some task.
    """
    most = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            anchors, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            common = counts >= max(2, counts.sum() / (2 * most))
            return pa.RecordBatch.from_arrays([pa.array([*anchors[common].view(np.int64).tolist(), None], pa.int64()), pa.array([*counts[common].tolist(), int(counts.sum())], pa.int64())], ["anchor", "count"])

        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                found = windows_of(piece.column("text"), size)
                held.append(found.anchor[_sent(found, _elsewhere(found.hash)[1])[0]])
                if sum(map(len, held)) > 1 << 22:
                    yield report()
                    held.clear()
        yield report()

    counted = staged(documents.select("text").mapInArrow(count, "anchor long, count long").groupBy("anchor").agg(F.sum("count").alias("count")), "anchors")
    total = sum(row["count"] for row in counted.filter("anchor is null").collect())
    common = counted.filter(F.col("anchor").isNotNull() & (F.col("count") * most > total)).collect()
    return np.sort(np.array([row["anchor"] for row in common], np.int64).view(np.uint64))


def _parse_piece(piece: pa.RecordBatch, size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Factors of texts against others of the piece, and what the reference blocks need to know of it."""
    found = windows_of(piece.column("text"), size)
    if not len(found.text):
        return
    doc_id = piece.column("doc_id")
    source, first = _elsewhere(found.hash)
    text, start, end, other = _factors(found.text, found.place, source, size)
    yield _rows(found.hash[np.minimum(other, len(source) - 1)], doc_id.take(pa.array(text)), start, None, end, doc_id.take(pa.array(found.text[other])))
    start, end = _sent(found, first)
    spread = np.isin(found.anchor[start], common)
    alone = np.arange((end - start)[spread].sum()) + np.repeat(start[spread] - np.cumsum((end - start)[spread]) + (end - start)[spread], (end - start)[spread])
    alone = alone[first[alone]]
    key = np.concatenate((found.anchor[start[~spread]], found.hash[alone]))
    start, end = np.concatenate((start[~spread], alone)), np.concatenate((end[~spread], alone + 1))
    yield _rows(key, doc_id.take(pa.array(found.text[start])), found.place[start], _packed(found.hash, start, end), None, None)


def _rows(key: np.ndarray, doc_id: pa.Array, start: np.ndarray, runs: pa.Array | None, end: np.ndarray | None, source: pa.Array | None) -> pa.RecordBatch:
    columns = [
        pa.array(key.view(np.int64)),
        doc_id,
        pa.array(start, pa.int32()),
        pa.nulls(len(key), pa.binary()) if runs is None else runs,
        pa.nulls(len(key), pa.int32()) if end is None else pa.array(end, pa.int32()),
        pa.nulls(len(key), doc_id.type) if source is None else source,
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "runs", "end", "source"])


def _parse_block(rows: pa.Table, size: int) -> pa.RecordBatch:
    """Factors of what all pieces sent to some reference blocks, and those found before."""
    rows = rows.combine_chunks()
    doc_id, start = rows["doc_id"].combine_chunks(), rows["start"].to_numpy()
    data, offsets = buffers(rows["runs"].combine_chunks())
    count = np.diff(offsets) // _HASH_BYTES
    hashes = np.zeros((count.sum(), 8), np.uint8)
    hashes[:, :_HASH_BYTES] = data.reshape(-1, _HASH_BYTES)
    owner = np.repeat(np.arange(len(count)), count)
    place = start[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    source, _ = _elsewhere(hashes.view("<u8").ravel() ^ mix(rows["key"].to_numpy().view(np.uint64))[owner])
    row, begin, end, other = _factors(owner, place, source, size)
    before = np.flatnonzero(rows["end"].is_valid().to_numpy())
    every = pa.array(np.concatenate((row, before)))
    ends = np.concatenate((end, rows["end"].take(pa.array(before)).to_numpy()))
    sources = pa.concat_arrays([doc_id.take(pa.array(owner[other])), rows["source"].combine_chunks().take(pa.array(before))])
    return pa.RecordBatch.from_arrays([doc_id.take(every), pa.array(np.concatenate((begin, start[before])), pa.int32()), pa.array(ends, pa.int32()), sources], ["doc_id", "start", "end", "source"])


def _parse_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Take rows sorted by ``key`` as they come, but always all of a key together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column("key")[0].as_py() != keys[0]):
            yield _parse_block(pa.Table.from_batches([*held, batch.slice(0, cut)]), size)
            held = []
        elif cut:
            yield _parse_block(pa.Table.from_batches([batch.slice(0, cut)]), size)
        held.append(batch.slice(cut))
    if held:
        yield _parse_block(pa.Table.from_batches(held), size)


def find_factors(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Passages of ``size`` words or more that also stand elsewhere in the corpus.

    Per ``doc_id`` that has any: ``factors``, each with the number of its first
    word, of the word after its last, and the ``source``, a document (or the
    same one) that holds the words too. Factors can overlap.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")
    common = _common_anchors(documents, size)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                yield from _parse_piece(piece, size, common)

    sent = documents.mapInArrow(parse, f"key long, doc_id {kind}, start int, runs binary, end int, source {kind}")
    blocks = sent.repartition("key").sortWithinPartitions("key")
    factors = blocks.mapInArrow(lambda batches: _parse_blocks(batches, size), f"doc_id {kind}, start int, end int, source {kind}")
    return factors.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "source")).alias("factors"))


def _cut(piece: pa.RecordBatch) -> dict[str, pa.Array]:
    """The texts without the words of their factors, and the counts of words."""
    found = find_words(piece.column("text"), NOT_SPACE)
    data, offsets = buffers(piece.column("text"))
    first = np.searchsorted(found.text, np.arange(piece.num_rows + 1))
    factors = piece.column("factors")
    spans, row = pc.list_flatten(factors), pc.list_parent_indices(factors).to_numpy()
    depth = np.zeros(len(found.text) + 1, np.int64)
    np.add.at(depth, first[row] + spans.field("start").to_numpy(), 1)
    np.add.at(depth, first[row] + spans.field("end").to_numpy(), -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    text, start, end = found.text[kept], found.start[kept], found.end[kept]
    spaced = np.append(text[1:] == text[:-1], False)[: len(kept)]
    joined = np.append(data, np.uint8(0))
    joined[end[spaced]] = 0x20
    edge = np.zeros(len(data) + 2, np.int8)
    edge[start] += 1
    edge[end + spaced] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[: len(data)].astype(bool)
    ends = np.append(0, np.cumsum(inside))[offsets].astype(np.int32)
    words, left = np.diff(first), np.bincount(text, minlength=piece.num_rows)
    return {
        "text": pa.StringArray.from_buffers(piece.num_rows, pa.py_buffer(ends), pa.py_buffer(joined[:-1][inside])),
        "n_words": pa.array(words, pa.int64()),
        "n_removed": pa.array(words - left, pa.int64()),
    }


def remove_shared(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove every passage of ``size`` words or more that also stands elsewhere, first occurrences included.

    Words are what white space separates; those that stay are joined by one
    space in ``text``. ``n_words`` counts the words before, ``n_removed`` those
    that went, and ``factors`` (see ``find_factors``) tells which, and where else
    they stand; null if nothing was found. Null and empty texts become empty
    ones, texts under ``size`` words keep all words. All rows stay, and repeated
    texts lose all their words. ``doc_id`` names one text; rows without one count
    as places of a passage but keep their own words. Other columns pass through,
    except former ones of these names.
    """
    kept = documents.drop("n_words", "n_removed", "factors")
    rows = kept.hint("merge").join(find_factors(documents, size), "doc_id", "left").select(*kept.columns, "factors")
    added = {"n_words": "long", "n_removed": "long"}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), *(f"{name} {kind}" for name, kind in added.items())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                new = _cut(piece)
                columns = {name: new.get(name, column) for name, column in zip(piece.schema.names, piece.columns, strict=True)}
                yield pa.RecordBatch.from_pydict(columns | {name: new[name] for name in added})

    return rows.mapInArrow(cut, schema)
