"""Near copies of documents, found with a forest of sorted MinHash signatures.

A document is the set of its word shingles. Documents with equal sets form a
class, and one of each class goes on. Its signature is put into several sorted
orders, each of which begins with other hashes. Documents that share the first
``DEPTH`` hashes of an order are neighbours there. Where many do, only the
nearest in the order are compared, that is, those with the longest common
beginnings: the comparison goes deeper where the region is denser.

Likely pairs are confirmed on the full sets. Where the documents of a region
are not all in one component after that, every document outside the region's
largest component is compared with all others there, and each likely pair that
would join two components is confirmed too. So a link is never missed for the
size of its region. Links and components stay distributed throughout.

A pair at the limit of 0.8 shares the beginning of an order with a chance of
0.41, and misses all 24 orders in 3 of a million cases; more alike pairs are
missed less. The estimate from the signature rejects another 3 of a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bloom import keep_possible
from ledgerlake.llm.staging import staged
from ledgerlake.llm.words import NOT_SPACE, find_words, mix, pieces, shingles
from ledgerlake.operators.components import component_of

ORDERS = 24
DEPTH = 4
NEIGHBOURS = 64
"""Documents before it in an order that a document is compared with."""
BEST = 8
"""Likeliest of them that are confirmed on the full sets."""
BEST_IN_DENSE = 2
"""The same where more than ``NEIGHBOURS`` documents share a beginning: every order there offers other neighbours."""
SLACK = 0.2
"""Five standard errors of a similarity estimated from the signature."""

BLOCK = 512
"""Documents of a region in one block where whole regions are compared."""

_COMPARED_AT_ONCE = 1 << 17
_HASHES = ORDERS * DEPTH
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of the distinct shingles, sorted by text and hash."""
    text, hashed = shingles(find_words(texts, NOT_SPACE), size)
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    return text[new], hashed[new]


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as its bytes."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def sign(documents: DataFrame, size: int) -> DataFrame:
    """Per document ``n_shingles``, ``content`` (equal for equal sets), ``regions`` and ``signature``.

    A region is the beginning of the signature in one order. The signature
    keeps a byte of each hash. Without words, all but the count are null.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, hashed = shingle_sets(piece.column("text"), size)
                count = np.bincount(text, minlength=piece.num_rows)
                filled = np.flatnonzero(count)
                first = (np.cumsum(count) - count)[filled]
                least = np.empty((len(filled), _HASHES), np.uint64)
                content = np.zeros((len(filled), 2), np.uint64)
                if len(filled):
                    for i in range(_HASHES):
                        least[:, i] = np.minimum.reduceat((hashed ^ _SEEDS[2 * i]) * (_SEEDS[2 * i + 1] | np.uint64(1)), first)
                    for i in range(2):
                        content[:, i] = np.add.reduceat(mix(hashed ^ _SEEDS[i]), first)
                least = mix(least)
                regions = np.zeros((len(filled), ORDERS), np.uint64) + np.arange(ORDERS, dtype=np.uint64)
                for step in range(DEPTH):
                    regions = mix(regions * np.uint64(31) + least[:, step::DEPTH])
                place = np.full(piece.num_rows, -1)
                place[filled] = np.arange(len(filled))
                taken = pa.array(place, mask=place < 0)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(regions.ravel().view(np.int64)), ORDERS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(count), _binary(content).take(taken), lists.take(taken), _binary(least.astype(np.uint8)).take(taken)],
                    ["doc_id", "n_shingles", "content", "regions", "signature"],
                )

    return documents.select("doc_id", "text").mapInArrow(signed, f"doc_id {kind}, n_shingles long, content binary, regions array<long>, signature binary")


def candidates(signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents that are neighbours in some order and look alike by their signatures."""
    kind = signed.schema["doc_id"].dataType.simpleString()
    places = signed.select("doc_id", F.posexplode("regions").alias("order", "region"))
    shared = places.groupBy("region").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("region")
    rows = places.join(shared, "region").join(signed.select("doc_id", "signature"), "doc_id")
    deeper = F.substring(F.concat("signature", "signature"), 1, 2 * _HASHES)
    rows = rows.select("region", deeper.substr(F.col("order") * DEPTH + (DEPTH + 1), F.lit(16)).alias("deeper"), "doc_id", "signature")
    keys = ["region", "deeper", "doc_id"]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("region", "doc_id", "signature")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, signature = np.zeros(0, np.int64), np.zeros((0, _HASHES), np.uint8)
        ids = None
        for batch in batches:
            known = len(region)
            region = np.concatenate((region, batch.column("region").to_numpy()))
            signature = np.concatenate((signature, np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, _HASHES)))
            ids = batch.column("doc_id") if ids is None else pa.concat_arrays([ids, batch.column("doc_id")])
            later, compared = np.arange(known, len(region)), np.zeros(len(region), np.int64)
            found: list[tuple[np.ndarray, ...]] = []
            for step in range(1, NEIGHBOURS + 1):
                later = later[later >= step]
                later = later[region[later] == region[later - step]]
                if not len(later):
                    break
                compared[later] = step
                alike = (signature[later] == signature[later - step]).mean(axis=1)
                likely = alike >= similarity - SLACK
                found.append((later[likely], later[likely] - step, alike[likely]))
            if found:
                b, a, alike = (np.concatenate(column) for column in zip(*found, strict=True))
                order = np.lexsort((-alike, b))
                a, b = a[order], b[order]
                best = np.arange(len(b)) - np.searchsorted(b, b) < np.where(compared[b] < NEIGHBOURS, BEST, BEST_IN_DENSE)
                a, b = ids.take(pa.array(a[best])), ids.take(pa.array(b[best]))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])
            region, signature, ids = region[-NEIGHBOURS:], signature[-NEIGHBOURS:], ids[-NEIGHBOURS:]

    pairs = rows.mapInArrow(compare, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def set_lists(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The ``shingles`` of the documents whose ``doc_id`` is wanted, as 32 bits of each hash."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, hashed = shingle_sets(piece.column("text"), size)
                ends = np.searchsorted(text, np.arange(piece.num_rows + 1))
                short = (hashed >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([short[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())], ["doc_id", "shingles"])

    texts = keep_possible(documents.select("doc_id", "text"), wanted, "doc_id", 10, max_bits=1 << 24)  # spares the shuffle most other texts
    return staged(texts.join(wanted, "doc_id", "left_semi").mapInArrow(listed, f"doc_id {kind}, shingles binary"), "shingle-sets")


def _alike(ours: pa.Scalar, theirs: pa.Scalar, percent: int) -> bool:
    ours, theirs = np.frombuffer(ours.as_buffer(), np.uint32), np.frombuffer(theirs.as_buffer(), np.uint32)
    every = np.sort(np.concatenate((ours, theirs)))
    common = int((every[1:] == every[:-1]).sum())
    return 100 * common >= percent * (len(every) - common)


def confirm(documents: DataFrame, pairs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are at least ``similarity`` alike.

    Shingles are compared by 32 bits of their hashes. Two that differ look
    equal once in four billion comparisons, which could matter only for a pair
    that misses the limit by a single shingle.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    percent = round(similarity * 100)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(ours, theirs, percent) for ours, theirs in zip(batch.column("ours"), batch.column("theirs"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = set_lists(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size)
    ours, theirs = (sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(name)) for end, name in (("a", "ours"), ("b", "theirs")))
    return pairs.join(ours, "a").join(theirs, "b").select("a", "b", "ours", "theirs").mapInArrow(compared, f"a {kind}, b {kind}")


def links_between(documents: DataFrame, signed: DataFrame, linked: DataFrame, size: int, similarity: float) -> DataFrame:
    """All links (``a``, ``b``) between documents that share a region but lie in different components so far.

    ``linked`` has the ``component_id`` of each linked ``id``. Members of a
    region's largest component are not compared with each other. The others
    are dealt in blocks, and so is the whole region; every block of the first
    meets every block of the second in a unit of its own. A pair is confirmed
    in the first order in which it shares a region.
    """
    kind = signed.schema["doc_id"].dataType.simpleString()
    percent = round(similarity * 100)
    named = signed.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    places = named.select("doc_id", "component_id", F.posexplode("regions").alias("order", "region"))
    mixed = places.groupBy("region").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most")).filter("least != most").select("region")
    places = staged(places.join(mixed, "region"), "mixed-regions")
    sizes = places.groupBy("region", "component_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("region").agg(F.max(F.struct("n", "component_id")).alias("largest"), F.sum("n").alias("n"))
    askers, blocks = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n") - F.col("largest.n"), F.col("n")))
    rows = places.join(sizes.select("region", F.col("largest.component_id").alias("largest"), askers.alias("askers"), blocks.alias("blocks")), "region")

    def dealt(asked: bool) -> DataFrame:
        held = rows if asked else rows.filter("component_id != largest")
        own, other = F.pmod(F.xxhash64("doc_id", "region"), F.col("blocks" if asked else "askers")), F.sequence(F.lit(0), F.col("askers" if asked else "blocks") - 1)
        held = held.withColumn("own", own.cast("int")).withColumn("other", F.explode(other))
        unit = F.xxhash64("region", *(("other", "own") if asked else ("own", "other")))
        return held.select(unit.alias("unit"), F.lit(asked).alias("asked"), "order", "component_id", "doc_id")

    sets = set_lists(documents, places.select("doc_id").distinct(), size)
    units = dealt(False).unionByName(dealt(True)).join(signed.select("doc_id", "regions", "signature").join(sets, "doc_id"), "doc_id")
    units = units.repartition("unit").sortWithinPartitions("unit", "asked")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # those of the last unit that ask
        for batch in batches:
            if not batch.num_rows:
                continue
            known = 0 if held is None else held.num_rows
            rows = batch if held is None else pa.concat_batches([held, batch])
            unit, order, asked = rows.column("unit").to_numpy(), rows.column("order").to_numpy(), rows.column("asked").to_numpy(zero_copy_only=False)
            component, shingled = rows.column("component_id").dictionary_encode().indices.to_numpy(), rows.column("shingles")
            length = pc.binary_length(shingled).to_numpy()
            signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, _HASHES)
            regions = rows.column("regions").flatten().to_numpy().reshape(-1, ORDERS)
            new = np.concatenate(([True], unit[1:] != unit[:-1]))
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            asking = np.concatenate(([0], np.cumsum(~asked)))
            told = known + np.flatnonzero(asked[known:])
            count = asking[told] - asking[first[told]]
            upto, done = np.concatenate(([0], np.cumsum(count))), 0
            while done < len(told):
                end = max(done + 1, int(np.searchsorted(upto, upto[done] + _COMPARED_AT_ONCE, "right")) - 1)
                b = np.repeat(told[done:end], count[done:end])
                a = np.repeat(first[told[done:end]] - upto[done:end], count[done:end]) + np.arange(upto[done], upto[end])
                apart = (component[a] != component[b]) & (100 * np.minimum(length[a], length[b]) >= percent * np.maximum(length[a], length[b]))
                a, b = a[apart], b[apart]
                likely = (signature[a] == signature[b]).mean(axis=1) >= similarity - SLACK
                a, b = a[likely], b[likely]
                here = (regions[a] == regions[b]).argmax(axis=1) == order[b]
                links = [(i, j) for i, j in zip(a[here].tolist(), b[here].tolist()) if _alike(shingled[i], shingled[j], percent)]
                ends = np.array(links, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(ends[:, side])) for side in (0, 1)], ["a", "b"])
                done = end
            held = rows.filter(pa.array((unit == unit[-1]) & ~asked))

    return units.select("unit", "asked", "order", "component_id", "doc_id", "regions", "signature", "shingles").mapInArrow(compare, f"a {kind}, b {kind}")


def group_near_copies(documents: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per ``doc_id`` its ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``similarity``. Words are split at ASCII white space,
    with A-Z in lower case. A text of fewer words is one shingle; null, empty
    and blank texts have none and are linked with nothing. ``doc_id`` is unique.
    """
    signed = staged(sign(documents, size), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    classes = staged(classes, "classes")
    members = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    pairs = staged(candidates(members, similarity), "pairs")
    linked = component_of(confirm(documents, pairs, size, similarity))
    missed = links_between(documents, members, linked, size, similarity)
    linked = component_of(missed.unionByName(linked.select(F.col("component_id").alias("a"), F.col("id").alias("b"))))
    named = classes.join(linked.withColumnRenamed("id", "class_id"), "class_id", "left")
    named = named.select("content", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "content").join(named, ["content", "n_shingles"], "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
