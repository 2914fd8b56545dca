"""Byte-level BPE: texts to token ids and back, by a public rank file.

A word (a match of the split pattern) starts as single bytes. Adjacent parts
whose union has the lowest rank are merged until no union has one. Spark's
higher-order functions fold these merges over the parts of the corpus's
frequent words, each taken once, with the ranks in a broadcast table; tasks then
look the words up. The fold takes about 0.2 ms a word, too long for the
millions of words that hardly repeat, so ``tiktoken`` merges those by the same
ranks where they occur. Both give the same tokens.

Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged
from ledgerlake.llm.warc import open_store
from ledgerlake.llm.words import buffers, pieces, running_sums, span_hashes
from ledgerlake.session import new_work_dir

TABLE_WORDS = 200_000
"""Most frequent words that are folded and looked up."""
WORD_GROUPS = 1000
"""Groups in which these words are folded."""
LONG_WORD = 64
"""Bytes from which a word isn't folded: the time grows with the square of the length."""
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_SLOTS = 262_139
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def _classes() -> np.ndarray:
    """Class of each code point: white space, letter, number or other."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return table


_CLASSES = _classes()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Matches of ``PATTERN`` in all texts: text index, first byte, last byte + 1, and hash.

    A word begins where the class of the characters changes. One space before
    letters, numbers or other signs belongs to them; the rest of the white
    space is a word of its own. An apostrophe takes the ending of a contraction.
    """
    data, offsets = buffers(texts)
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    none = np.zeros(0, np.int64)
    if not len(code):
        return none, none, none, none.astype(np.uint64)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # first byte of each character
    borders = np.searchsorted(at, offsets)
    kind = _CLASSES[code]
    first = np.zeros(len(code) + 1, bool)
    first[borders] = True
    change = first.copy()
    change[1:-1] |= kind[1:] != kind[:-1]
    change[-1] = True
    begins = change[:-1].copy()
    after_space = np.concatenate(([False], code[:-1] == 0x20)) & ~first[:-1]
    begins &= ~((kind != _SPACE) & after_space)
    begins |= (kind == _SPACE) & change[1:] & ~first[1:]
    quotes = np.flatnonzero((code == 0x27) & begins & change[:-1] & change[1:] & ~first[1:])
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        size = len(ending)
        fits = quotes[quotes + size < len(code)]
        for step, letter in enumerate(ending, 1):
            fits = fits[(code[fits + step] == ord(letter)) & ~first[fits + step]]
        begins[fits + 1] = False
        rest = fits + size + 1
        rest = rest[rest < len(code)]
        begins[rest[(kind[rest] == _LETTER) & ~first[rest]]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(code))
    text = np.searchsorted(borders, start, "right") - 1
    return text, at[start], at[end], span_hashes(running_sums(code.astype(np.uint64) + np.uint64(1)), start, end)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file, given as a path or URI."""
    store, inner = open_store(path)
    with store.open_input_stream(inner, compression=None) as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.read().splitlines())}


def _places(left, right) -> tuple:
    """The two places in the merge table where a pair of tokens may stand, for numbers or columns."""
    return (left * 577783 + right * 613651) % _SLOTS, (left * 319993 + right * 570929) % _SLOTS


def merge_table(ranks: dict[bytes, int]) -> list[int]:
    """All pairs of tokens that join to a token, packed with its id into a table of fixed size.

    Each pair stands at one of its two places; a pair that finds both taken
    moves another one to that one's second place.
    """
    table = [-1] * _SLOTS
    for token, joined in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is None or right is None:
                continue
            entry, place = (left << _ID_BITS | right) << _ID_BITS | joined, None
            for _ in range(500):
                pair = entry >> _ID_BITS
                first, second = _places(pair >> _ID_BITS, pair & _ID_MASK)
                place = first if table[first] < 0 else second if place == first or table[second] < 0 else first
                entry, table[place] = table[place], entry
                if entry < 0:
                    break
            else:
                raise ValueError("the merge table is too small for these ranks")
    return table


def _once(value: Column, use) -> Column:
    """Apply ``use`` to a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), 0)


def fold_merges(words: DataFrame, merges: list[int]) -> DataFrame:
    """The token ``ids`` of each ``word``, given as one id for each byte, beside its ``hash``.

    Words meet the merge table in groups, so the table is broadcast once and
    copied for few rows, and the query plan doesn't spell it out.
    """
    spark = words.sparkSession
    table = spark.createDataFrame(pa.table({"merges": pa.array([merges], pa.list_(pa.int64()))}))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = words.withColumn("group", F.pmod("hash", F.lit(WORD_GROUPS))).repartition(tasks, "group")
    groups = groups.groupBy("group").agg(F.collect_list(F.struct("hash", "word")).alias("words")).crossJoin(F.broadcast(table))
    folded = F.transform("words", lambda held: F.struct(held["hash"].alias("hash"), _fold(held["word"], F.col("merges")).alias("ids")))
    return groups.select(F.inline(folded))


def _fold(parts: Column, table: Column) -> Column:
    def joined(left: Column, right: Column) -> Column:
        """Id of the token that a pair makes, or a number above all ids."""
        pair = F.shiftleft(left, _ID_BITS).bitwiseOR(right)
        entries = [F.get(table, place.cast("int")) for place in _places(left, right)]
        ids = [F.when(F.shiftright(entry, _ID_BITS) == pair, entry.bitwiseAND(F.lit(_ID_MASK))) for entry in entries]
        return F.coalesce(*ids, F.lit(_ID_MASK).cast("long"))

    def merge(held: Column) -> Column:
        pairs = F.transform(held, lambda part, i: F.shiftleft(F.when(i < F.size(held) - 1, joined(part, F.get(held, i + 1))).otherwise(F.lit(_ID_MASK).cast("long")), _ID_BITS) + i)

        def apply(best: Column) -> Column:
            """``best`` is the lowest id that a merge gives, with the place of the leftmost such pair."""
            at = best.bitwiseAND(F.lit(_ID_MASK)).cast("int")
            merged = F.concat(F.slice(held, 1, at), F.array(F.shiftright(best, _ID_BITS)), F.slice(held, at + 3, F.size(held)))
            return F.when(F.shiftright(best, _ID_BITS) == _ID_MASK, F.concat(held, F.array(F.lit(-1).cast("long")))).otherwise(merged)

        return F.when(F.element_at(held, -1) < 0, held).otherwise(_once(F.array_min(pairs), apply))

    merged = F.aggregate(parts, parts.cast("array<bigint>"), lambda held, _: merge(held))  # a last -1 tells that nothing is left to merge
    return F.array_remove(merged, -1).cast("array<int>")


def _byte_ids(words: list[bytes], ranks: dict[bytes, int]) -> pa.Array:
    """Each word as the ids of its single bytes."""
    ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
    ends = np.cumsum([0, *map(len, words)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[np.frombuffer(b"".join(words), np.uint8)], pa.int32()))


def _count_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Words that a task meets more than once, with their number; those that are tokens are left out."""
    hashes, counts, names = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

    def repeated() -> pa.RecordBatch:
        often = np.flatnonzero(counts > 1)
        often = often[[names[i] not in ranks for i in often]] if len(often) else often
        return pa.RecordBatch.from_pydict({"hash": hashes[often].astype(np.int64), "word": _byte_ids(list(names[often]), ranks), "count": counts[often]})

    for batch in batches:
        for piece in pieces(batch, "text"):
            _, start, end, found = split_words(piece.column("text"))
            short = end - start < LONG_WORD
            start, end, found = start[short], end[short], found[short]
            new, first, number = np.unique(found, return_index=True, return_counts=True)
            data = buffers(piece.column("text"))[0].tobytes()
            slot = np.minimum(np.searchsorted(hashes, new), max(len(hashes) - 1, 0))
            known = hashes[slot] == new if len(hashes) else np.zeros(len(new), bool)
            counts[slot[known]] += number[known]
            fresh = first[~known]
            words = np.array([data[i:j] for i, j in zip(start[fresh].tolist(), end[fresh].tolist(), strict=True)] + [None], object)[:-1]
            hashes, counts, names = np.concatenate((hashes, new[~known])), np.concatenate((counts, number[~known])), np.concatenate((names, words))
            order = np.argsort(hashes, kind="stable")
            hashes, counts, names = hashes[order], counts[order], names[order]
            if len(hashes) > 600_000:
                yield repeated()
                hashes, counts, names = hashes[:0], counts[:0], names[:0]
    yield repeated()


def frequent_words(documents: DataFrame, ranks: dict[bytes, int], merges: list[int], limit: int = TABLE_WORDS) -> str:
    """Store the tokens of up to ``limit`` frequent words of the corpus; returns the folder."""
    counted = documents.select("text").mapInArrow(lambda batches: _count_words(batches, ranks), "hash long, word array<int>, count long").groupBy("hash").agg(F.first("word").alias("word"), F.sum("count").alias("count"))
    counted = staged(counted, "word-counts")
    sizes = {row["size"]: row["n"] for row in counted.groupBy(F.floor(F.log2("count") * 8).alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    least, total = None, 0
    for size in sorted(sizes, reverse=True):
        total += sizes[size]
        if total > limit:
            break
        least = size
    often = counted.filter(F.floor(F.log2("count") * 8) >= least) if least is not None else counted.limit(0)
    folder = new_work_dir(documents.sparkSession, "word-tokens")
    fold_merges(often, merges).write.parquet(folder)
    return folder


def _read_table(folder: str, ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the words, and where the tokens of each begin among all tokens.

    A word that is a token stands for itself.
    """
    texts = [token for token in ranks if token.decode("utf-8", "ignore").encode() == token]
    code = np.frombuffer(b"".join(texts).decode().encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *(len(token.decode()) for token in texts)])
    whole = span_hashes(running_sums(code.astype(np.uint64) + np.uint64(1)), ends[:-1], ends[1:])
    store, path = open_store(folder)
    rows = pq.read_table(path, filesystem=store)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), pa.array([ranks[token] for token in texts], pa.int32()))
    hashes, first = np.unique(np.concatenate((whole, rows["hash"].to_numpy().view(np.uint64))), return_index=True)
    ids = pa.concat_arrays([lists, *(chunk.cast(lists.type) for chunk in rows["ids"].chunks)]).take(pa.array(first))
    return hashes, ids.offsets.to_numpy().astype(np.int64), ids.values.to_numpy()


def encode(documents: DataFrame, ranks: dict[bytes, int], column: str = "tokens", limit: int = TABLE_WORDS) -> DataFrame:
    """Add the token ids of the whole ``text`` as ``column``; null and empty texts have none.

    Special tokens are ordinary text. Other columns pass through, except a
    former one of that name.
    """
    merges = merge_table(ranks)
    folder = frequent_words(documents, ranks, merges, limit)
    kept = documents.drop(column)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"`{column}` array<int>"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merger = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        hashes, begins, tokens = _read_table(folder, ranks)
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, start, end, found = split_words(piece.column("text"))
                slot = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                rare = np.flatnonzero(hashes[slot] != found)
                _, first, which = np.unique(found[rare], return_index=True, return_inverse=True)
                data = buffers(piece.column("text"))[0].tobytes()
                merged = [merger.encode_ordinary(data[i:j].decode()) for i, j in zip(start[rare[first]].tolist(), end[rare[first]].tolist(), strict=True)]
                size = np.array([len(ids) for ids in merged], np.int64)
                begin, count = begins[slot], begins[slot + 1] - begins[slot]
                begin[rare], count[rare] = (len(tokens) + np.cumsum(size) - size)[which], size[which]
                source = np.concatenate((tokens, np.array([i for ids in merged for i in ids], np.int32)))
                ends = np.cumsum(count)
                ids = source[np.arange(count.sum()) + np.repeat(begin - (ends - count), count)]
                offsets = np.append(0, ends)[np.searchsorted(text, np.arange(piece.num_rows + 1))]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], [*piece.schema.names, column])

    return kept.mapInArrow(look_up, schema)


def decode(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of a list of token ids."""
    names = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        names[rank] = token.hex()
    table = F.from_json(F.lit(json.dumps(names)), "array<string>")
    return F.unhex(F.array_join(F.transform(tokens, lambda token: F.get(table, token)), ""))


def token_bytes(tokens: Column, count: int) -> Column:
    """The ids, all below ``count``, as unsigned 32-bit integers with the lowest byte first."""
    table = F.from_json(F.lit(json.dumps([i.to_bytes(4, "little").hex() for i in range(count)])), "array<string>")
    return F.unhex(F.array_join(F.transform(tokens, lambda token: F.get(table, token)), ""))
