"""Words and their 64-bit hashes for a whole Arrow batch of texts at once.

Tasks that compare word sequences call these helpers on the batch's own
UTF-8 buffer, so no Python object is made per word. Batches are cut into
pieces of a megabyte, which bounds the memory of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Sums(NamedTuple):
    """Running sums over a sequence, every value weighted by a power of its place."""

    before: np.ndarray
    """Sum of the values before each place."""
    scale: np.ndarray
    """Takes the weight of each place away again."""


class Words(NamedTuple):
    """Words of a run of texts, in text order."""

    text: np.ndarray
    """Index of the text that holds the word."""
    start: np.ndarray
    """First byte of the word in the run's buffer."""
    end: np.ndarray
    """Byte after the word."""
    hash: np.ndarray
    """64-bit hash of the word with A-Z lower-cased."""
    sums: Sums
    """From these ``span_hashes`` gets the hash of any part of the buffer."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
"""A 64-bit value for each byte; A-Z have those of a-z."""
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first powers of a number modulo 2**64, from 1."""
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
"""Bytes of words that white space separates."""
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""Bytes of words that ASCII punctuation and white space separate."""


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts end to end, and the offsets of each text; null counts as empty."""
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with up to ``limit`` bytes of text; a longer text is a run of its own."""
    _, offsets = buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """All maximal runs of ``word_bytes`` in each text."""
    data, offsets = buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), running_sums(np.zeros(0, np.uint64)))
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = running_sums(_BYTE_VALUES[data])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hashes(sums, start, end), sums)


def running_sums(values: np.ndarray) -> Sums:
    """Sums from which the hash of any span of the values follows."""
    before = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=before[1:])
    return Sums(before, _powers(_BASE_INVERSE, len(values) + 1))


def span_hashes(sums: Sums, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each span; equal content gives equal hashes wherever it stands."""
    return mix((sums.before[end] - sums.before[start]) * sums.scale[start])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each run of ``size`` words; a text with fewer words gives one run of all of them."""
    texts, hashes = words.text, words.hash
    if not len(texts):
        return texts, hashes
    first = np.flatnonzero(np.concatenate(([True], texts[1:] != texts[:-1])))
    count = np.diff(np.append(first, len(texts)))
    place = np.arange(len(texts)) - np.repeat(first, count)
    left = np.repeat(count, count) - place
    combined = hashes.copy()
    for step in range(1, size):
        following = np.zeros_like(hashes)
        following[:-step or None] = hashes[step:]
        combined = np.where(left > step, mix(combined * _BASE + following), combined)
    keep = (left >= size) | (place == 0)
    return texts[keep], combined[keep]
