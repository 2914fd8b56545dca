"""Toxic passages, tagged word by word with a linear-chain conditional random field.

Training sees only whether a document is toxic. A sparse logistic model over
words and word beginnings finds what toxic documents share; words of toxic
documents that carry it are the positive tokens from which the random field
learns. The field weighs a word, its neighbours and the tag before it. Its
forward-backward marginals give the passages, and their total gives the score
of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import ALPHANUMERIC, Words, buffers, find_words, mix, pieces, span_hashes

MAX_TRAINING_DOCUMENTS = 6_000
"""Labelled documents that the model is fitted on, chosen by a hash of their id."""
MAX_TRAINING_BYTES = 64 << 20
"""Text from which no further documents are taken for fitting."""
_FIT_BYTES = 1 << 20
CHAIN_WORDS = 64
"""Words of a document that are tagged together."""
_MARGIN = 16
"""Words near the end of a chain that take their tag from one that goes on there."""
_STEM_BYTES = (4, 5, 6, 7, 8)


class Model(NamedTuple):
    features: np.ndarray
    """Sorted hashes of the words and word beginnings that count."""
    weights: np.ndarray
    state: np.ndarray
    """For the toxic tag: constant, weight of the word, weight of its neighbours."""
    moves: np.ndarray
    """Log weights of passing from tag to tag."""
    document: np.ndarray
    """Constant, weight of the expected number of toxic words (as a logarithm), weight of the surest word."""


def word_features(words: Words) -> Iterator[np.ndarray]:
    """Hashes of each word and of its beginnings; a word too short for a beginning repeats itself."""
    yield words.hash
    for size in _STEM_BYTES:
        yield span_hashes(words.sums, words.start, np.minimum(words.start + size, words.end)) ^ np.uint64(size)


def _known(hashes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` that hold one of the sorted ``features``, and the feature's number."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    filled = np.zeros(1 << 20, bool)  # passes over most words without a search
    filled[features >> np.uint64(44)] = True
    maybe = np.flatnonzero(filled[hashes >> np.uint64(44)])
    number = np.minimum(np.searchsorted(features, hashes[maybe]), len(features) - 1)
    same = features[number] == hashes[maybe]
    return maybe[same], number[same]


def word_weights(words: Words, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's features."""
    total = np.zeros(len(words.hash))
    for hashes in word_features(words):
        place, number = _known(hashes, features)
        total[place] += weights[number]
    return total


def _document_features(texts: pa.Array, only: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of text number and feature hash, or feature number where ``only`` lists the features, in runs."""
    batch = pa.RecordBatch.from_arrays([texts, pa.array(np.arange(len(texts)))], ["text", "row"])
    for piece in pieces(batch, "text", _FIT_BYTES):
        words, numbers = find_words(piece.column("text"), ALPHANUMERIC), piece.column("row").to_numpy()
        for hashes in word_features(words):
            place, feature = (np.arange(len(hashes)), hashes) if only is None else _known(hashes, only)
            row = numbers[words.text[place]]
            _, first = np.unique(feature.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(row.astype(np.uint64)), return_index=True)
            yield row[first], feature[first]


def fit_features(texts: pa.Array, toxic: np.ndarray, rounds: int = 300, penalty: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Words and word beginnings of toxic documents, weighted by a logistic model with an L1 penalty."""
    found = (feature for _, feature in _document_features(texts.filter(pa.array(toxic == 1)), None))
    features, in_toxic = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    features, in_toxic = features[in_toxic >= 3], in_toxic[in_toxic >= 3]
    in_all, useful, held = np.zeros(len(features), np.int64), np.ones(len(features), bool), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for row, column in _document_features(texts, features):
        in_all += np.bincount(column, minlength=len(features))
        useful = in_toxic > in_all * max(3 * toxic.mean(), 0.3)  # once too common, a feature stays so, and its places needn't be held
        held.append((row[useful[column]], column[useful[column]]))
    row, column = (np.concatenate(part) for part in zip(*held, strict=True))
    keep = useful[column]
    row, column, features = row[keep], (np.cumsum(useful) - 1)[column[keep]], features[useful]
    weights, ahead, constant, speed = np.zeros(len(features)), np.zeros(len(features)), 0.0, 1.0
    step = 4.0 / max(1.0, np.bincount(row).mean() if len(row) else 1.0)
    for _ in range(rounds if len(features) else 0):  # accelerated proximal gradient
        error = toxic - 1 / (1 + np.exp(-constant - np.bincount(row, ahead[column], len(toxic))))
        constant += error.mean()
        moved = ahead + step * (np.bincount(column, error[row], len(features)) / len(toxic) * 50 - penalty)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        new = np.maximum(moved, 0.0)
        ahead, weights, speed = new + (speed - 1) / faster * (new - weights), new, faster
    return features[weights > 0], weights[weights > 0]


def chains(document: np.ndarray, shift: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Place of each word in its chain, and the chain's number; chains don't cross documents.

    With ``shift`` the first chain of a document is shorter by so many words.
    """
    if not len(document):
        return document, document, 0
    begins = (_places(document) + shift) % CHAIN_WORDS == 0
    begins[np.flatnonzero(np.concatenate(([True], document[1:] != document[:-1])))] = True
    first, chain = np.flatnonzero(begins), np.cumsum(begins) - 1
    return np.arange(len(document)) - first[chain], chain, len(first)


def _places(document: np.ndarray) -> np.ndarray:
    """Number of each word in its document."""
    first = np.flatnonzero(np.concatenate(([True], document[1:] != document[:-1])))[: len(document)]
    return np.arange(len(document)) - np.repeat(first, np.diff(np.append(first, len(document))))


def tag_chances(scores: np.ndarray, moves: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each word, as if its document were one chain.

    Chains overlap by half, and each word is taken from the one in which it
    stands further from where the text was cut.
    """
    likely, _ = marginals(scores, moves, document)
    place = _places(document)
    near = (place % CHAIN_WORDS >= CHAIN_WORDS - _MARGIN) | (place % CHAIN_WORDS < _MARGIN) & (place >= CHAIN_WORDS)
    if near.any():
        likely = np.where(near, marginals(scores, moves, document, CHAIN_WORDS // 2)[0], likely)
    return likely


def marginals(scores: np.ndarray, moves: np.ndarray, document: np.ndarray, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word, and the expected number of moves from tag to tag.

    All chains are worked through side by side, one word of each at a time.
    """
    place, chain, number = chains(document, shift)
    odds, real = np.ones((CHAIN_WORDS, number)), np.zeros((CHAIN_WORDS, number), bool)
    odds[place, chain], real[place, chain] = np.exp(np.clip(scores, -30, 30)), True
    move = np.exp(moves)
    forward, backward = np.empty((CHAIN_WORDS, 2, number)), np.ones((CHAIN_WORDS, 2, number))
    for t in range(CHAIN_WORDS):
        clean, toxic = (np.ones(number), odds[0]) if t == 0 else (
            forward[t - 1, 0] * move[0, 0] + forward[t - 1, 1] * move[1, 0],
            (forward[t - 1, 0] * move[0, 1] + forward[t - 1, 1] * move[1, 1]) * odds[t],
        )
        total = clean + toxic
        forward[t, 0], forward[t, 1] = clean / total, toxic / total
    expected = np.zeros((2, 2))
    for t in range(CHAIN_WORDS - 2, -1, -1):
        clean, toxic = backward[t + 1, 0], backward[t + 1, 1] * odds[t + 1]
        before = move[0, 0] * clean + move[0, 1] * toxic, move[1, 0] * clean + move[1, 1] * toxic
        total = np.where(real[t + 1], before[0] + before[1], 2.0)
        for tag in (0, 1):
            backward[t, tag] = np.where(real[t + 1], before[tag] / total, 1.0)
        both = forward[t, 0] * before[0] + forward[t, 1] * before[1]
        for tag in (0, 1):
            for following, ahead in ((0, clean), (1, toxic)):
                expected[tag, following] += np.sum(forward[t, tag] * move[tag, following] * ahead / both, where=real[t + 1])
    forward *= backward
    return (forward[:, 1] / forward.sum(axis=1))[place, chain], expected


def _with_neighbours(weight: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Columns for the constant, the word's weight and its neighbours' weight in the same document."""
    beside = np.zeros(len(weight))
    if len(weight) > 1:
        same = document[1:] == document[:-1]
        beside[1:] += weight[:-1] * same
        beside[:-1] += weight[1:] * same
    return np.stack([np.ones(len(weight)), weight, beside])


def fit_field(weight: np.ndarray, document: np.ndarray, tags: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """State and move weights that make the given tags likeliest, by gradient ascent."""
    place, _, number = chains(document)
    inputs, state, moves = _with_neighbours(weight, document), np.array([-3.0, 1.0, 0.0]), np.zeros((2, 2))
    counted = np.zeros((2, 2))
    inner = np.flatnonzero(place[1:] > 0) + 1
    np.add.at(counted, (tags[inner - 1], tags[inner]), 1)
    speed = [np.zeros(3), np.zeros((2, 2))]
    for _ in range(rounds if number else 0):
        likely, expected = marginals(state @ inputs, moves, document)
        slopes = inputs @ (tags - likely) / max(1, tags.sum()) - 0.01 * state, (counted - expected) / max(1, tags.sum()) - 0.01 * moves
        for values, slope, held in zip((state, moves), slopes, speed, strict=True):
            held += slope**2
            values += 0.5 * slope / np.sqrt(held + 1e-9)
    return state, moves


def _summary(likely: np.ndarray, document: np.ndarray, number: int) -> np.ndarray:
    """Per document a constant, the logarithm of its expected toxic words, and its surest word."""
    surest = np.zeros(number)
    np.maximum.at(surest, document, likely)
    return np.stack([np.ones(number), np.log1p(np.bincount(document, likely * (likely > 0.1), number)), surest])


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, max_bytes: int = MAX_TRAINING_BYTES) -> Model:
    """Fit on up to ``max_documents`` documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) covers.

    Documents are taken by a hash of their id until their texts have
    ``max_bytes``. One task learns from them, so only the model reaches the
    driver. Rows without a label are left out. Without a toxic example no word
    counts and every score is low.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.filter("toxic is not null").select("doc_id", "toxic").orderBy(order, "doc_id").limit(max_documents)
    shown = (F.col("toxic") == 1) | (F.pmod(order, F.lit(5)) == 0)  # all toxic documents and a fifth of the others settle the field's seven weights
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(order.alias("order"), "text", "toxic", shown.alias("shown"))

    def learn_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch, "text", _FIT_BYTES):
                if size < max_bytes:
                    held.append(piece)
                    size += piece.column("text").nbytes
        if held:
            taken = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            yield pa.RecordBatch.from_pydict({name: pa.array([np.ascontiguousarray(part).tobytes()], pa.binary()) for name, part in learn(taken)._asdict().items()})

    found = sample.repartition(1).sortWithinPartitions("order").mapInArrow(learn_once, ", ".join(f"{name} binary" for name in Model._fields)).first()
    if found is None:
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.array([-3.0, 1.0, 0.0]), np.zeros((2, 2)), _fit_logistic(np.zeros((3, 0)), np.zeros(0)))
    features, *values = (np.frombuffer(part, np.uint64 if name == "features" else np.float64) for name, part in found.asDict().items())
    weights, state, moves, document = values
    return Model(features, weights, state, moves.reshape(2, 2), document)


def learn(sample: pa.Table) -> Model:
    """The model for texts (``text``) labelled as ``toxic`` or not; the field learns from those ``shown`` to it."""
    sample = sample.combine_chunks()
    texts = pa.concat_arrays(sample["text"].chunks)
    toxic = sample["toxic"].to_numpy().astype(float)
    features, weights = fit_features(texts, toxic)
    batch = pa.RecordBatch.from_arrays([texts, pa.array(np.arange(len(texts)))], ["text", "row"])
    weighed = []  # few words have a weight, so only those are held
    for piece in pieces(batch, "text", _FIT_BYTES):
        words = find_words(piece.column("text"), ALPHANUMERIC)
        weight = word_weights(words, features, weights)
        some = np.flatnonzero(weight)
        weighed.append((piece.column("row").to_numpy(), np.bincount(words.text, minlength=piece.num_rows), some, weight[some]))

    def all_words() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Weight and document of each word, run by run."""
        for rows, count, some, held in weighed:
            weight = np.zeros(count.sum())
            weight[some] = held
            yield weight, np.repeat(rows, count)

    in_field = sample["shown"].to_numpy(zero_copy_only=False).astype(bool)
    weight = np.concatenate([np.zeros(0), *(weight[in_field[document]] for weight, document in all_words())])
    document = np.concatenate([np.zeros(0, np.int64), *(document[in_field[document]] for _, document in all_words())])
    heaviest = np.zeros(len(texts))
    np.maximum.at(heaviest, document, weight)
    usual = np.median(heaviest[(toxic == 1) & (heaviest > 0)]) if (heaviest[toxic == 1] > 0).any() else np.inf
    tags = ((weight > usual / 2) & (toxic[document] == 1)).astype(np.int64)
    state, moves = fit_field(weight, document, tags)
    summary = np.stack([np.ones(len(texts)), np.zeros(len(texts)), np.zeros(len(texts))])
    for weight, document in all_words():
        if len(document):
            likely = tag_chances(state @ _with_neighbours(weight, document), moves, document)
            first, last = document[0], document[-1] + 1
            summary[:, first:last] = _summary(likely, document - first, last - first)
    return Model(features, weights, state, moves, _fit_logistic(summary, toxic))


def _fit_logistic(inputs: np.ndarray, target: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Newton's method with a small ridge."""
    values = np.zeros(len(inputs))
    for _ in range(rounds if len(target) else 0):
        chance = 1 / (1 + np.exp(-np.clip(values @ inputs, -30, 30)))
        slope = inputs @ (target - chance) - 0.1 * values
        values = values + np.linalg.solve((inputs * (chance * (1 - chance))) @ inputs.T + 0.1 * np.eye(len(inputs)), slope)
    return values if len(target) else np.array([-5.0, 0.0, 0.0])


def tag(texts: pa.Array, model: Model) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
    """Score from 0 to 1 of each text, and its toxic passages in code points, end exclusive."""
    data, offsets = buffers(texts)
    words = find_words(texts, ALPHANUMERIC)
    likely = tag_chances(model.state @ _with_neighbours(word_weights(words, model.features, model.weights), words.text), model.moves, words.text)
    scores = 1 / (1 + np.exp(-np.clip(model.document @ _summary(likely, words.text, len(texts)), -30, 30)))
    passages: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    found = np.flatnonzero(likely >= 0.5)
    if len(found):
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        joined = np.concatenate(([False], (np.diff(found) == 1) & (words.text[found[1:]] == words.text[found[:-1]])))
        first = found[~joined]
        last = found[np.append(np.flatnonzero(~joined)[1:] - 1, len(found) - 1)]
        base = points[offsets[words.text[first]]]
        for text, start, end in zip(words.text[first].tolist(), (points[words.start[first]] - base).tolist(), (points[words.end[last]] - base).tolist(), strict=True):
            passages[text].append({"start": start, "end": end})
    return scores, passages


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity`` and ``toxic_passages`` from the ``text`` alone; other columns pass through.

    Null and empty texts get the score of a text without toxic words. Former
    columns of the two names are replaced.
    """
    added = ("toxicity", "toxic_passages")
    kept = documents.select(*(f"`{name}`" for name in documents.columns if name not in added))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "toxicity double", "toxic_passages array<struct<start:int,end:int>>"])
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                scores, passages = tag(piece.column("text"), model)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores), pa.array(passages, passage)], [*piece.schema.names, *added])

    return kept.mapInArrow(score, schema)
