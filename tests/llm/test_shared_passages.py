"""Passages that stand more than once, against counting every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import shared_passages
from ledgerlake.llm.shared_passages import find_factors, remove_shared
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    words = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    runs = {doc_id: [tuple(held[i : i + size]) for i in range(len(held) - size + 1)] for doc_id, held in words.items()}
    count = Counter(run for held in runs.values() for run in held)
    result = {}
    for doc_id, held in words.items():
        gone = {i + step for i, run in enumerate(runs[doc_id]) if count[run] > 1 for step in range(size)}
        result[doc_id] = len(held), len(gone), " ".join(word for i, word in enumerate(held) if i not in gone)
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    chosen = random.Random(5)
    made_up = [(i, " ".join(chosen.choice("abcdE") for _ in range(chosen.randrange(40)))) for i in range(200)]
    odd = [None, "", " \n\t", "x " * 3000, "Ünï code and\x0bmore", "a  b\r\nc", "a  b\r\nc"]
    return made_up + list(enumerate(odd, 1000))


@pytest.mark.parametrize("size", [1, 4, 12])
def test_every_repeated_run_goes(spark, rows, size):
    found = remove_shared(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found.collect()} == expected(rows, size)


def test_pieces_and_common_anchors_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(shared_passages, "PIECE_BYTES", 200)
    monkeypatch.setattr(shared_passages, "_RUN", 3)
    found = remove_shared(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 9)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found.collect()} == expected(rows, 9)


def test_factors_name_a_source_that_holds_the_words(spark, rows):
    words = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    found = find_factors(spark.createDataFrame(rows, "doc_id long, text string"), 6).select("doc_id", F.explode("factors").alias("f")).select("doc_id", "f.*").collect()
    assert found
    for doc_id, start, end, source in found:
        passage, held = words[doc_id][start:end], words[source]
        places = [i for i in range(len(held)) if held[i : i + len(passage)] == passage]
        assert len(passage) >= 6 and set(places) - ({start} if source == doc_id else set())


def test_a_passage_with_other_words_on_each_side(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(i, " ".join([*(f"l{i}x{j}" for j in range(i % 50)), passage, f"r{i}"])) for i in range(400)]
    found = remove_shared(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: r["n_removed"] for r in found.collect()} == dict.fromkeys(range(400), 40)


def test_other_columns_pass_and_an_empty_table_stays_empty(spark):
    rows = spark.createDataFrame([(1, "a b", 7, None), (None, "a b", 8, "x")], "doc_id long, text string, N_Words int, source string")
    found = remove_shared(rows, 2)
    assert found.columns == ["doc_id", "text", "source", "factors", "n_words", "n_removed"]
    assert {(r["doc_id"], r["text"], r["source"]) for r in found.collect()} == {(1, "", None), (None, "a b", "x")}
    assert remove_shared(rows.limit(0)).count() == 0
