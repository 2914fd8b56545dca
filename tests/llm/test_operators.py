"""Corpus operators on small tables, against plain Python versions of the same rule."""

from __future__ import annotations

import gzip
import os
import random
import time
import tracemalloc
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from ledgerlake.llm import byte_pairs, disclosure, near_copies, phrase_index, repeated_lines, toxicity, url_rules, warc, winnowing
from ledgerlake.llm.bloom import keep_possible
from ledgerlake.llm.main_text import extract_main_text
from pyspark.sql import functions as F

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
LONG = " ".join(WORDS[i * 7 % 20] + str(i) for i in range(60))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(1, LONG), (2, LONG), (3, LONG + " end"), (4, None), (5, ""), (6, "one"), (7, " \n "), (8, "x" * 5000), (9, "Ünï " * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_main_text_keeps_the_article_only():
    page = "<nav><a>Menu</a></nav><article><h1>T &amp; t</h1><p>One,  two<p>Three<div class='comments'><p>No</div></article><footer>F</footer>"
    assert extract_main_text(page) == "T & t\nOne, two\nThree"
    assert [extract_main_text(x) for x in (None, "", "<script>a</p>", "plain")] == ["", "", "", "plain"]


def test_a_wrapper_named_like_an_aside_keeps_its_article():
    inner = "<div class='sidebar'><p>Aside</div><article><p>One, two<p>Three</article>"
    for wrapper in ("div class='layout has-sidebar'", "form action='/'"):
        assert extract_main_text(f"<body><{wrapper}>{inner}</{wrapper.split()[0]}><footer>F</footer>") == "One, two\nThree"


def test_equal_texts_have_equal_fingerprints(texts):
    marks = winnowing.fingerprint(F.col("text"))
    rows = {r[0]: r[1:] for r in texts.select("doc_id", marks, winnowing.digest(marks)).collect()}
    assert rows[1] == rows[2] and rows[4][0] == rows[5][0] == rows[7][0] == [] and len(rows[6][0]) == 1
    assert set(rows[1][0][:-3]) <= set(rows[3][0])


def test_next_row_goes_round(spark):
    ids = [3, 9, 20, 21, 400]
    rows = winnowing.with_next(spark.createDataFrame([(i, i) for i in ids], "id long, v long"), "id", {"v": "after"}, parts=3)
    assert {r["id"]: r["after"] for r in rows.collect()} == {400: 21, 21: 20, 20: 9, 9: 3, 3: 400}


def test_near_copies_form_groups(texts):
    found = {r["doc_id"]: r["component_id"] for r in near_copies.group_near_copies(texts, size=2).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert near_copies.group_near_copies(texts.limit(0)).count() == 0


def test_a_large_region_hides_no_link(spark, monkeypatch):
    """A document whose only partner stands among many that are nearly as alike finds it."""
    common = [f"w{i}" for i in range(200)]

    def changed(own: str, places: range) -> str:
        return " ".join(f"{own}{i}" if i in places else word for i, word in enumerate(common))

    # Each of the many has 24 words of its own, spread out, so no two of them reach the limit.
    rows = [(i, changed(f"x{i}n", range(i % 8, 192, 8))) for i in range(200)]
    rows += [(1000 + i, rows[i * 9][1] + " " + " ".join(f"z{i}n{k}" for k in range(36))) for i in range(20)]
    for name, limit in (("NEIGHBOURS", 1), ("BEST", 0), ("BEST_IN_DENSE", 0)):  # the first, narrow comparison finds nothing
        monkeypatch.setattr(near_copies, name, limit)
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    sets = {i: {*zip(words := text.split(), words[1:])} for i, text in rows}
    least = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                least[j] = least[i]
    found = {r["doc_id"]: r["component_id"] for r in near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()}
    assert found == least and found[1001] == 9


def test_the_estimate_rejects_few_true_pairs():
    hashes, limit = near_copies.ORDERS * near_copies.DEPTH, 0.8 - near_copies.SLACK
    assert sum(comb(hashes, k) * 0.8**k * 0.2 ** (hashes - k) for k in range(hashes) if k / hashes < limit) < 1e-5


def test_passages_are_found_word_by_word(spark, texts):
    quoted = " ".join(LONG.split()[20:35])
    items = spark.createDataFrame([(1, quoted.upper()), (2, None), (3, "one"), (4, "not there")], "item_id long, text string")
    found = phrase_index.find_passages(texts, items).withColumn("hit", phrase_index.words_hit(F.col("matches")))
    rows = {r["doc_id"]: (r["hit"], {m["item_id"] for m in r["matches"]}) for r in found.collect()}
    assert rows[1] == rows[3] == (15, {1}) and rows[6] == (1, {3}) and rows[4] == rows[8] == (0, set())


def test_archives_read_back_in_ranges(spark, scratch_dir):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", None if i == 4 else "same" if i % 2 else f"page {i}" * 50) for i in range(40)], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"{scratch_dir}/warc")
    rows = {r["page_id"]: r for r in warc.read_archives(spark, files, range_bytes=700).collect()}
    assert len(rows) == 40 and rows[1]["record_type"] == "response" and rows[3]["refers_to"] == 1 and rows[3]["url"] is None
    assert rows[3]["payload_bytes"] == 4 and rows[4]["payload_bytes"] == 0 and rows[2]["payload"] == b"page 2" * 50


def test_tokens_match_and_decode(texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode(texts, ranks).withColumn("back", byte_pairs.decode(F.col("tokens"), ranks)).collect()
    for row in rows:
        assert row["tokens"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_later_passages_go(spark):
    passage = "".join(f"This is sentence {w} of the passage. " for w in WORDS[:5])
    rows = spark.createDataFrame([(1, passage), (2, "Before it all. " + passage + "After."), (3, None), (4, "short")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in repeated_lines.remove_repeats(rows).collect()}
    assert found == {1: passage, 2: "Before it all. After.", 3: None, 4: "short"}


def test_no_document_keeps_fifty_words_of_an_earlier_one(spark):
    draw = random.Random(7)

    def prose(words: int, ends: str) -> str:
        return " ".join(draw.choice(WORDS) + str(draw.randrange(90)) * (i % 3 == 0) + draw.choice(WORDS)[-1] + draw.choice(ends) for i in range(words)).replace("| ", "\n").replace("_", "")

    passages = [prose(90, ends) for ends in ("____________.", "______,", "_", ".!", "|", "_____|__.,")]
    texts = [f"{prose(30, '____.')} {passages[i % 6]} {prose(20 + i, '___,__.')}" for i in range(36)]
    rows = {r["doc_id"]: r for r in repeated_lines.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = rows[i]["text"].split()
        runs = {tuple(words[at : at + 50]) for at in range(len(words) - 49)}
        assert not runs & seen, i
        assert (rows[i]["text"] == text) == (i < 6)
        assert words[:25] == text.split()[:25] and words[-15:] == text.split()[-15:]
        seen |= runs


def test_the_first_occurrence_stays_whole(spark):
    line = "The same line of some thirty characters.\n"
    rows = spark.createDataFrame([(1, line * 5), (2, line * 3), (3, "}\n" * 20)], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in repeated_lines.remove_repeats(rows).collect()}
    assert found == {1: (line * 3, 2), 2: ("", 3), 3: ("}\n" * 20, 0)}


def test_repeats_are_found_in_one_pass_over_the_windows(spark):
    found = repeated_lines.remove_repeats(spark.createDataFrame([(1, "a text")], "doc_id long, text string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 1, plan


def test_personal_data_by_form():
    # Addresses and numbers made up for the test.
    text = "é a.b@c.example x@y, 10.0.0.255 1.2.3.256; 4111 1111 1111 1111 +44 20 7946 0000."
    found = [(kind, text[start:end]) for kind, start, end in disclosure.find_entities(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0000")]
    assert disclosure.find_entities(None) == disclosure.find_entities("a" * 100_000) == []


def test_words_beside_an_entity_are_disclosures(spark):
    # The address is made up for the test.
    rows = [(i, f"{WORDS[i]} {WORDS[i + 1]} zanzibar jo@mail.example") for i in range(6)] + [(i, f"plain {WORDS[i % 20]} text") for i in range(6, 60)]
    found = {r["doc_id"]: r for r in disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    word = found[2]["revealing"][0]
    assert rows[2][1][word["start"] : word["end"]] == "zanzibar" and found[9]["revealing"] == []


def test_a_name_beside_a_single_number_is_a_disclosure(spark):
    # Names and numbers are made up for the test.
    rows = [(i, f"plain {WORDS[i % 20]} text to call") for i in range(400)] + [(400, "to call Quillfeather +44 20 7946 0001 plain text")]
    row = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 400").first()
    assert [rows[400][1][w["start"] : w["end"]] for w in row["revealing"]] == ["Quillfeather"]


def test_copies_and_capitals_hide_no_disclosure(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"{WORDS[i % 3]} ÉLODIE jo@mail.example") for i in range(30)] + [(i, f"plain {WORDS[i % 20]} text {i}") for i in range(30, 300)]
    row = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 4").first()
    assert "ÉLODIE" in [rows[4][1][w["start"] : w["end"]] for w in row["revealing"]]


def test_toxicity_is_learnt_from_document_labels(spark):
    rows = [(i, f"{WORDS[i % 20]} {WORDS[i * 3 % 20]} " + ("grumblefoo you " if i % 4 == 0 else "") + WORDS[i * 7 % 20]) for i in range(400)] + [(400, None), (401, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_documents(documents, toxicity.fit(documents, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and scores[400] == scores[401] < 0.5


def test_toxic_examples_may_stand_last(spark):
    filler = " ".join(WORDS * 100)
    rows = [(i, f"{filler} {i} " + ("grumblefoo you " if i >= 360 else "") + WORDS[i * 7 % 20]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, int(i >= 360)) for i in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_documents(documents, toxicity.fit(documents, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i >= 360) for i in scores)


def test_longest_url_rule_decides(spark):
    rules = [url_rules.Rule("allow", "com", "/"), url_rules.Rule("block", "example.com", "/en/")]
    urls = ["http://a.Example.com/en/1", "http://example.com/fr", "http://example.com", "x", None, "http://notexample.com/en/1"]
    rows = url_rules.judge_urls(spark, spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    found = {r["url"]: (r["rule"], r["verdict"]) for r in rows}
    assert found == dict(zip(urls, [("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow")]))


def test_long_words_beside_an_entity_are_taken_whole(spark):
    word = "x" * 300
    rows = [(i, "plain words only") for i in range(50)] + [(50, f"{word} call +44 20 7946 0000 {word}y")]
    row = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 50").first()
    assert {(w["start"], w["end"]) for w in row["revealing"]} >= {(0, 300), (len(rows[-1][1]) - 301, len(rows[-1][1]))}


def test_tags_do_not_depend_on_where_chains_are_cut():
    scores, moves = np.full(400, -1.0), np.array([[1.5, -1.5], [-1.5, 1.5]])
    scores[50:350] = np.where(np.arange(300) % 3 == 0, 2.0, -0.3)
    document = np.repeat([0, 1], [390, 10])
    likely = toxicity.tag_chances(scores, moves, document)
    moved = toxicity.tag_chances(np.concatenate((np.full(21, -1.0), scores)), moves, np.concatenate((np.zeros(21, int), document)))[21:]
    assert np.abs(likely - moved)[30:380].max() < 0.01


def test_fitting_stops_at_the_given_size(spark):
    documents = spark.createDataFrame([(i, "vile words here" if i % 4 == 0 else "kind words here") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    assert len(toxicity.fit(documents, labels).features) > 0
    for model in (toxicity.fit(documents, labels, max_bytes=0), toxicity.fit(documents.limit(0), labels)):
        assert len(model.features) == 0 and max(r["toxicity"] for r in toxicity.score_documents(documents, model).collect()) < 0.5


def test_stray_quotes_and_inline_names_lose_no_text():
    page = "<article><p data=5'>First part</p><p>We don't <span class='notice'>notice</span> it</p><p title='a > b' id = \"x>y\">Last</p></article>"
    assert extract_main_text(page) == "First part\nWe don't notice it\nLast"


def test_elements_left_open_take_no_more_than_linear_time():
    items = "".join(f"<span><li>{i}</li>" for i in range(100_000))
    start = time.process_time()
    assert len(extract_main_text(f"<li><ul>{items}</ul>").split("\n")) == 100_000
    assert time.process_time() - start < 60


def test_archives_from_elsewhere_read_through(spark, scratch_dir):
    # made-up records, one of them deliberately corrupted
    def record(kind: str, head: str, block: bytes) -> bytes:
        return gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http;msgtype=response\r\n"
    broken = bytearray(record("response", "WARC-Record-ID: <urn:uuid:3>\r\n" + http, os.urandom(40_000)))
    broken[30_000:30_100] = bytes(100)
    members = [
        record("warcinfo", "WARC-Record-ID: <urn:uuid:1>\r\n", b"software: none\r\n"),
        record("response", "WARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI: http://a/\r\n" + http, b"HTTP/1.1 200 OK\r\n\r\nbody"),
        bytes(broken),
        record("revisit", "WARC-Refers-To: <urn:uuid:2>\r\n" + http, b"HTTP/1.1 200 OK\r\n\r\n"),
    ]
    path = f"{scratch_dir}/other.warc.gz"
    with open(path, "wb") as file:
        file.write(b"".join(members))
    for size in (1000, 1 << 20):
        rows = warc.read_archives(spark, spark.createDataFrame([(path, sum(map(len, members)))], "path string, bytes long"), size).collect()
        found = {(r["record_type"], r["record_id"], r["refers_to_id"], r["page_id"], bytes(r["payload"]) if r["payload"] else None) for r in rows}
        assert len(rows) == 4 and found == {
            ("warcinfo", "<urn:uuid:1>", None, None, b"software: none\r\n"),
            ("response", "<urn:uuid:2>", None, None, b"body"),
            ("damaged", "<urn:uuid:3>", None, None, None),
            ("revisit", None, "<urn:uuid:2>", None, None),
        }


def test_tables_and_filters_stay_out_of_query_plans(spark):
    ranks = {bytes([i]): i for i in range(256)} | {bytes([i, j]): 256 + 64 * i + j for i in range(64) for j in range(64)} | {b"\1\2\3": 5000}
    words = spark.createDataFrame([(1, [1, 2, 3, 200]), (2, [3, 1, 2]), (3, [250])], "hash long, word array<int>")
    folded = byte_pairs.fold_merges(words, byte_pairs.merge_table(ranks))
    assert {row["hash"]: row["ids"] for row in folded.collect()} == {1: [5000, 200], 2: [3, 322], 3: [250]}
    keys = spark.range(50_000).select((F.col("id") * 7).alias("doc_id"))
    kept = keep_possible(spark.range(350_000).withColumnRenamed("id", "doc_id"), keys, "doc_id", 10, 1 << 24)
    assert kept.join(keys, "doc_id", "left_semi").count() == 50_000
    assert kept.count() < 65_000
    assert all(len(plan._jdf.queryExecution().toString()) < 50_000 for plan in (folded, kept))


def test_learning_holds_only_places_of_telling_words():
    """Words that stand in most documents are counted, but their places aren't kept."""
    rng = np.random.default_rng(1)
    names = np.array([f"word{i}" for i in range(400)])
    toxic = (np.arange(3000) % 20 == 0).astype(float)
    texts = pa.array([" ".join(names[rng.integers(0, 400, 300)]) + " vilest" * int(bad) for bad in toxic])  # made up for this test
    tracemalloc.start()
    features, weights = toxicity.fit_features(texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(features) and (weights > 0).all()
    assert peak < 12 * texts.nbytes
