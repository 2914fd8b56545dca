"""Jobs over a tables folder: one function per job, each ``(spark, tables)``.

Every job runs its operator over the whole table and returns one row per row
of that table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import byte_pairs, disclosure, main_text, near_copies, phrase_index, repeated_lines, shared_passages, source_terms, toxicity, url_rules, warc, winnowing
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import table_path

URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, tables, "pages").select("page_id", "url", "html")
    return main_text.add_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is taken from benchmark items, in windows of ten words."""
    found = phrase_index.find_passages(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        phrase_index.words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it reads back from WARC archives written for this run."""
    files = warc.write_archives(_read(spark, tables, "pages"), new_work_dir(spark, "warc"))
    return warc.read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    documents = _read(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _read(spark, tables, "labels").filter(~held_out()))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages"
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL rules allow or block every page."""
    return url_rules.judge_urls(spark, _read(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, and the words near it that give it away."""
    found = disclosure.find_disclosures(_read(spark, tables, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    words = F.transform("revealing", lambda w: F.struct(F.lit("word").alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    kinds = F.transform("entities", lambda e: e["kind"])
    counts = [(F.size("entities") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("entities")), 256).alias("base_sha256"), listed(F.concat("entities", words)).alias("spans"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document, of an edited form of it, and how alike they are.

    The edited form ends in the beginning of the next document by descending
    id, in place of its own second half.
    """
    documents = _read(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marks = {"marks": winnowing.fingerprint(F.col("text"))}
    rows = winnowing.with_next(documents, "doc_id", {"text": "next_text", "marks": "next_marks"}, marks)
    half = F.floor(F.length("text") / 2)
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "marks", "next_marks")
    rows = rows.withColumns({"edited_marks": winnowing.fingerprint(F.col("edited")), "edited_sha256": F.sha2("edited", 256)})
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        winnowing.digest(F.col("marks")).alias("fingerprint"),
        winnowing.digest(F.col("edited_marks")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        winnowing.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def unrepeated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return repeated_lines.remove_repeats(_read(spark, tables, "documents"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; one of each is kept."""
    found = near_copies.group_near_copies(_read(spark, tables, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_tokens(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's tokens, and of the bytes that they decode to.

    ``ranks`` is a ``.tiktoken`` file, by default the one for 50,000 tokens in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    table = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_pairs.encode(_read(spark, tables, "documents").select("doc_id", "text"), table).drop("text")
    return tokens.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.token_bytes(F.col("tokens"), len(table)), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("tokens"), table), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms by which each stands out."""
    return source_terms.audit_sources(_read(spark, tables, "documents"))


def unshared_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of every document without the passages of 35 words that stand anywhere else."""
    kept = shared_passages.remove_shared(_read(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")
