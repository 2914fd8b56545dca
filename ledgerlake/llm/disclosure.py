"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. A word near such an entity can reveal it even when the entity itself is
masked. How much it reveals is estimated from the corpus: the mutual
information of word and entity, as a share of all the information the entity
carries. The share is 1 for a word that occurs only beside the entity, and 0
for one that is as common elsewhere. Words above a threshold are generalised,
or removed if they reveal nearly everything. Most entities occur once, so no
number of occurrences is asked for; counts are smoothed instead. All counts are
of documents, copies included: copying a text repeats the word alone and the
word beside the entity alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
REVEALS = 0.8
"""Share of an entity's information from which a word near it is a disclosure."""
REMOVED = 0.95
"""Share from which the word is removed rather than generalised."""
DOUBT = 0.5
"""Weight, in texts, of the guess that a word is as common beside the entity as elsewhere."""
NEAR_WORDS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NEAR = re.compile(r"[^\W_]+")


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outwards from each ``@``, so long texts without one cost a single search."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        after = domain.end() if domain else after
        if domain:
            yield start, after
        at = text.find("@", max(after, at + 1))


def find_entities(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each entity in code points, by kind and then by start.

    Per kind the leftmost matches that don't overlap are taken; those that fail
    the check of their digits are dropped. Null and empty texts have none.
    """
    if not text:
        return []
    found = [("email", start, end) for start, end in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _words_before(text: str, end: int) -> list[re.Match[str]]:
    """The last ``NEAR_WORDS`` words before a place, looked for further back until they are whole."""
    reach = NEAR_WORDS * 24
    while True:
        found = list(_NEAR.finditer(text, max(0, end - reach), end))
        if len(found) > NEAR_WORDS or reach >= end:
            return found[-NEAR_WORDS:]
        reach *= 4


def _near(text: str, entities: list[tuple[str, int, int]]) -> list[dict]:
    """Words up to ``NEAR_WORDS`` before and after each entity, none of them part of one."""
    rows = []
    for kind, start, end in entities:
        words = _words_before(text, start) + list(islice(_NEAR.finditer(text, end), NEAR_WORDS))
        words = [w for w in words if not any(s < w.end() and w.start() < e for _, s, e in entities)]
        entity = f"{kind}:{text[start:end].lower()}"
        rows += [{"entity": entity, "term": w[0].lower(), "start": w.start(), "end": w.end()} for w in words]
    return rows


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_CONTEXT = pa.struct([("entity", pa.string()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, contexts = [], []
        for value in batch.column("text"):
            text = value.as_py()
            entities = find_entities(text)
            spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end in entities])
            contexts.append(_near(text, entities) if entities else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), pa.array(contexts, pa.list_(_CONTEXT))], ["doc_id", "entities", "near"])


def find_disclosures(documents: DataFrame, reveals: float = REVEALS) -> DataFrame:
    """Per ``doc_id`` its ``entities`` and the ``revealing`` words near them.

    Takes ``doc_id`` (one row each) and ``text``. Entities are (kind, start,
    end); revealing words also have their ``share``. A word beside several
    entities appears once, with its largest share.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = staged(
        documents.select("doc_id", "text").mapInArrow(
            _scan, f"doc_id {kind}, entities array<struct<kind:string,start:int,end:int>>, near array<struct<entity:string,term:string,start:int,end:int>>"
        ),
        "entities",
    )
    near = found.select("doc_id", F.explode("near").alias("near")).select("doc_id", "near.*")
    together = near.groupBy("entity", "term").agg(F.count_distinct("doc_id").alias("together"))
    alone = _text_counts(documents)
    entity_count = near.groupBy("entity").agg(F.count_distinct("doc_id").alias("holders"))
    total = max(2, found.count())
    likely = (F.col("together") + DOUBT * F.col("holders") / total) / (F.col("documents") + DOUBT)
    information = F.nullif(F.log(F.lit(float(total)) / F.col("holders")), F.lit(0.0))  # an entity in every text tells nothing
    shares = together.join(alone, "term").join(entity_count, "entity").select("entity", "term", (1 + F.log(likely) / information).alias("share")).filter(F.col("share") >= reveals)
    word = F.struct("start", "end", "share")
    revealing = (
        near.join(shares, ["entity", "term"])
        .groupBy("doc_id", "start", "end")
        .agg(F.max("share").alias("share"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(word)).alias("revealing"))
    )
    none = F.array().cast("array<struct<start:int,end:int,share:double>>")
    return found.select("doc_id", "entities").join(revealing, "doc_id", "left").withColumn("revealing", F.coalesce("revealing", none))


def _text_counts(documents: DataFrame) -> DataFrame:
    """Number of ``documents`` that hold each ``term``, summed up in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: Counter[str] = Counter()
            for value in batch.column("text"):
                held.update({word.lower() for word in set(_NEAR.findall(value.as_py() or ""))})
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["term", "documents"])

    return documents.select("text").mapInArrow(count, "term string, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def sanitise(text: Column, entities: Column, revealing: Column, removed: float = REMOVED) -> Column:
    """The text with entities named by their kind, and revealing words generalised or removed.

    Where spans overlap, the one that starts first is replaced and the others
    are left out.
    """
    named = F.transform(entities, lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("["), e["kind"], F.lit("]")).alias("by")))
    words = F.transform(revealing, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.when(w["share"] >= removed, "").otherwise("[word]").alias("by")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))

    def replace(held: Column, span: Column) -> Column:
        changed = F.struct(F.concat(held["text"], F.substr(text, held["upto"] + 1, span["start"] - held["upto"]), span["by"]).alias("text"), span["end"].alias("upto"))
        return F.when(span["start"] >= held["upto"], changed).otherwise(held)

    return F.aggregate(F.array_sort(F.concat(named, words)), start, replace, lambda held: F.concat(held["text"], F.substr(text, held["upto"] + 1)))
