"""From document bytes to facts, resolved fields and filing rows.

``parse_documents`` is the only Python step: an Arrow-batched ``mapInArrow``
that turns each document's bytes into an array of fact structs. Everything
downstream is native Spark:

* the long form (``extract_facts`` -> ``first_fact`` -> ``resolve_concepts``)
  works on one row per fact with aggregations, for stored fact tables;
* the fused form (``resolve_fields``) picks each field straight from the
  document's fact array with higher-order functions, so building filing rows
  needs no shuffle at all. Tests check that the two forms agree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.amounts import clean_amount, value_kind
from ledgerlake.functions.dates import filing_route_date, half_of, normalize_date
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.ixbrl import document_runs, scan_facts
from ledgerlake.session import ship_by_value
from ledgerlake.schemas import AMOUNT_FIELDS, FINANCIALS_COLUMNS, concept_map
from ledgerlake.sources.documents import filing_zip_url

FACT_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("ppos", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("concept", T.StringType()),
        T.StructField("profile_concept", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_joined", T.StringType()),
        T.StructField("context_ref", T.StringType()),
        T.StructField("unit_ref", T.StringType()),
        T.StructField("sign", T.StringType()),
        T.StructField("scale", T.StringType()),
        T.StructField("cut", T.BooleanType()),
    ]
)
FACTS_TYPE = T.ArrayType(FACT_TYPE)

_ARROW_FACT = pa.struct(
    [
        ("pos", pa.int32()),
        ("ppos", pa.int32()),
        ("element", pa.string()),
        ("concept", pa.string()),
        ("profile_concept", pa.string()),
        ("text", pa.string()),
        ("text_joined", pa.string()),
        ("context_ref", pa.string()),
        ("unit_ref", pa.string()),
        ("sign", pa.string()),
        ("scale", pa.string()),
        ("cut", pa.bool_()),
    ]
)
_ARROW_FACTS = pa.list_(_ARROW_FACT)


def _scan_batches(keep: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in document_runs(batch)):
            facts, errors = [], []
            for content in run.column("content").to_pylist():
                try:
                    if content is None:
                        raise ValueError("document has no content")
                    facts.append(scan_facts(content))
                    errors.append(None)
                except Exception as exc:  # a bad document gives an error row, not a failed job
                    facts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            arrays = [run.column(c) for c in keep]
            arrays.append(pa.array(facts, type=_ARROW_FACTS))
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "facts", "error"])

    return scan


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows when the input has fewer splits than task slots.

    A large landed table already arrives in many splits and is left alone;
    a small one (one Parquet row group, say) would otherwise be parsed by a
    single task.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def _ship_scanner() -> None:
    """Send the scanner to Python workers by value, so executors need no install."""
    from ledgerlake.operators import ixbrl

    ship_by_value(ixbrl, sys.modules[__name__])


def parse_documents(docs: DataFrame) -> DataFrame:
    """Document rows with ``content`` replaced by ``facts`` and ``error``."""
    _ship_scanner()
    keep = [c for c in docs.columns if c != "content"]
    schema = T.StructType(
        [docs.schema[c] for c in keep]
        + [T.StructField("facts", FACTS_TYPE), T.StructField("error", T.StringType())]
    )
    return spread(docs).mapInArrow(_scan_batches(keep), schema)


def extract_facts(parsed: DataFrame) -> DataFrame:
    """One row per fact with a concept, in document order (seq, pos)."""
    return (
        parsed.select("seq", F.inline("facts"))
        .filter(F.col("concept").isNotNull())
        .select("seq", "pos", "element", "concept", "text", "text_joined", "context_ref", "unit_ref", "sign", "scale")
    )


def _element_rank(element: Column) -> Column:
    return F.when(element == "nonFraction", F.lit(0)).otherwise(F.lit(1))


def first_fact(facts: DataFrame) -> DataFrame:
    """One fact per (seq, concept): the first nonFraction, else the first nonNumeric."""
    best = F.min(F.struct(_element_rank(F.col("element")).alias("r"), "pos", "element", "text"))
    return facts.groupBy("seq", "concept").agg(best.alias("b")).select(
        "seq", "concept", "b.element", "b.pos", "b.text"
    )


def concept_map_frame(spark: SparkSession, cmap: dict[str, list[str]] | None = None) -> DataFrame:
    """The concept map as a (field, priority, concept) table."""
    rows = [(f, i, c) for f, cands in concept_map(cmap).items() for i, c in enumerate(cands)]
    return spark.createDataFrame(rows, "field string, priority int, concept string")


def resolve_concepts(first: DataFrame, cmap_frame: DataFrame) -> DataFrame:
    """Per (seq, field), the first candidate concept present; a blank one still wins.

    The map holds one row per (field, candidate) and is a parameter, not
    data, so broadcasting it is safe at any table size.
    """
    joined = first.join(F.broadcast(cmap_frame), "concept")
    best = F.min(F.struct("priority", "concept", "text"))
    return joined.groupBy("seq", "field").agg(best.alias("b")).select("seq", "field", "b.concept", "b.text")


def resolve_concepts_skip_blank(first: DataFrame, cmap_frame: DataFrame) -> DataFrame:
    """As ``resolve_concepts``, passing over blank or unreadable candidates."""
    joined = first.join(F.broadcast(cmap_frame), "concept")
    is_amount = F.col("field").isin(AMOUNT_FIELDS)
    usable = (strip_ws(F.col("text")) != "") & (~is_amount | clean_amount(F.col("text")).isNotNull())
    best = F.min(F.struct("priority", "concept", "text"))
    return (
        joined.filter(usable)
        .groupBy("seq", "field")
        .agg(best.alias("b"))
        .select(
            "seq",
            "field",
            "b.concept",
            "b.text",
            F.when(F.col("field").isin(AMOUNT_FIELDS), clean_amount(F.col("b.text"))).alias("amount"),
        )
    )


def resolve_field(facts: Column, candidates: list[str]) -> Column:
    """The chosen (concept, text) struct of one field from a fact array.

    Among facts whose concept is a candidate, take the lowest candidate
    priority, then nonFraction before nonNumeric, then document order.
    """
    cands = F.array(*[F.lit(c) for c in candidates])
    matching = F.filter(facts, lambda f: F.array_contains(cands, f["concept"]))
    ranked = F.transform(
        matching,
        lambda f: F.struct(
            F.array_position(cands, f["concept"]).alias("p"),
            _element_rank(f["element"]).alias("r"),
            f["pos"].alias("pos"),
            f["concept"].alias("concept"),
            f["text"].alias("text"),
        ),
    )
    return F.array_min(ranked)


def resolve_fields(
    parsed: DataFrame, cmap: dict[str, list[str]] | None = None, only: list[str] | None = None
) -> DataFrame:
    """Per document, one struct column per field holding the chosen concept and text."""
    fields = {f: c for f, c in concept_map(cmap).items() if only is None or f in only}
    return parsed.select(
        *[c for c in parsed.columns if c != "facts"],
        *[resolve_field(F.col("facts"), cands).alias(f"_f_{f}") for f, cands in fields.items()],
    )


def _text(field: str) -> Column:
    return F.col(f"_f_{field}.text")


def build_filings(
    parsed: DataFrame,
    fallback_date: Column | None = None,
    cmap: dict[str, list[str]] | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """One financials row per parsed document, routed to its half-year.

    ``parsed`` carries seq, archive, member, run_code (and landed_at when the
    fallback defaults to it) plus facts and error. Repeated copies of a
    document (equal seq) collapse to one row. ``extra`` columns of
    ``parsed`` are carried through after the financials columns.
    """
    fallback = fallback_date if fallback_date is not None else F.to_date(F.col("landed_at"))
    resolved = resolve_fields(parsed, cmap)
    ok = F.col("error").isNull()

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    company = when_ok(_text("company_id"))
    bsd = when_ok(F.date_format(normalize_date(_text("balance_sheet_date")), "yyyy-MM-dd"))
    period_end = when_ok(_text("period_end"))
    values: dict[str, Column] = {
        "run_code": F.col("run_code"),
        "company_id": company,
        "date": F.lit(None).cast("string"),
        "file_type": F.lit("html"),
        "taxonomy": F.lit(None).cast("string"),
        "balance_sheet_date": bsd,
        "companies_house_registered_number": company,
        "entity_current_legal_name": when_ok(_text("entity_current_legal_name")),
        "company_dormant": F.lit(None).cast("boolean"),
        "average_number_employees_during_period": F.lit(None).cast("double"),
        "period_start": when_ok(_text("period_start")),
        "period_end": period_end,
        "creditors_due_after_one_year": F.lit(None).cast("double"),
        "profit_loss_account_reserve": F.lit(None).cast("double"),
        "zip_url": filing_zip_url(F.col("archive"), F.col("member")),
        "error": F.col("error"),
        "seq": F.col("seq"),
    }
    for field in AMOUNT_FIELDS:
        values[field] = when_ok(clean_amount(_text(field)))
    route = filing_route_date(bsd, period_end, fallback)
    values["year"] = F.year(route)
    values["half"] = half_of(route)
    rows = resolved.select(*[values[c].alias(c) for c in FINANCIALS_COLUMNS], *(extra or []))
    return rows.dropDuplicates(["seq"])


def concept_occurrences(parsed: DataFrame) -> DataFrame:
    """Profiled facts: (seq, ppos, concept, text_joined, kind)."""
    return (
        parsed.select("seq", F.inline("facts"))
        .filter(F.col("profile_concept").isNotNull())
        .select(
            "seq",
            "ppos",
            F.col("profile_concept").alias("concept"),
            "text_joined",
            value_kind(F.col("text_joined")).alias("kind"),
        )
    )


def concept_profile(occurrences: DataFrame) -> DataFrame:
    """Per concept: occurrence count, kind and sample of its first use, first-seen rank.

    The final rank runs over one row per distinct concept, which the
    taxonomy bounds, not over the facts.
    """
    first = F.min(
        F.struct(
            "seq",
            "ppos",
            "kind",
            F.regexp_replace(F.substring("text_joined", 1, 120), "\n", " ").alias("sample"),
        )
    )
    per_concept = occurrences.groupBy("concept").agg(F.count(F.lit(1)).alias("count"), first.alias("f"))
    w = Window.orderBy(F.col("f.seq"), F.col("f.ppos"))
    return per_concept.select(
        "concept",
        "count",
        F.col("f.kind").alias("kind"),
        F.col("f.sample").alias("sample"),
        F.row_number().over(w).cast("long").alias("first_seen"),
    )


def top_concepts(profile: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` most used concepts, ties by first appearance, ranked."""
    top = profile.orderBy(F.col("count").desc(), F.col("first_seen").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("first_seen").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "concept", "count", "kind", "sample")
