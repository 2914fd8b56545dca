"""Company search over stored filings and metadata.

The plan: key both tables by the digits key, pick the latest filing and the
newest metadata row per key with a pre-aggregating ``max`` over an ordering
struct (map-side partial aggregation, so a company with a third of all rows
never lands whole in one task), inner-join the two one-row-per-key sides on
the key (both already hash-partitioned by it, so the join adds no shuffle),
then apply the optional criteria. Criteria are plain Column predicates; no
SQL text is assembled from user input.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import half_index, iso_date, normalize_date
from ledgerlake.functions.ids import first_digits_key
from ledgerlake.functions.sic import any_sic_code_in, any_sic_in_section
from ledgerlake.operators.joins import split_lookup_join
from ledgerlake.schemas import FINANCIALS_COLUMNS, NUMERIC_FILING_COLUMNS

CONFORMED_METADATA_COLUMNS = [
    "key",
    "entity_current_legal_name",
    "company_type",
    "company_status",
    "incorporation_date",
    "sic_codes",
    "officers",
    "registered_office_postcode",
    "registered_office_post_town",
    "last_updated",
    "year",
    "half",
]

# Metadata columns a search result carries, after the key.
RESULT_METADATA_COLUMNS = [
    "entity_current_legal_name",
    "company_type",
    "company_status",
    "incorporation_date",
    "sic_codes",
]
# Filing columns a search result carries after the filing's own name.
RESULT_FILING_COLUMNS = [
    c
    for c in FINANCIALS_COLUMNS
    if c not in ("company_id", "companies_house_registered_number", "entity_current_legal_name")
]
SEARCH_RESULT_COLUMNS = ["company_id", *RESULT_METADATA_COLUMNS, "filed_name", *RESULT_FILING_COLUMNS]


def conform_metadata(meta: DataFrame) -> DataFrame:
    """Stored metadata of all writers in one schema, keyed by the digits key.

    The key comes from the registered number, else the older writer's
    ``company_number``; rows without a key are dropped (they could never
    join). Post town falls back to the sync writer's locality; the
    incorporation date is read as strict ISO text.
    """
    replaced = {
        "key": first_digits_key("companies_house_registered_number", "company_number"),
        "incorporation_date": iso_date(F.col("incorporation_date")),
        "registered_office_post_town": F.coalesce("registered_office_post_town", "registered_office_locality"),
    }
    return meta.withColumns(replaced).select(*CONFORMED_METADATA_COLUMNS).filter(F.col("key").isNotNull())


def top_row_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``max`` over a struct aggregates partially on the map side, so a key
    holding a large share of the rows reaches the shuffle as one row per
    input partition. Every column follows the ordering fields in the struct,
    which makes the pick deterministic when the ordering ties.
    """
    payload = [c for c in columns if c != key]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]))
    return df.groupBy(key).agg(best.alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def unique_metadata(conformed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest metadata row per key: latest ``last_updated`` (nulls last), then later half.

    ``columns`` limits the carried columns (all conformed columns by default).
    """
    order = [
        F.col("last_updated").isNotNull(),
        F.col("last_updated"),
        half_index(F.col("year"), F.col("half")),
    ]
    keep = CONFORMED_METADATA_COLUMNS if columns is None else ["key", *[c for c in columns if c != "key"]]
    return top_row_per_key(conformed, "key", order, keep)


def filing_date(df: DataFrame) -> Column:
    """Balance-sheet date, else the period end, else the ``date`` column."""
    return F.coalesce(iso_date(F.col("balance_sheet_date")), normalize_date(F.col("period_end")), iso_date(F.col("date")))


def keyed_filings(fin: DataFrame) -> DataFrame:
    """Filings with the digits key first; rows without a key are dropped."""
    key = first_digits_key("companies_house_registered_number", "company_id")
    return fin.select(key.alias("key"), *fin.columns).filter(F.col("key").isNotNull())


def latest_filing(fin: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest filing per digits key: newest filing date (nulls last), then larger seq.

    ``columns`` limits the filing columns carried through the aggregation
    (the shuffle then moves only those); all columns by default.
    """
    keyed = keyed_filings(fin)
    d = filing_date(keyed)
    order = [d.isNotNull(), d, F.col("seq")]
    keep = keyed.columns if columns is None else ["key", *[c for c in keyed.columns if c in columns and c != "key"]]
    return top_row_per_key(keyed, "key", order, keep)


@dataclass
class NumericBound:
    column: str
    minimum: float | None = None
    maximum: float | None = None


@dataclass
class SearchCriteria:
    """Optional search criteria; unset, blank or '(any)' values add nothing."""

    name: str | None = None
    company_id: str | None = None
    sic: str | None = None
    category: str | None = None
    status: str | None = None
    incorporated_from: str | None = None
    incorporated_to: str | None = None
    section: str | None = None
    numeric: list[NumericBound] = field(default_factory=list)


def _blank(v: str | None) -> bool:
    return v is None or v.strip() == ""


def _choice(v: str | None) -> str | None:
    return None if v is None or v == "" or v == "(any)" else v


def _iso_bound(v: str | None) -> dt.date | None:
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def python_digits_key(q: str) -> str | None:
    digits = re.sub(r"[^0-9]", "", q).lstrip("0")
    return digits or None


def sic_tokens(q: str | None) -> list[str]:
    if q is None:
        return []
    return [t for t in re.split(r"[,;\s]+", q) if t]


def criteria_predicates(df: DataFrame, c: SearchCriteria) -> list[Column]:
    """Column predicates for the set criteria, for a joined search frame."""
    preds: list[Column] = []
    if not _blank(c.name):
        preds.append(F.coalesce(F.lower(F.col("entity_current_legal_name")).contains(c.name.lower()), F.lit(False)))
    if not _blank(c.company_id):
        key = python_digits_key(c.company_id)
        preds.append(F.col("company_id") == F.lit(key) if key is not None else F.lit(False))
    tokens = sic_tokens(c.sic)
    if tokens and "sic_codes" in df.columns:
        preds.append(any_sic_code_in(F.col("sic_codes"), tokens))
    category = _choice(c.category)
    if category is not None:
        preds.append(F.coalesce(F.col("company_type") == F.lit(category), F.lit(False)))
    status = _choice(c.status)
    if status is not None:
        preds.append(F.coalesce(F.col("company_status") == F.lit(status), F.lit(False)))
    lo, hi = _iso_bound(c.incorporated_from), _iso_bound(c.incorporated_to)
    if lo is not None:
        preds.append(F.coalesce(F.col("incorporation_date") >= F.lit(lo), F.lit(False)))
    if hi is not None:
        preds.append(F.coalesce(F.col("incorporation_date") <= F.lit(hi), F.lit(False)))
    section = _choice(c.section)
    if section is not None:
        preds.append(any_sic_in_section(F.col("sic_codes"), section))
    for bound in c.numeric:
        if bound.column not in NUMERIC_FILING_COLUMNS or bound.column not in df.columns:
            continue
        v = F.col(bound.column).try_cast("double")
        p = v.isNotNull() & ~F.isnan(v)
        if bound.minimum is not None:
            p = p & (v >= F.lit(float(bound.minimum)))
        if bound.maximum is not None:
            p = p & (v <= F.lit(float(bound.maximum)))
        preds.append(F.coalesce(p, F.lit(False)))
    return preds


def apply_criteria(df: DataFrame, criteria: SearchCriteria | None) -> DataFrame:
    for p in criteria_predicates(df, criteria or SearchCriteria()):
        df = df.filter(p)
    return df


def _criteria_columns(c: SearchCriteria | None) -> set[str]:
    """Result columns the set criteria read."""
    if c is None:
        return set()
    cols: set[str] = set()
    if not _blank(c.name):
        cols.add("entity_current_legal_name")
    if not _blank(c.company_id):
        cols.add("company_id")
    if sic_tokens(c.sic) or _choice(c.section) is not None:
        cols.add("sic_codes")
    if _choice(c.category) is not None:
        cols.add("company_type")
    if _choice(c.status) is not None:
        cols.add("company_status")
    if _iso_bound(c.incorporated_from) or _iso_bound(c.incorporated_to):
        cols.add("incorporation_date")
    cols.update(b.column for b in c.numeric)
    return cols


def _sides(columns: list[str] | None, criteria: SearchCriteria | None) -> tuple[list[str], list[str], list[str]]:
    """Output columns, and the metadata and filing columns the join must carry."""
    out = list(columns) if columns is not None else list(SEARCH_RESULT_COLUMNS)
    needed = set(out) | _criteria_columns(criteria)
    meta_cols = [c for c in RESULT_METADATA_COLUMNS if c in needed]
    filing_cols = [c for c in RESULT_FILING_COLUMNS if c in needed]
    if "filed_name" in needed:
        filing_cols.append("entity_current_legal_name")
    return out, meta_cols, filing_cols


def _joined_columns(meta_cols: list[str], filing_cols: list[str]) -> list[Column]:
    cols = [F.col("key").alias("company_id"), *[F.col(f"m_{c}").alias(c) for c in meta_cols]]
    if "entity_current_legal_name" in filing_cols:
        cols.append(F.col("entity_current_legal_name").alias("filed_name"))
    cols += [F.col(c) for c in filing_cols if c != "entity_current_legal_name"]
    return cols


def _metadata_side(meta: DataFrame, meta_cols: list[str] | None = None) -> DataFrame:
    cols = RESULT_METADATA_COLUMNS if meta_cols is None else meta_cols
    uniq = unique_metadata(conform_metadata(meta), cols)
    return uniq.select("key", *[F.col(c).alias(f"m_{c}") for c in cols])


def search_companies(
    fin: DataFrame, meta: DataFrame, criteria: SearchCriteria | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Each company's latest filing joined to its newest metadata row, then filtered.

    Criteria apply after the latest filing is chosen, so an older filing
    that would match does not qualify. ``columns`` picks output columns;
    only those and the ones the criteria read travel through the shuffles.
    """
    out, meta_cols, filing_cols = _sides(columns, criteria)
    filing_cols = list(dict.fromkeys(["seq", *filing_cols]))
    latest = latest_filing(fin, filing_cols)
    joined = latest.join(_metadata_side(meta, meta_cols), "key", "inner")
    return apply_criteria(joined.select(*_joined_columns(meta_cols, filing_cols)), criteria).select(*out)


def search_all_filings(
    fin: DataFrame, meta: DataFrame, criteria: SearchCriteria | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Every keyed filing joined to its company's newest metadata row, then filtered.

    Filings are not reduced per company here, so companies with a large share of
    the rows are joined apart from the others. A search for one company reads
    only that one on both sides; it has one metadata row, which is broadcast.
    """
    out, meta_cols, filing_cols = _sides(columns, criteria)
    filing_cols = list(dict.fromkeys(["seq", *filing_cols]))
    keyed = keyed_filings(fin).select("key", *filing_cols)
    one = python_digits_key(criteria.company_id) if criteria is not None and criteria.company_id else None
    if one:
        wanted = F.col("key") == one
        joined = keyed.filter(wanted).join(F.broadcast(_metadata_side(meta, meta_cols).filter(wanted)), "key")
    else:
        joined = split_lookup_join(keyed, _metadata_side(meta, meta_cols), "key")
    return apply_criteria(joined.select(*_joined_columns(meta_cols, filing_cols)), criteria).select(*out)


def page_results(results: DataFrame, requests: int = 1, page_size: int = 50) -> DataFrame:
    """The first ``page_size * requests`` results in (company_id, seq) order, numbered."""
    n = page_size * max(int(requests), 1)
    top = results.orderBy(F.col("company_id").asc_nulls_last(), F.col("seq").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("company_id").asc_nulls_last(), F.col("seq").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "company_id", "seq")


def facet_values(meta: DataFrame) -> DataFrame:
    """Distinct non-null category and status values after one row per company, ranked."""
    uniq = unique_metadata(conform_metadata(meta), ["company_type", "company_status"])
    facets = uniq.select(
        F.explode(
            F.array(
                F.struct(F.lit("company_type").alias("facet"), F.col("company_type").alias("value")),
                F.struct(F.lit("company_status").alias("facet"), F.col("company_status").alias("value")),
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    distinct = facets.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return distinct.select("facet", "value", F.row_number().over(w).cast("int").alias("rank"))
