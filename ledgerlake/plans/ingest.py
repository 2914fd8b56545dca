"""Ingest jobs: landed archives -> filing rows -> the half-year financials store.

A job picks its archive from the listing, reads only that archive's
documents (a filter on ``archive`` that reaches the Parquet scan), parses
them on executors, routes each row to its half-year and merges the batch
into the store, rewriting only the halves it touches. Rows without a
registered number go to the rejects table. Rerunning a job with the same
inputs leaves the store unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import facts as X
from ledgerlake.operators import store as ST
from ledgerlake.operators.enrich import position_in_order
from ledgerlake.functions.dates import as_date
from ledgerlake.plans import sql_parts as Q
from ledgerlake.schemas import FINANCIALS_COLUMNS, FINANCIALS_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.sources import documents as D
from ledgerlake.sources.archives import read_archives
from ledgerlake.sources.tables import read_table

LOGGED_ARCHIVES = 100
"""Damaged archives that are named in the log; the table of damaged members has all."""

log = logging.getLogger(__name__)


def archive_documents(docs: DataFrame, archive: str) -> DataFrame:
    """Ingestible document rows of one archive."""
    return docs.filter((F.col("archive") == archive) & D.is_ingestible(F.col("member"))).select(
        "seq", "archive", "member", "run_code", "landed_at", "content"
    )


def filings_from_documents(docs: DataFrame, fallback: F.Column | None = None) -> DataFrame:
    """Filing rows (one per distinct document) built from document rows."""
    return X.build_filings(X.parse_documents(docs), fallback)


def ingest_daily(
    spark: SparkSession, tables_root: str, store_path: str, rejects_path: str, run_date: dt.date | str,
    base: DataFrame | None = None,
) -> str | None:
    """Ingest the newest daily archive listed within four days before ``run_date``.

    Returns the archive name, or None when there is none (nothing changes).
    """
    d = as_date(run_date)
    chosen = D.select_daily_archive(read_table(spark, tables_root, "archive_files"), d).collect()
    if not chosen:
        return None
    name = chosen[0]["name"]
    docs = archive_documents(read_table(spark, tables_root, "ixbrl_docs"), name)
    rows = filings_from_documents(docs, F.lit(d))
    ST.upsert_financials(spark, store_path, rows, rejects_path, base=base)
    return name


def ingest_months(
    spark: SparkSession, tables_root: str, store_path: str, rejects_path: str, months: list[tuple[int, int]],
    base: DataFrame | None = None, fallback: dt.date | None = None,
) -> list[str]:
    """Ingest several (year, month) pairs in one merge, which writes every touched half once.

    A month comes from its monthly archive, else from its part of a year
    bundle. Rows without a date of their own are routed by ``fallback``, else by
    the 15th of their month. Returns the archives used; months without one are
    logged and change nothing, and a month listed twice counts once.
    """
    listing = read_table(spark, tables_root, "archive_files")
    docs = read_table(spark, tables_root, "ixbrl_docs")
    names, batches = [], []
    for year, month in dict.fromkeys(months):
        archives = D.select_monthly_archive(listing, year, month).collect()
        if not archives:
            log.warning("no archive for %d-%02d", year, month)
        for archive in archives:
            if archive["is_bundle"]:
                picked = D.select_bundle_month(docs, year, month).select(
                    "seq", "archive", "member", "run_code", "landed_at", "content"
                )
            else:
                picked = archive_documents(docs, archive["name"])
            names.append(archive["name"])
            batches.append(filings_from_documents(picked, F.lit(fallback or dt.date(year, month, 15))))
    if batches:
        ST.upsert_financials(spark, store_path, reduce(DataFrame.unionByName, batches), rejects_path, base=base)
    return names


def rebuild_filings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows and rejects of a store rebuilt from every landed document.

    Each document is routed with its landing date as fallback; per half and
    key the latest arrival (landed_at, then seq) wins. The built rows are
    staged once, so the store and the rejects do not each re-parse.
    """
    ingestible = docs.filter(D.is_ingestible(F.col("member"))).select(
        "seq", "archive", "member", "run_code", "landed_at", "content"
    )
    parsed = X.parse_documents(ingestible)
    rows = ST.staged(X.build_filings(parsed, extra=["landed_at"]), "rebuilt-filings")
    accepted, rejected = ST.split_rejects(rows)
    best = F.max(F.struct(F.col("landed_at"), F.col("seq").alias("_seq"), *[F.col(c) for c in FINANCIALS_COLUMNS]))
    kept = (
        accepted.groupBy("year", "half", *ST.filing_key())
        .agg(best.alias("_b"))
        .select(*[F.col(f"_b.{c}").alias(c) for c in FINANCIALS_COLUMNS])
    )
    return kept, rejected.drop("landed_at")


def reingest_all(spark: SparkSession, tables_root: str, store_path: str, rejects_path: str) -> str:
    """Rebuild the financials store at a new path from every landed archive."""
    kept, rejected = rebuild_filings(read_table(spark, tables_root, "ixbrl_docs"))
    kept.write.mode("errorifexists").partitionBy("year", "half").parquet(store_path)
    ST.conform(rejected, ST.REJECT_COLUMNS, ST._reject_schema()).write.mode("errorifexists").partitionBy(
        "year", "half"
    ).parquet(rejects_path)
    return store_path


def read_financials_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FINANCIALS_SCHEMA).parquet(path).select(*FINANCIALS_COLUMNS)


def changed_financials(spark: SparkSession, base: DataFrame, store_path: str) -> DataFrame:
    """The financials table with the halves that a job has rewritten in its store."""
    if not ST.path_exists(spark, store_path):
        return base
    return ST.replace_halves(base, read_financials_store(spark, store_path))


def ingest_daily_archive(spark: SparkSession, tables_root: str, run_date: str = "2025-06-09") -> DataFrame:
    """The financials table after the daily ingest; only halves that it touches are written."""
    base = read_table(spark, tables_root, "financials")
    paths = ST.store_paths(new_work_dir(spark, "ingest-daily"))
    ingest_daily(spark, tables_root, paths["financials"], paths["rejects"], run_date, base)
    return changed_financials(spark, base, paths["financials"])


def ingest_month_bulk(spark: SparkSession, tables_root: str, year: int = 2009, month: int = 3) -> DataFrame:
    """The financials table after the bulk ingest of one month; only halves that it touches are written."""
    base = read_table(spark, tables_root, "financials")
    paths = ST.store_paths(new_work_dir(spark, "ingest-month"))
    ingest_months(spark, tables_root, paths["financials"], paths["rejects"], [(year, month)], base)
    return changed_financials(spark, base, paths["financials"])


def ingest_bulk_months(spark: SparkSession, tables_root: str, year: int = 2024, months: tuple[int, ...] = (9, 10, 11)) -> DataFrame:
    """The financials table after the bulk ingest of several months at once, undated rows routed by the first one."""
    base = read_table(spark, tables_root, "financials")
    paths = ST.store_paths(new_work_dir(spark, "ingest-months"))
    ingest_months(spark, tables_root, paths["financials"], paths["rejects"], [(year, month) for month in months], base, dt.date(year, months[0], 15) if months else None)
    return changed_financials(spark, base, paths["financials"])


def reingest_all_archives(spark: SparkSession, tables_root: str) -> DataFrame:
    """The financials store rebuilt from scratch out of every landed archive."""
    paths = ST.store_paths(new_work_dir(spark, "reingest"))
    reingest_all(spark, tables_root, paths["financials"], paths["rejects"])
    return read_financials_store(spark, paths["financials"])


def upsert_financials(spark: SparkSession, tables_root: str, cut_seq: int | None = None) -> DataFrame:
    """Merge the rows with seq above ``cut_seq`` into a store holding the rest.

    By default the cut is nine tenths of the largest seq, so the newest
    tenth of the arrivals forms the batch.
    """
    fin = read_table(spark, tables_root, "financials")
    if cut_seq is None:
        top = fin.agg(F.max("seq")).first()[0] or 0
        cut_seq = int(top * 9 // 10)
    base = fin.filter(F.col("seq") <= cut_seq)
    paths = ST.store_paths(new_work_dir(spark, "upsert-financials"))
    ST.upsert_financials(spark, paths["financials"], fin.filter(F.col("seq") > cut_seq), paths["rejects"], base=base)
    return changed_financials(spark, base, paths["financials"])


def route_half(spark: SparkSession, tables_root: str, fallback: str = "2025-09-30") -> DataFrame:
    """The half-year each stored filing row belongs to."""
    from ledgerlake.functions.dates import filing_route_date, half_of

    fin = read_table(spark, tables_root, "financials")
    d = filing_route_date(F.col("balance_sheet_date"), F.col("period_end"), F.lit(as_date(fallback)))
    return fin.select("seq", F.year(d).alias("route_year"), half_of(d).alias("route_half"))


def reject_null_ids(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored filing rows without a registered number, with the reason, written as a rejects table."""
    path = new_work_dir(spark, "rejects")
    ST.reject_rows(read_table(spark, tables_root, "financials")).write.parquet(path)
    return spark.read.parquet(path).select("seq", "run_code", "zip_url", "error", "reason")


def dedupe_keep_last(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored filings with repeats per (half, number, balance-sheet date) removed."""
    return ST.dedupe_keep_last(read_table(spark, tables_root, "financials"))


_STRIP = Q.strip

ROUTE_HALF_SQL = (
    "SELECT seq, year(d)::INT AS route_year, CASE WHEN month(d) <= 6 THEN 'H1' ELSE 'H2' END AS route_half "
    "FROM (SELECT seq, coalesce(" + Q.iso_date("balance_sheet_date") + ", " + Q.normalize_date("period_end")
    + ", DATE '2025-09-30') AS d FROM financials)"
)

REJECT_NULL_IDS_SQL = (
    "SELECT seq, run_code, zip_url, error, CASE WHEN error IS NOT NULL THEN 'parse_error' ELSE 'missing_id' END AS reason "
    "FROM financials WHERE companies_house_registered_number IS NULL OR "
    + _STRIP("companies_house_registered_number") + " = ''"
)

DEDUPE_KEEP_LAST_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY year, half, "
    "companies_house_registered_number, balance_sheet_date ORDER BY seq DESC) AS _rn FROM financials) WHERE _rn = 1"
)

UPSERT_FINANCIALS_SQL = """
WITH c AS (SELECT (max(seq) * 9) // 10 AS cut FROM financials),
old AS (SELECT f.*, 0 AS _new FROM financials f, c WHERE f.seq <= c.cut),
new AS (SELECT f.*, 1 AS _new FROM financials f, c WHERE f.seq > c.cut AND f.companies_house_registered_number IS NOT NULL),
touched AS (SELECT DISTINCT year, half FROM new),
u AS (SELECT * FROM old WHERE (year, half) IN (SELECT (year, half) FROM touched) UNION ALL SELECT * FROM new),
kept AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY year, half,
  companies_house_registered_number, coalesce(balance_sheet_date, period_end) ORDER BY _new DESC, seq DESC) AS _rn
  FROM u WHERE companies_house_registered_number IS NOT NULL) WHERE _rn = 1)
SELECT * EXCLUDE (_new) FROM kept
UNION ALL SELECT * EXCLUDE (_new) FROM u WHERE companies_house_registered_number IS NULL
UNION ALL SELECT * EXCLUDE (_new) FROM old WHERE (year, half) NOT IN (SELECT (year, half) FROM touched)
"""


def ingest_zip_archives(
    spark: SparkSession,
    listing: DataFrame,
    store_path: str,
    rejects_path: str,
    fallback: dt.date | str | None = None,
    base: DataFrame | None = None,
    damaged_path: str | None = None,
) -> list[tuple[int, str]]:
    """Ingest landed ZIP archives (``name``, ``path``, ``modified_at``) into the store.

    Only ingestible members (and inner ZIPs) are read. Rows are numbered on from
    the largest ``seq`` that the store, the rejects or ``base`` hold, in the
    order of archive name and member path. The routing fallback is ``fallback``
    when given, else each archive's landing time. Archives and members that
    can't be read stop nothing; they are logged, and with ``damaged_path`` added
    to the table there (``archive``, ``member``, ``problem``). Returns the halves
    written.
    """
    found = read_archives(listing, D.is_ingestible(F.col("member"))).filter(F.col("problem").isNotNull() | D.is_ingestible(F.col("member")))
    fb = F.lit(as_date(fallback)) if fallback is not None else None
    rows = ST.staged(X.build_filings(X.parse_documents(found), fb, extra=["archive", "member", "problem"]), "zip-filings")
    damaged = rows.filter("problem is not null").select("archive", "member", "problem")
    for row in damaged.groupBy("archive").agg(F.count(F.lit(1)).alias("members"), F.first("problem").alias("problem")).orderBy("archive").limit(LOGGED_ARCHIVES).collect():
        log.warning("%s: %d members can't be read, such as: %s", row["archive"], row["members"], row["problem"])
    if damaged_path is not None:
        damaged.write.mode("append").parquet(damaged_path)
    held = [ST.read_store(spark, path, FINANCIALS_SCHEMA) for path in (store_path, rejects_path)]
    last = ST.last_seq(*held, *([] if base is None else [base]))
    ordered = position_in_order(rows.filter("problem is null").withColumn("place", F.struct("archive", "member", "seq")), "place")
    filings = ST.staged(ordered.withColumn("seq", F.col("position") + last).select(*FINANCIALS_COLUMNS), "zip-numbered")
    ST.replace_rejects(spark, rejects_path, ST.split_rejects(filings)[1])
    return ST.upsert_financials(spark, store_path, filings, base=base)
