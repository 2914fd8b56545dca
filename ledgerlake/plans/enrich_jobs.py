"""Metadata jobs: which companies lack metadata, and filling it in tiers.

Each job takes ``(spark, tables_root)`` plus keyword parameters. The half
defaults to 2024 H1 and the load stamp to a fixed instant, so repeated runs
give the same rows. Jobs that write (backfill, resumable fill, daily sync,
metadata upsert) write into a store folder under the session's checkpoint
folder that starts as a copy of the given ``company_meta`` table.
"""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import half_for, recent_halves
from ledgerlake.functions.ids import canonical_number as canonical_col
from ledgerlake.functions.ids import digits_key, padded_number as padded_col
from ledgerlake.functions.sic import pack_sic as pack_sic_col
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators import enrich as E
from ledgerlake.operators import store as ST
from ledgerlake.operators.search import conform_metadata
from ledgerlake.plans import sql_parts as Q
from ledgerlake.schemas import METADATA_COLUMNS, METADATA_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.sources.documents import select_snapshot as newest_snapshot
from ledgerlake.sources.snapshot import read_snapshot_zip
from ledgerlake.sources.tables import halves_predicate, read_table

log = logging.getLogger(__name__)

DEFAULT_HALF = (2024, "H1")
DEFAULT_STAMP = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = "2025-09-30"


def _fin(spark, root):
    return read_table(spark, root, "financials")


def _meta(spark, root):
    return read_table(spark, root, "company_meta")


def filing_ids(spark: SparkSession, root: str, form: str = "digits", halves=None) -> DataFrame:
    """Distinct normalised company IDs in stored filings."""
    return E.filing_ids(_fin(spark, root), form, halves)


FILING_IDS_SQL = (
    "SELECT DISTINCT id FROM (SELECT unnest([" + Q.digits_key("companies_house_registered_number") + ", "
    + Q.digits_key("company_id") + "]) AS id FROM financials) WHERE id IS NOT NULL"
)


def missing_ids(spark: SparkSession, root: str, year: int = DEFAULT_HALF[0], half: str = DEFAULT_HALF[1],
                form: str = "canonical") -> DataFrame:
    """Companies that filed in the half but have no metadata in it."""
    return E.missing_ids(_fin(spark, root), _meta(spark, root), year, half, form)


def _canon_sql(x: str) -> str:
    return Q.canonical_of_padded(x)


MISSING_IDS_SQL = (
    "SELECT DISTINCT id FROM (SELECT unnest([" + _canon_sql("companies_house_registered_number") + ", "
    + _canon_sql("company_id") + "]) AS id FROM financials WHERE year = 2024 AND half = 'H1') "
    "WHERE id IS NOT NULL AND id NOT IN (SELECT k FROM (SELECT coalesce("
    + _canon_sql("companies_house_registered_number") + ", " + _canon_sql("company_number")
    + ") AS k FROM company_meta WHERE year = 2024 AND half = 'H1') WHERE k IS NOT NULL)"
)


def id_crosswalk(spark: SparkSession, root: str, halves=None) -> DataFrame:
    """Canonical number -> first filed spelling."""
    return E.id_crosswalk(_fin(spark, root), halves)


ID_CROSSWALK_SQL = (
    "SELECT canonical, original FROM (SELECT canonical, raw AS original, row_number() OVER "
    "(PARTITION BY canonical ORDER BY col, seq) AS rn FROM (SELECT seq, 0 AS col, companies_house_registered_number AS raw, "
    + _canon_sql("companies_house_registered_number") + " AS canonical FROM financials UNION ALL "
    "SELECT seq, 1, company_id, " + _canon_sql("company_id") + " FROM financials) "
    "WHERE raw IS NOT NULL AND canonical IS NOT NULL) WHERE rn = 1"
)


def _distinct_raw(spark: SparkSession, root: str, with_company_id: bool) -> DataFrame:
    fin = _fin(spark, root)
    cols = [fin.select(F.col("companies_house_registered_number").alias("raw"))]
    if with_company_id:
        cols.append(fin.select(F.col("company_id").alias("raw")))
    cols.append(_meta(spark, root).select(F.col("companies_house_registered_number").alias("raw")))
    out = cols[0]
    for c in cols[1:]:
        out = out.unionByName(c)
    return out.filter(F.col("raw").isNotNull()).distinct()


def canonical_number(spark: SparkSession, root: str) -> DataFrame:
    """Each raw company-number spelling with its canonical register form."""
    return _distinct_raw(spark, root, True).select("raw", canonical_col(F.col("raw")).alias("canonical"))


CANONICAL_NUMBER_SQL = (
    "SELECT raw, " + "{c} AS canonical FROM (SELECT DISTINCT raw FROM (SELECT companies_house_registered_number AS raw "
    "FROM financials UNION ALL SELECT company_id FROM financials UNION ALL SELECT companies_house_registered_number "
    "FROM company_meta) WHERE raw IS NOT NULL)"
)


def padded_number(spark: SparkSession, root: str) -> DataFrame:
    """Each raw registered-number spelling in the register lookup form."""
    return _distinct_raw(spark, root, False).select("raw", padded_col(F.col("raw")).alias("padded"))


PADDED_NUMBER_SQL = (
    "SELECT raw, {p} AS padded FROM (SELECT DISTINCT raw FROM (SELECT companies_house_registered_number AS raw "
    "FROM financials UNION ALL SELECT companies_house_registered_number FROM company_meta) WHERE raw IS NOT NULL)"
)

CANONICAL_NUMBER_SQL = CANONICAL_NUMBER_SQL.replace("{c}", Q.canonical_number("raw"))
PADDED_NUMBER_SQL = PADDED_NUMBER_SQL.replace("{p}", Q.padded_number("raw"))


def cap_work(spark: SparkSession, root: str, year: int = DEFAULT_HALF[0], half: str = DEFAULT_HALF[1],
             form: str = "canonical", cap: int = 0) -> DataFrame:
    """Missing IDs in code-point order with their rank, capped at ``cap`` (0 = all)."""
    return E.cap_work(missing_ids(spark, root, year, half, form), cap)


CAP_WORK_SQL = "SELECT id, (row_number() OVER (ORDER BY id))::INT AS rank FROM (" + MISSING_IDS_SQL + ")"


def project_snapshot(spark: SparkSession, root: str, stamp=DEFAULT_STAMP) -> DataFrame:
    """Register snapshot rows as metadata rows stamped with the load time."""
    return E.project_snapshot(read_table(spark, root, "register_snapshot"), stamp)


def pack_sic(spark: SparkSession, root: str) -> DataFrame:
    """The four SIC text columns of each snapshot row packed into one list."""
    snap = read_table(spark, root, "register_snapshot")
    cols = [f"sic_code_sic_text_{i}" for i in range(1, 5)]
    return snap.select(strip_ws(F.col("company_number")).alias("company_number"), pack_sic_col(*cols).alias("sic_codes"))


def sic_section(spark: SparkSession, root: str) -> DataFrame:
    """Section letter and division of every distinct SIC text in metadata."""
    from ledgerlake.functions.sic import sic_division, sic_section as section

    codes = _meta(spark, root).select(F.explode("sic_codes").alias("code")).filter(F.col("code").isNotNull()).distinct()
    return codes.select("code", sic_division(F.col("code")).alias("division"), section(F.col("code")).alias("section"))


SIC_SECTION_SQL = (
    "SELECT code, (" + Q.sic_division("code") + ")::INT AS division, " + Q.sic_section("code")
    + " AS section FROM (SELECT DISTINCT unnest(sic_codes) AS code FROM company_meta) WHERE code IS NOT NULL"
)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct free-text reporting date in filings, read day-first."""
    from ledgerlake.functions.dates import normalize_date

    fin = _fin(spark, root)
    texts = fin.select(F.col("period_start").alias("text")).unionByName(fin.select(F.col("period_end").alias("text")))
    return texts.filter(F.col("text").isNotNull()).distinct().select("text", normalize_date(F.col("text")).alias("parsed"))


NORMALIZE_DATES_SQL = (
    "SELECT text, " + Q.normalize_date("text") + " AS parsed FROM (SELECT DISTINCT text FROM (SELECT period_start AS text "
    "FROM financials UNION ALL SELECT period_end FROM financials) WHERE text IS NOT NULL)"
)


def match_snapshot(spark: SparkSession, root: str, year: int = DEFAULT_HALF[0], half: str = DEFAULT_HALF[1],
                   stamp=DEFAULT_STAMP) -> DataFrame:
    """Snapshot rows for companies missing metadata in the half, under the filed spelling."""
    fin = _fin(spark, root)
    missing = E.missing_ids(fin, _meta(spark, root), year, half, "canonical")
    projected = E.project_snapshot(read_table(spark, root, "register_snapshot"), stamp)
    rows = E.match_snapshot(projected, missing, E.id_crosswalk(fin, [(year, half)]), year, half)
    return rows.drop("canonical")


def flatten_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Flat metadata fields of every successful landed profile response."""
    return E.flatten_profiles(read_table(spark, root, "profile_responses"))


def lookup_profiles(spark: SparkSession, root: str, year: int = DEFAULT_HALF[0], half: str = DEFAULT_HALF[1]) -> DataFrame:
    """Each company missing metadata (digits key) with its final landed profile and outcome."""
    wanted = missing_ids(spark, root, year, half, "digits")
    return E.lookup_profiles(wanted, read_table(spark, root, "profile_responses"))


def overlay_search(spark: SparkSession, root: str) -> DataFrame:
    """Latest profile per number with the matching search hit's values laid over it."""
    base = E.latest_profile_per_number(read_table(spark, root, "profile_responses"))
    return E.overlay_search(base, read_table(spark, root, "search_responses"))


def collect_officers(spark: SparkSession, root: str) -> DataFrame:
    """Officer names per company from landed officer pages."""
    return E.collect_officers(read_table(spark, root, "officer_responses"))


def sync_candidates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """IDs the next daily sync would enrich."""
    return E.sync_candidates(_fin(spark, root), read_table(spark, root, "sync_ledger"), recent_halves(as_of))


def filter_recent_halves(spark: SparkSession, root: str, as_of: str = "2025-03-01") -> DataFrame:
    """Stored filings of the current half-year and the three before it."""
    return _fin(spark, root).filter(halves_predicate(recent_halves(as_of))).select("seq", "year", "half")


FILTER_RECENT_HALVES_SQL = (
    "SELECT seq, year, half FROM financials WHERE (year, half) IN "
    "((2025, 'H1'), (2024, 'H2'), (2024, 'H1'), (2023, 'H2'))"
)


def scan_financials(spark: SparkSession, root: str, halves=None) -> DataFrame:
    """Every stored filing of the chosen halves (all by default), as stored."""
    from ledgerlake.sources.tables import scan_financials as scan

    return scan(spark, root, halves)


SCAN_FINANCIALS_SQL = "SELECT * FROM financials"


# --- stores ---------------------------------------------------------------------


def _metadata_store(spark: SparkSession, label: str, rows: DataFrame, year: int, half: str) -> str:
    """A fresh store with the given metadata of one half, the only one that the job changes."""
    path = ST.store_paths(new_work_dir(spark, label))["company_meta"]
    return ST.init_store(rows.filter(halves_predicate([(year, half)])), path)


def read_metadata_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METADATA_SCHEMA).parquet(path).select(*METADATA_COLUMNS)


def upsert_metadata(spark: SparkSession, root: str, year: int = 2025, half: str = "H1",
                    cut: str = "2025-05-01T00:00:00Z") -> DataFrame:
    """Merge the half's rows updated after ``cut`` into a store holding the rest; the half's rows after."""
    meta = _meta(spark, root)
    in_half = halves_predicate([(year, half)])
    is_new = in_half & (F.col("last_updated") > F.lit(cut).cast("timestamp"))
    path = _metadata_store(spark, "upsert-metadata", meta.filter(~is_new), year, half)
    ST.upsert_metadata(spark, path, meta.filter(is_new))
    return read_metadata_store(spark, path).filter(in_half)


def union_batches(spark: SparkSession, root: str, stamp=DEFAULT_STAMP) -> DataFrame:
    """Stored metadata and projected snapshot rows stacked by column name."""
    year, half = half_for(stamp)
    snap = E.project_snapshot(read_table(spark, root, "register_snapshot"), stamp).select(
        "*", F.lit(year).alias("year"), F.lit(half).alias("half")
    )
    return _meta(spark, root).unionByName(snap, allowMissingColumns=True).select(*METADATA_COLUMNS)


def stored_register(snapshot: DataFrame, stamp) -> DataFrame | None:
    """The register snapshot as metadata rows, stored once; None when its files can't be read."""
    try:
        return ST.staged(E.project_snapshot(snapshot, stamp), "register")
    except Py4JJavaError as failure:
        if "FAILED_READ_FILE" not in str(failure.java_exception):
            raise
        log.warning("snapshot tier skipped: %s", failure.java_exception)
        return None


def backfill(
    spark: SparkSession, tables_root: str, store_path: str, year: int, half: str, stamp,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Fill the half's missing metadata: snapshot tier, then profile tier; returns rows added.

    Existing rows are never changed; each missing canonical number gets at
    most one row. The rows are for numbers the half lacks, so they are
    appended without touching stored rows, and a rerun finds nothing
    missing that it could fill.
    """
    fin = _fin(spark, tables_root)
    meta = read_metadata_store(spark, store_path)
    missing = ST.staged(E.missing_ids(fin, meta, year, half, "canonical"), "missing")
    crosswalk = ST.staged(E.id_crosswalk(fin, [(year, half)]), "crosswalk")
    profiles = read_table(spark, tables_root, "profile_responses")
    searches = read_table(spark, tables_root, "search_responses")

    def profile_tier(still: DataFrame) -> DataFrame:
        looked = E.lookup_profiles(still, profiles, lookup=F.col("id"))
        found = looked.filter(F.col("outcome") == "found").withColumnRenamed("lookup_number", "company_number")
        overlaid = E.overlay_search(found.select("company_number", *E.PROFILE_FIELDS), searches)
        rows = overlaid.join(crosswalk, overlaid["company_number"] == crosswalk["canonical"])
        return E.metadata_rows(rows, stamp, year, half, F.col("original")).withColumn("_tier", F.lit(2))

    register = stored_register(snapshot, stamp) if snapshot is not None else None
    if register is None:
        rows = profile_tier(missing)
    else:
        matched = E.match_snapshot(register, missing, crosswalk, year, half)
        still = missing.join(matched.select(F.col("canonical").alias("id")), "id", "left_anti")
        first = E.metadata_rows(matched, stamp, year, half, F.col("companies_house_registered_number"))
        rows = first.withColumn("_tier", F.lit(1)).unionByName(profile_tier(still))
    staged = ST.staged(rows, "backfill-added")
    log.info(
        "snapshot tier matched %d of %d missing companies; profiles filled %d",
        staged.filter(F.col("_tier") == 1).count(),
        missing.count(),
        staged.filter(F.col("_tier") == 2).count(),
    )
    added = staged.drop("_tier")
    ST.append_new_keys(store_path, added)
    return added


def backfill_metadata(spark: SparkSession, root: str, year: int = DEFAULT_HALF[0], half: str = DEFAULT_HALF[1],
                      stamp=DEFAULT_STAMP) -> DataFrame:
    """Rows a tiered backfill adds to the half, in a store that starts as the given metadata."""
    path = _metadata_store(spark, "backfill", _meta(spark, root), year, half)
    return backfill(spark, root, path, year, half, stamp, read_table(spark, root, "register_snapshot"))


def backfill_from_archive(
    spark: SparkSession, tables_root: str, listing: DataFrame, store_path: str, year: int, half: str, today: dt.date, stamp
) -> DataFrame:
    """Backfill the half from the newest landed snapshot ZIP in ``listing`` (``name``, ``path``), then from profiles."""
    found = newest_snapshot(listing, today).first()
    snapshot = read_snapshot_zip(spark, found["path"]) if found else None
    return backfill(spark, tables_root, store_path, year, half, stamp, snapshot)


def profile_fill(
    spark: SparkSession,
    tables_root: str,
    store_path: str,
    year: int,
    half: str,
    stamp,
    commit_every: int = 300,
) -> int:
    """Profile-only fill of the half's missing digits keys, committed in batches.

    The result for every missing ID is computed once in parallel and staged;
    batches of ``commit_every`` IDs (in key order) are then appended to the
    half. The IDs were missing, so appending cannot collide with a stored
    key. A rerun recomputes the missing IDs from the store, so committed IDs
    are never written twice and uncommitted ones are picked up.
    Returns the number of rows written.
    """
    fin = _fin(spark, tables_root)
    meta = read_metadata_store(spark, store_path)
    wanted = E.filing_ids(fin, "digits", [(year, half)])
    known = meta.filter(halves_predicate([(year, half)])).select(
        F.explode(F.array(digits_key(F.col("companies_house_registered_number")), digits_key(F.col("company_number")))).alias("id")
    )
    ids = wanted.join(known.filter(F.col("id").isNotNull()), "id", "left_anti")
    looked = E.lookup_profiles(ids, read_table(spark, tables_root, "profile_responses"))
    found = looked.filter(F.col("outcome") == "found").select(
        "id", F.col("lookup_number").alias("company_number"), *E.PROFILE_FIELDS
    )
    overlaid = E.overlay_search(found, read_table(spark, tables_root, "search_responses"))
    rows = E.metadata_rows(overlaid, stamp, year, half, F.col("id")).withColumn("_id", F.col("companies_house_registered_number"))
    batched = E.position_in_order(rows.withColumnRenamed("_id", "id"), "id").withColumn(
        "_batch", ((F.col("position") - 1) / commit_every).cast("long")
    )
    staged_path = new_work_dir(spark, "profile-fill-staged")
    # Rows are range-partitioned by id, so each file holds a run of batches and
    # Parquet statistics on _batch prune the reads of each commit.
    batched.sortWithinPartitions("_batch").write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    sizes = {r["_batch"]: r["count"] for r in staged.groupBy("_batch").count().collect()}
    written = 0
    for b in sorted(sizes):
        part = staged.filter(F.col("_batch") == b).drop("_batch", "position", "id")
        ST.append_new_keys(store_path, part)
        written += sizes[b]
    return written


def resumable_profile_fill(spark: SparkSession, root: str, year: int = DEFAULT_HALF[0], half: str = DEFAULT_HALF[1],
                           stamp=DEFAULT_STAMP) -> DataFrame:
    """Rows a batched profile fill adds to the half, in a store that starts as the given metadata."""
    path = _metadata_store(spark, "profile-fill", _meta(spark, root), year, half)
    profile_fill(spark, root, path, year, half, stamp)
    added = read_metadata_store(spark, path).filter(
        halves_predicate([(year, half)]) & (F.col("last_updated") == F.lit(stamp).cast("timestamp"))
    )
    return added.select(*[c for c in METADATA_COLUMNS if c not in ("company_number", "registered_office_locality")])


def sync(
    spark: SparkSession, tables_root: str, store_path: str, ledger_path: str, as_of, stamp,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Daily sync: enrich unfinished recent filers, merge rows, then append outcomes.

    Outcomes go to the ledger only after the metadata is written, so a
    failure in between makes the next run redo those IDs, never skip them.
    """
    year, half = half_for(as_of)
    ledger = ledger if ledger is not None else read_table(spark, tables_root, "sync_ledger")
    ids = E.sync_candidates(_fin(spark, tables_root), ledger, recent_halves(as_of))
    looked = ST.staged(E.lookup_profiles(ids.select("id"), read_table(spark, tables_root, "profile_responses")), "looked-up")
    found = looked.filter(F.col("outcome") == "found").select("id", F.col("lookup_number").alias("company_number"), *E.PROFILE_FIELDS)
    pages = read_table(spark, tables_root, "officer_responses").join(found.select("company_number"), "company_number", "left_semi")
    overlaid = E.overlay_search(found, read_table(spark, tables_root, "search_responses"))
    with_officers = overlaid.join(E.collect_officers(pages), "company_number", "left")
    rows = E.metadata_rows(with_officers, stamp, year, half, F.col("id"), F.col("officers"))
    staged_path = new_work_dir(spark, "sync-rows")
    rows.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    ST.upsert_metadata(spark, store_path, staged)
    outcomes = looked.select(
        F.col("id").alias("company_id"),
        F.when(F.col("outcome") == "found", F.lit("ok"))
        .when(F.col("outcome") == "not_found", F.lit("not_found"))
        .otherwise(F.lit("error"))
        .alias("outcome"),
        F.lit(stamp).cast("timestamp").alias("recorded_at"),
    )
    outcomes.write.mode("append").parquet(ledger_path)
    return staged


def sync_new_companies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, stamp=DEFAULT_STAMP) -> DataFrame:
    """Metadata rows a daily sync adds, in a store that starts as the given metadata."""
    path = _metadata_store(spark, "sync", _meta(spark, root), *half_for(as_of))
    ledger_path = ST.store_paths(new_work_dir(spark, "sync-ledger"))["ledger"]
    read_table(spark, root, "sync_ledger").write.parquet(ledger_path)
    return sync(spark, root, path, ledger_path, as_of, stamp, ledger=spark.read.parquet(ledger_path))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per half-year: filing rows, companies, rejects, errors, metadata rows and coverage."""
    from ledgerlake.functions.ids import first_digits_key

    fin = _fin(spark, root).select(
        "year", "half", "error", "companies_house_registered_number",
        first_digits_key("companies_house_registered_number", "company_id").alias("key"),
    )
    meta = conform_metadata(_meta(spark, root)).select("year", "half", "key")
    meta_all = _meta(spark, root).groupBy("year", "half").agg(F.count(F.lit(1)).alias("meta_rows"))
    blank = F.col("companies_house_registered_number").isNull() | (strip_ws(F.col("companies_house_registered_number")) == "")
    fin_counts = fin.groupBy("year", "half").agg(
        F.count(F.lit(1)).alias("filing_rows"),
        F.count_distinct("key").alias("filing_keys"),
        F.count_if(blank).alias("reject_rows"),
        F.count_if(F.col("error").isNotNull()).alias("error_rows"),
    )
    meta_keys = meta.groupBy("year", "half").agg(F.count_distinct("key").alias("meta_keys"))
    fk = fin.filter(F.col("key").isNotNull()).select("year", "half", "key").distinct()
    mk = meta.select("year", "half", "key").distinct()
    covered = fk.join(mk, ["year", "half", "key"]).groupBy("year", "half").agg(F.count(F.lit(1)).alias("covered_keys"))
    out = fin_counts.join(meta_all, ["year", "half"], "full").join(meta_keys, ["year", "half"], "left").join(
        covered, ["year", "half"], "left"
    )
    cols = ["filing_rows", "filing_keys", "reject_rows", "error_rows", "meta_rows", "meta_keys", "covered_keys"]
    return out.select("year", "half", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


_SNAP_SIC = Q.pack_sic(*[f"sic_code_sic_text_{i}" for i in range(1, 5)])

PACK_SIC_SQL = f"SELECT {Q.strip('company_number')} AS company_number, {_SNAP_SIC} AS sic_codes FROM register_snapshot"

_PROJECTED_SNAPSHOT = (
    f"SELECT {Q.blank_to_null('company_number')} AS companies_house_registered_number, "
    f"{Q.blank_to_null('company_name')} AS entity_current_legal_name, "
    f"{Q.blank_to_null('company_category')} AS company_type, "
    f"{Q.blank_to_null('company_status')} AS company_status, "
    f"{Q.day_first_text('incorporation_date')} AS incorporation_date, "
    f"{_SNAP_SIC} AS sic_codes, NULL::VARCHAR[] AS officers, "
    f"{Q.blank_to_null('reg_address_post_code')} AS registered_office_postcode, "
    f"{Q.blank_to_null('reg_address_post_town')} AS registered_office_post_town, "
    "TIMESTAMP '2025-10-01 00:00:00' AS last_updated FROM register_snapshot"
)

PROJECT_SNAPSHOT_SQL = _PROJECTED_SNAPSHOT

UNION_BATCHES_SQL = (
    "SELECT companies_house_registered_number, company_number, entity_current_legal_name, company_type, "
    "company_status, incorporation_date, sic_codes, officers, registered_office_postcode, "
    "registered_office_post_town, registered_office_locality, (last_updated AT TIME ZONE 'UTC') AS last_updated, "
    "year, half FROM company_meta "
    "UNION ALL SELECT companies_house_registered_number, NULL, entity_current_legal_name, company_type, "
    "company_status, incorporation_date, sic_codes, officers, registered_office_postcode, "
    f"registered_office_post_town, NULL, last_updated, 2025, 'H2' FROM ({_PROJECTED_SNAPSHOT})"
)

FLATTEN_PROFILES_SQL = (
    "SELECT response_id, company_number, (fetched_at AT TIME ZONE 'UTC') AS fetched_at, "
    f"{Q.profile_fields('body')} FROM profile_responses "
    f"WHERE status = 200 AND {Q.json_object('body')}"
)

_MISSING_DIGITS = (
    "SELECT DISTINCT id FROM (SELECT unnest([" + Q.digits_key("companies_house_registered_number") + ", "
    + Q.digits_key("company_id") + "]) AS id FROM financials WHERE year = 2024 AND half = 'H1') "
    "WHERE id IS NOT NULL AND id NOT IN (SELECT k FROM (SELECT coalesce("
    + Q.digits_key("companies_house_registered_number") + ", " + Q.digits_key("company_number")
    + ") AS k FROM company_meta WHERE year = 2024 AND half = 'H1') WHERE k IS NOT NULL)"
)

LOOKUP_PROFILES_SQL = (
    f"WITH w AS (SELECT id, {Q.padded_number('id')} AS lookup_number FROM ({_MISSING_DIGITS})), "
    "r AS (SELECT company_number, count(*) AS n FROM profile_responses GROUP BY company_number), "
    "f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company_number "
    "ORDER BY fetched_at DESC, response_id DESC) AS rn FROM profile_responses WHERE status IN (200, 404)) WHERE rn = 1) "
    "SELECT w.id, w.lookup_number, CASE WHEN f.status = 200 THEN 'found' WHEN f.status = 404 THEN 'not_found' "
    "WHEN r.n IS NOT NULL THEN 'error' ELSE 'missing' END AS outcome, f.response_id, "
    + ", ".join(
        f"CASE WHEN f.status = 200 THEN {expr} END AS {name}"
        for expr, name in [
            ("json_extract_string(f.body, '$.company_name')", "entity_current_legal_name"),
            ("json_extract_string(f.body, '$.type')", "company_type"),
            ("json_extract_string(f.body, '$.company_status')", "company_status"),
            ("json_extract_string(f.body, '$.date_of_creation')", "incorporation_date"),
            ("coalesce(CAST(json_extract(f.body, '$.sic_codes') AS VARCHAR[]), []::VARCHAR[])", "sic_codes"),
            ("json_extract_string(f.body, '$.registered_office_address.postal_code')", "registered_office_postcode"),
            ("json_extract_string(f.body, '$.registered_office_address.locality')", "registered_office_post_town"),
        ]
    )
    + " FROM w LEFT JOIN f ON f.company_number = w.lookup_number LEFT JOIN r ON r.company_number = w.lookup_number"
)

_HIT_TYPE = (
    '[{"company_number":"VARCHAR","company_status":"VARCHAR","sic_codes":["VARCHAR"],'
    '"registered_office_address":{"postal_code":"VARCHAR","locality":"VARCHAR"}}]'
)

OVERLAY_SEARCH_SQL = (
    "WITH flat AS (" + FLATTEN_PROFILES_SQL + "), "
    "base AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company_number "
    "ORDER BY fetched_at DESC, response_id DESC) AS rn FROM flat) WHERE rn = 1), "
    "s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company_number "
    "ORDER BY fetched_at DESC, response_id DESC) AS rn FROM search_responses WHERE status = 200) WHERE rn = 1), "
    f"items AS (SELECT company_number, from_json(json_extract(body, '$.items'), '{_HIT_TYPE}') AS items FROM s), "
    "hits AS (SELECT company_number, unnest(items) AS hit, generate_subscripts(items, 1) AS pos FROM items), "
    "m AS (SELECT company_number, arg_min(hit, pos) AS hit FROM hits WHERE "
    + Q.canonical_of_padded("hit.company_number") + " = " + Q.canonical_of_padded("company_number")
    + " GROUP BY company_number), "
    "j AS (SELECT b.*, m.hit, m.hit IS NOT NULL AND coalesce(b.entity_current_legal_name, '') <> '' AS applied "
    "FROM base b LEFT JOIN m ON m.company_number = b.company_number) "
    "SELECT company_number, entity_current_legal_name, company_type, "
    "CASE WHEN applied AND coalesce(hit.company_status, '') <> '' THEN hit.company_status ELSE company_status END AS company_status, "
    "incorporation_date, "
    "CASE WHEN applied AND coalesce(len(hit.sic_codes), 0) > 0 THEN hit.sic_codes ELSE sic_codes END AS sic_codes, "
    "CASE WHEN applied AND coalesce(hit.registered_office_address.postal_code, '') <> '' "
    "THEN hit.registered_office_address.postal_code ELSE registered_office_postcode END AS registered_office_postcode, "
    "CASE WHEN applied AND coalesce(hit.registered_office_address.locality, '') <> '' "
    "THEN hit.registered_office_address.locality ELSE registered_office_post_town END AS registered_office_post_town, "
    "applied AS overlaid FROM j"
)

SYNC_CANDIDATES_SQL = (
    f"WITH ids AS (SELECT DISTINCT nullif({Q.strip('companies_house_registered_number')}, '') AS id FROM financials "
    "WHERE (year, half) IN ((2025, 'H2'), (2025, 'H1'), (2024, 'H2'), (2024, 'H1'))), "
    f"l AS (SELECT {Q.strip('company_id')} AS id, outcome, recorded_at, "
    "CASE outcome WHEN 'ok' THEN 2 WHEN 'not_found' THEN 1 WHEN 'error' THEN 0 ELSE -1 END AS rank FROM sync_ledger), "
    "last AS (SELECT id, outcome AS last_outcome FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY recorded_at DESC, rank DESC) AS rn FROM l) WHERE rn = 1) "
    "SELECT ids.id, last.last_outcome FROM ids LEFT JOIN last ON last.id = ids.id "
    "WHERE ids.id IS NOT NULL AND coalesce(last.last_outcome NOT IN ('ok', 'not_found'), true)"
)

_FIN_KEY = f"coalesce({Q.digits_key('companies_house_registered_number')}, {Q.digits_key('company_id')})"
_META_KEY = f"coalesce({Q.digits_key('companies_house_registered_number')}, {Q.digits_key('company_number')})"

LOAD_SUMMARY_SQL = (
    f"WITH f AS (SELECT year, half, error, companies_house_registered_number AS reg, {_FIN_KEY} AS key FROM financials), "
    f"m AS (SELECT year, half, {_META_KEY} AS key FROM company_meta), "
    "halves AS (SELECT DISTINCT year, half FROM f UNION SELECT DISTINCT year, half FROM m), "
    "fc AS (SELECT year, half, count(*) AS filing_rows, count(DISTINCT key) AS filing_keys, "
    f"count(*) FILTER (WHERE reg IS NULL OR {Q.strip('reg')} = '') AS reject_rows, "
    "count(*) FILTER (WHERE error IS NOT NULL) AS error_rows FROM f GROUP BY ALL), "
    "mc AS (SELECT year, half, count(*) AS meta_rows, count(DISTINCT key) AS meta_keys FROM m GROUP BY ALL), "
    "cv AS (SELECT year, half, count(*) AS covered_keys FROM (SELECT DISTINCT year, half, key FROM f WHERE key IS NOT NULL "
    "INTERSECT SELECT DISTINCT year, half, key FROM m WHERE key IS NOT NULL) GROUP BY ALL) "
    "SELECT h.year, h.half, coalesce(filing_rows, 0)::BIGINT AS filing_rows, coalesce(filing_keys, 0)::BIGINT AS filing_keys, "
    "coalesce(reject_rows, 0)::BIGINT AS reject_rows, coalesce(error_rows, 0)::BIGINT AS error_rows, "
    "coalesce(meta_rows, 0)::BIGINT AS meta_rows, coalesce(meta_keys, 0)::BIGINT AS meta_keys, "
    "coalesce(covered_keys, 0)::BIGINT AS covered_keys FROM halves h "
    "LEFT JOIN fc USING (year, half) LEFT JOIN mc USING (year, half) LEFT JOIN cv USING (year, half)"
)

UPSERT_METADATA_SQL = (
    "WITH h AS (SELECT *, last_updated > TIMESTAMPTZ '2025-05-01 00:00:00+00' AS _new FROM company_meta "
    "WHERE year = 2025 AND half = 'H1') "
    "SELECT * EXCLUDE (_new, _rn) REPLACE (last_updated AT TIME ZONE 'UTC' AS last_updated) FROM (SELECT *, "
    "row_number() OVER (PARTITION BY coalesce(companies_house_registered_number, company_number) "
    "ORDER BY _new DESC, last_updated DESC NULLS LAST) AS _rn FROM h) WHERE _rn = 1"
)


def _crosswalk_sql(where: str = "") -> str:
    return (
        "SELECT canonical, original FROM (SELECT canonical, raw AS original, row_number() OVER "
        "(PARTITION BY canonical ORDER BY col, seq) AS rn FROM (SELECT seq, 0 AS col, "
        "companies_house_registered_number AS raw, " + _canon_sql("companies_house_registered_number")
        + f" AS canonical FROM financials {where} UNION ALL SELECT seq, 1, company_id, " + _canon_sql("company_id")
        + f" FROM financials {where}) WHERE raw IS NOT NULL AND canonical IS NOT NULL) WHERE rn = 1"
    )


MATCH_SNAPSHOT_SQL = (
    f"WITH missing AS ({MISSING_IDS_SQL}), "
    "cw AS (" + _crosswalk_sql("WHERE year = 2024 AND half = 'H1'") + "), "
    f"p AS (SELECT *, {Q.canonical_of_padded('companies_house_registered_number')} AS canonical "
    f"FROM ({_PROJECTED_SNAPSHOT})) "
    "SELECT cw.original AS companies_house_registered_number, p.entity_current_legal_name, p.company_type, "
    "p.company_status, p.incorporation_date, p.sic_codes, p.officers, p.registered_office_postcode, "
    "p.registered_office_post_town, p.last_updated, 2024 AS year, 'H1' AS half "
    "FROM p JOIN missing ON missing.id = p.canonical JOIN cw ON cw.canonical = p.canonical"
)


COLLECT_OFFICERS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company_number, page
    ORDER BY fetched_at DESC, response_id DESC) AS rn FROM officer_responses) WHERE rn = 1),
pages AS (
  SELECT company_number, page,
    status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS ok,
    CASE WHEN json_valid(body) THEN from_json(json_extract(body, '$.items'), '[{"name":"VARCHAR"}]') END AS items
  FROM latest WHERE page BETWEEN 0 AND 4),
companies AS (SELECT DISTINCT company_number FROM officer_responses),
grid AS (SELECT c.company_number, g.p FROM companies c, range(0, 5) g(p)),
stops AS (
  SELECT g.company_number,
    min(CASE WHEN pg.page IS NULL OR NOT pg.ok THEN g.p
             WHEN coalesce(len(pg.items), 0) < 100 THEN g.p + 1 END) AS stop
  FROM grid g LEFT JOIN pages pg ON pg.company_number = g.company_number AND pg.page = g.p
  GROUP BY g.company_number),
used AS (SELECT company_number, coalesce(stop, 5) AS pages_read FROM stops),
names AS (
  SELECT pg.company_number, pg.page, i.pos, i.item.name AS name
  FROM pages pg JOIN used u ON u.company_number = pg.company_number AND pg.page < u.pages_read,
    LATERAL (SELECT unnest(pg.items) AS item, generate_subscripts(pg.items, 1) AS pos) i
  WHERE pg.ok),
firsts AS (
  SELECT company_number, name, min(page * 1000000 + pos) AS first_at FROM names
  WHERE name IS NOT NULL AND name <> '' GROUP BY ALL)
SELECT u.company_number,
  coalesce((SELECT list(f.name ORDER BY f.first_at) FROM firsts f WHERE f.company_number = u.company_number),
           []::VARCHAR[]) AS officers,
  u.pages_read::INT AS pages_read
FROM used u
"""


def _overlay_sql(base: str) -> str:
    """CTEs ending in ``ov``: ``base`` (company_number + profile fields) with search hits laid over."""
    return (
        "s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company_number "
        "ORDER BY fetched_at DESC, response_id DESC) AS rn FROM search_responses WHERE status = 200) WHERE rn = 1), "
        f"items AS (SELECT company_number, CASE WHEN json_valid(body) THEN from_json(json_extract(body, '$.items'), "
        f"'{_HIT_TYPE}') END AS items FROM s), "
        "hits AS (SELECT company_number, unnest(items) AS hit, generate_subscripts(items, 1) AS pos FROM items), "
        "m AS (SELECT company_number, arg_min(hit, pos) AS hit FROM hits WHERE "
        + Q.canonical_of_padded("hit.company_number") + " = " + Q.canonical_of_padded("company_number")
        + " GROUP BY company_number), "
        f"j AS (SELECT b.*, m.hit, m.hit IS NOT NULL AND coalesce(b.entity_current_legal_name, '') <> '' AS applied "
        f"FROM {base} b LEFT JOIN m ON m.company_number = b.company_number), "
        "ov AS (SELECT * EXCLUDE (hit, applied, company_status, sic_codes, registered_office_postcode, "
        "registered_office_post_town), "
        "CASE WHEN applied AND coalesce(hit.company_status, '') <> '' THEN hit.company_status ELSE company_status END "
        "AS company_status, "
        "CASE WHEN applied AND coalesce(len(hit.sic_codes), 0) > 0 THEN hit.sic_codes ELSE sic_codes END AS sic_codes, "
        "CASE WHEN applied AND coalesce(hit.registered_office_address.postal_code, '') <> '' "
        "THEN hit.registered_office_address.postal_code ELSE registered_office_postcode END AS registered_office_postcode, "
        "CASE WHEN applied AND coalesce(hit.registered_office_address.locality, '') <> '' "
        "THEN hit.registered_office_address.locality ELSE registered_office_post_town END AS registered_office_post_town, "
        "applied AS overlaid FROM j)"
    )


_FINAL_PROFILE = (
    "fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company_number "
    "ORDER BY fetched_at DESC, response_id DESC) AS rn FROM profile_responses WHERE status IN (200, 404)) WHERE rn = 1)"
)

_ADDED = (
    "entity_current_legal_name, company_type, company_status, incorporation_date, sic_codes, "
    "NULL::VARCHAR[] AS officers, registered_office_postcode, registered_office_post_town, "
    "TIMESTAMP '2025-10-01 00:00:00' AS last_updated, {year} AS year, '{half}' AS half"
)

BACKFILL_METADATA_SQL = (
    f"WITH missing AS ({MISSING_IDS_SQL}), "
    "cw AS (" + _crosswalk_sql("WHERE year = 2024 AND half = 'H1'") + "), "
    f"p AS (SELECT *, {Q.canonical_of_padded('companies_house_registered_number')} AS canonical "
    f"FROM ({_PROJECTED_SNAPSHOT})), "
    "t1 AS (SELECT p.* FROM p JOIN missing ON missing.id = p.canonical), "
    "still AS (SELECT id FROM missing WHERE id NOT IN (SELECT canonical FROM t1)), "
    f"{_FINAL_PROFILE}, "
    f"base AS (SELECT still.id AS company_number, {Q.profile_fields('fp.body')} FROM still JOIN fp "
    "ON fp.company_number = still.id WHERE fp.status = 200), "
    + _overlay_sql("base")
    + " SELECT cw.original AS companies_house_registered_number, t1.entity_current_legal_name, t1.company_type, "
    "t1.company_status, t1.incorporation_date, t1.sic_codes, t1.officers, t1.registered_office_postcode, "
    "t1.registered_office_post_town, t1.last_updated, 2024 AS year, 'H1' AS half "
    "FROM t1 JOIN cw ON cw.canonical = t1.canonical "
    "UNION ALL SELECT cw.original, " + _ADDED.format(year=2024, half="H1")
    + " FROM ov JOIN cw ON cw.canonical = ov.company_number"
)


_FILL_IDS = (
    "ids AS (SELECT DISTINCT id FROM (SELECT unnest([" + Q.digits_key("companies_house_registered_number") + ", "
    + Q.digits_key("company_id") + "]) AS id FROM financials WHERE year = 2024 AND half = 'H1') "
    "WHERE id IS NOT NULL AND id NOT IN (SELECT k FROM (SELECT unnest([" + Q.digits_key("companies_house_registered_number")
    + ", " + Q.digits_key("company_number") + "]) AS k FROM company_meta WHERE year = 2024 AND half = 'H1') "
    "WHERE k IS NOT NULL))"
)

RESUMABLE_PROFILE_FILL_SQL = (
    f"WITH {_FILL_IDS}, {_FINAL_PROFILE}, "
    f"base AS (SELECT ids.id, fp.company_number, {Q.profile_fields('fp.body')} FROM ids JOIN fp "
    f"ON fp.company_number = {Q.padded_number('ids.id')} WHERE fp.status = 200), "
    + _overlay_sql("base")
    + " SELECT id AS companies_house_registered_number, " + _ADDED.format(year=2024, half="H1") + " FROM ov"
)

SYNC_NEW_COMPANIES_SQL = (
    f"WITH cand AS ({SYNC_CANDIDATES_SQL}), {_FINAL_PROFILE}, "
    f"off AS ({COLLECT_OFFICERS_SQL}), "
    f"base AS (SELECT cand.id, fp.company_number, {Q.profile_fields('fp.body')} FROM cand JOIN fp "
    f"ON fp.company_number = {Q.padded_number('cand.id')} WHERE fp.status = 200), "
    + _overlay_sql("base")
    + " SELECT ov.id AS companies_house_registered_number, "
    + _ADDED.format(year=2025, half="H2").replace("NULL::VARCHAR[] AS officers", "off.officers")
    + " FROM ov LEFT JOIN off ON off.company_number = ov.company_number"
)


def officer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per officer name in metadata: how many companies list it, and their distinct statuses.

    Companies are counted by digits key (one company in several halves counts
    once). The status list is bounded by the status vocabulary, not by the
    number of companies, so a very common name stays one small row.
    """
    conformed = conform_metadata(_meta(spark, root))
    named = conformed.select("key", "company_status", F.explode("officers").alias("officer")).filter(
        F.col("officer").isNotNull() & (F.col("officer") != "")
    )
    return named.groupBy("officer").agg(
        F.count_distinct("key").alias("companies"),
        F.array_sort(F.collect_set("company_status")).alias("statuses"),
    )


OFFICER_REACH_SQL = (
    "WITH " + Q.conformed_metadata_cte() + ", n AS (SELECT key, company_status, unnest(officers) AS officer FROM mc) "
    "SELECT officer, count(DISTINCT key) AS companies, "
    "coalesce(list_sort(list_distinct(list(company_status) FILTER (WHERE company_status IS NOT NULL))), "
    "[]::VARCHAR[]) AS statuses "
    "FROM n WHERE officer IS NOT NULL AND officer <> '' GROUP BY officer"
)
