"""Company metadata enrichment from the register snapshot and landed API responses.

The register's REST API is not called here: its responses are landed as
tables (one row per response with status and body) and every lookup becomes
a join. That turns per-company request loops into a handful of shuffles:

* which companies need metadata: ``filing_ids`` minus known IDs (anti join);
* the register snapshot tier: a join on the canonical number;
* the profile tier: the final response per requested number (a
  pre-aggregating ``max``), joined to the wanted IDs;
* the search overlay: the first matching hit of the latest search, found by
  ``posexplode`` and a ``min`` over the hit position;
* officers: at most five pages per company, walked with array functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import day_first_date
from ledgerlake.functions.ids import canonical_of_padded, id_form, padded_number
from ledgerlake.functions.sic import pack_sic
from ledgerlake.functions.text import blank_to_null, strip_ws
from ledgerlake.schemas import ADDED_METADATA_COLUMNS, STRING_ARRAY
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import halves_predicate

PROFILE_BODY = T.StructType(
    [
        T.StructField("company_name", T.StringType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("company_status", T.StringType()),
        T.StructField("date_of_creation", T.StringType()),
        T.StructField("sic_codes", STRING_ARRAY),
        T.StructField(
            "registered_office_address",
            T.StructType([T.StructField("postal_code", T.StringType()), T.StructField("locality", T.StringType())]),
        ),
    ]
)
SEARCH_HIT = T.StructType(
    [
        T.StructField("company_number", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company_status", T.StringType()),
        T.StructField("sic_codes", STRING_ARRAY),
        T.StructField(
            "registered_office_address",
            T.StructType([T.StructField("postal_code", T.StringType()), T.StructField("locality", T.StringType())]),
        ),
    ]
)
SEARCH_BODY = T.StructType([T.StructField("items", T.ArrayType(SEARCH_HIT))])
OFFICER_BODY = T.StructType(
    [T.StructField("items", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))]
)

PROFILE_FIELDS = [
    "entity_current_legal_name",
    "company_type",
    "company_status",
    "incorporation_date",
    "sic_codes",
    "registered_office_postcode",
    "registered_office_post_town",
]


def is_json_object(body: Column) -> Column:
    """True when the text parses as JSON and is an object."""
    return F.coalesce(
        F.try_parse_json(body).isNotNull() & strip_ws(body).startswith("{"), F.lit(False)
    )


# --- which companies need metadata -------------------------------------------------


def filing_ids(fin: DataFrame, form: str = "digits", halves: Iterable[tuple[int, str]] | None = None) -> DataFrame:
    """Distinct IDs, in the given form, from both ID columns of the chosen filings."""
    if halves is not None:
        fin = fin.filter(halves_predicate(list(halves)))
    f = id_form(form)
    ids = fin.select(F.explode(F.array(f(F.col("companies_house_registered_number")), f(F.col("company_id")))).alias("id"))
    return ids.filter(F.col("id").isNotNull()).distinct()


def known_ids(meta: DataFrame, form: str, year: int, half: str) -> DataFrame:
    """IDs, in the given form, of one half's metadata rows."""
    f = id_form(form)
    rows = meta.filter(halves_predicate([(year, half)]))
    ids = rows.select(F.coalesce(f(F.col("companies_house_registered_number")), f(F.col("company_number"))).alias("id"))
    return ids.filter(F.col("id").isNotNull())


def missing_ids(fin: DataFrame, meta: DataFrame, year: int, half: str, form: str = "canonical") -> DataFrame:
    """IDs that filed in the half but have no metadata row in that same half."""
    wanted = filing_ids(fin, form, [(year, half)])
    return wanted.join(known_ids(meta, form, year, half), "id", "left_anti")


def id_crosswalk(fin: DataFrame, halves: Iterable[tuple[int, str]] | None = None) -> DataFrame:
    """Canonical number -> the spelling filings used first.

    Registered-number spellings come before company_id spellings; within a
    column the smallest seq wins. The text is kept exactly as filed.
    """
    if halves is not None:
        fin = fin.filter(halves_predicate(list(halves)))
    candidates = fin.select(
        "seq",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("col"), F.col("companies_house_registered_number").alias("raw")),
                F.struct(F.lit(1).alias("col"), F.col("company_id").alias("raw")),
            )
        ).alias("c"),
    ).select("seq", "c.col", "c.raw")
    candidates = candidates.filter(F.col("raw").isNotNull()).withColumn("canonical", canonical_of_padded(F.col("raw")))
    best = F.min(F.struct("col", "seq", "raw"))
    return (
        candidates.filter(F.col("canonical").isNotNull())
        .groupBy("canonical")
        .agg(best.alias("b"))
        .select("canonical", F.col("b.raw").alias("original"))
    )


def position_in_order(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``position`` (1-based) in ascending ``order_col`` order, computed in parallel.

    Rows are range-partitioned and stored with the number of their partition,
    so that the numbering inside partitions and the partitions' offsets refer
    to the same split of the rows. No task sees all rows.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "ordered")
    df.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    local = stored.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)))
    # One row per partition: bounded by the shuffle partition count.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def cap_work(ids: DataFrame, cap: int = 0) -> DataFrame:
    """The first ``cap`` IDs in code-point order (all when cap is 0), ranked."""
    ranked = position_in_order(ids.select("id"), "id")
    if cap > 0:
        ranked = ranked.filter(F.col("position") <= cap)
    return ranked.select("id", F.col("position").cast("int").alias("rank"))


# --- register snapshot ---------------------------------------------------------


# Register columns in use, as lower-case letters and digits.
REGISTER_COLUMNS = [
    "companynumber", "companyname", "companycategory", "companytype", "companystatus", "incorporationdate",
    "siccodesictext1", "siccodesictext2", "siccodesictext3", "siccodesictext4",
    "regaddresspostcode", "regaddressposttown",
]


def project_snapshot(snapshot: DataFrame, stamp) -> DataFrame:
    """Register snapshot rows as metadata rows.

    Columns go by their letters and digits alone, so ``CompanyNumber`` and
    `` company_number`` are the same; one that the snapshot lacks is null.
    """
    register = snapshot.toDF(*["".join(filter(str.isalnum, name.lower())) for name in snapshot.columns])
    register = register.withColumns({c: F.lit(None).cast("string") for c in REGISTER_COLUMNS if c not in register.columns})
    return register.select(
        blank_to_null(F.col("companynumber")).alias("companies_house_registered_number"),
        blank_to_null(F.col("companyname")).alias("entity_current_legal_name"),
        blank_to_null(F.coalesce("companycategory", "companytype")).alias("company_type"),
        blank_to_null(F.col("companystatus")).alias("company_status"),
        F.date_format(day_first_date(F.col("incorporationdate")), "yyyy-MM-dd").alias("incorporation_date"),
        pack_sic(*[F.col(f"siccodesictext{i}") for i in range(1, 5)]).alias("sic_codes"),
        F.lit(None).cast(STRING_ARRAY).alias("officers"),
        blank_to_null(F.col("regaddresspostcode")).alias("registered_office_postcode"),
        blank_to_null(F.col("regaddressposttown")).alias("registered_office_post_town"),
        F.lit(stamp).cast("timestamp").alias("last_updated"),
    )


def match_snapshot(
    projected: DataFrame, missing: DataFrame, crosswalk: DataFrame, year: int, half: str
) -> DataFrame:
    """Snapshot rows of missing canonical numbers, stored under the filing's spelling."""
    keyed = projected.withColumn("canonical", canonical_of_padded(F.col("companies_house_registered_number")))
    hits = keyed.join(missing.select(F.col("id").alias("canonical")), "canonical", "left_semi")
    payload = [c for c in projected.columns if c != "companies_house_registered_number"]
    one = hits.groupBy("canonical").agg(F.max(F.struct(*[F.col(c) for c in payload])).alias("b"))
    return one.join(crosswalk, "canonical").select(
        F.col("original").alias("companies_house_registered_number"),
        *[F.col(f"b.{c}").alias(c) for c in payload],
        F.lit(int(year)).alias("year"),
        F.lit(half).alias("half"),
        F.col("canonical"),
    )


# --- profiles ----------------------------------------------------------------


def profile_fields(body: Column) -> list[Column]:
    """Flat metadata fields of a profile body."""
    p = F.from_json(body, PROFILE_BODY)
    return [
        p["company_name"].alias("entity_current_legal_name"),
        p["type"].alias("company_type"),
        p["company_status"].alias("company_status"),
        p["date_of_creation"].alias("incorporation_date"),
        F.coalesce(p["sic_codes"], F.array().cast(STRING_ARRAY)).alias("sic_codes"),
        p["registered_office_address"]["postal_code"].alias("registered_office_postcode"),
        p["registered_office_address"]["locality"].alias("registered_office_post_town"),
    ]


def flatten_profiles(responses: DataFrame) -> DataFrame:
    """One flat row per successful profile response (status 200, JSON object body)."""
    ok = responses.filter((F.col("status") == 200) & is_json_object(F.col("body")))
    return ok.select("response_id", "company_number", "fetched_at", *profile_fields(F.col("body")))


def final_profiles(responses: DataFrame) -> DataFrame:
    """Per requested number: the final response (latest 200 or 404) and whether any exists."""
    final = F.max(
        F.when(
            F.col("status").isin(200, 404),
            F.struct("fetched_at", "response_id", "status", "body"),
        )
    )
    return responses.groupBy("company_number").agg(final.alias("final"), F.count(F.lit(1)).alias("responses"))


def lookup_profiles(wanted: DataFrame, responses: DataFrame, lookup: Column | None = None) -> DataFrame:
    """Attach the final landed profile to each wanted ID, with an outcome.

    ``wanted`` has an ``id`` column; the lookup number is ``padded_number(id)``
    unless given. Outcome: found (final 200), not_found (final 404), error
    (responses but none final) or missing (no response).
    """
    lookup = lookup if lookup is not None else padded_number(F.col("id"))
    w = wanted.select("id", lookup.alias("lookup_number"))
    asked = responses.join(w.select(F.col("lookup_number").alias("company_number")), "company_number", "left_semi")
    finals = final_profiles(asked).withColumnRenamed("company_number", "lookup_number")
    j = w.join(finals, "lookup_number", "left")
    outcome = (
        F.when(F.col("final.status") == 200, F.lit("found"))
        .when(F.col("final.status") == 404, F.lit("not_found"))
        .when(F.col("responses").isNotNull(), F.lit("error"))
        .otherwise(F.lit("missing"))
    )
    found = F.col("final.status") == 200
    fields = [F.when(found, c) for c in profile_fields(F.col("final.body"))]
    return j.select(
        "id",
        "lookup_number",
        outcome.alias("outcome"),
        F.col("final.response_id").alias("response_id"),
        *[f.alias(n) for f, n in zip(fields, PROFILE_FIELDS)],
    )


def latest_search(search_responses: DataFrame) -> DataFrame:
    """Per looked-up number, its latest successful search (fetched_at, then response_id)."""
    ok = search_responses.filter(F.col("status") == 200)
    best = F.max(F.struct("fetched_at", "response_id", "body"))
    return ok.groupBy("company_number").agg(best.alias("s")).select("company_number", F.col("s.body").alias("body"))


def first_matching_hit(search_responses: DataFrame) -> DataFrame:
    """Per looked-up number, the first hit of its latest search with the same canonical number.

    Hits may have lost leading zeros, so both sides are padded first.
    """
    latest = latest_search(search_responses)
    hits = latest.select(
        "company_number", F.posexplode(F.from_json(F.col("body"), SEARCH_BODY)["items"]).alias("pos", "hit")
    )
    matching = hits.filter(canonical_of_padded(F.col("hit.company_number")) == canonical_of_padded(F.col("company_number")))
    return matching.groupBy("company_number").agg(F.min(F.struct("pos", "hit")).alias("m")).select(
        "company_number", F.col("m.hit").alias("hit")
    )


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def overlay_search(base: DataFrame, search_responses: DataFrame, number: str = "company_number") -> DataFrame:
    """Let the first matching search hit override status, SIC, postcode and town.

    ``base`` holds one row per ``number`` with the profile fields. A hit is
    applied only when the base has a non-empty name; empty hit values never
    override.
    """
    hits = first_matching_hit(search_responses).withColumnRenamed("company_number", number)
    j = base.join(hits, number, "left")
    applied = F.col("hit").isNotNull() & _non_empty(F.col("entity_current_legal_name"))
    status = F.col("hit.company_status")
    sic = F.col("hit.sic_codes")
    postcode = F.col("hit.registered_office_address.postal_code")
    town = F.col("hit.registered_office_address.locality")
    return j.select(
        *[c for c in base.columns if c not in PROFILE_FIELDS],
        "entity_current_legal_name",
        "company_type",
        F.when(applied & _non_empty(status), status).otherwise(F.col("company_status")).alias("company_status"),
        "incorporation_date",
        F.when(applied & F.coalesce(F.size(sic) > 0, F.lit(False)), sic).otherwise(F.col("sic_codes")).alias("sic_codes"),
        F.when(applied & _non_empty(postcode), postcode)
        .otherwise(F.col("registered_office_postcode"))
        .alias("registered_office_postcode"),
        F.when(applied & _non_empty(town), town)
        .otherwise(F.col("registered_office_post_town"))
        .alias("registered_office_post_town"),
        applied.alias("overlaid"),
    )


def latest_profile_per_number(responses: DataFrame) -> DataFrame:
    """Per company_number, its latest flattened profile row."""
    flat = flatten_profiles(responses)
    best = F.max(F.struct("fetched_at", "response_id", *PROFILE_FIELDS))
    return flat.groupBy("company_number").agg(best.alias("b")).select(
        "company_number", *[F.col(f"b.{c}").alias(c) for c in PROFILE_FIELDS]
    )


# --- officers ------------------------------------------------------------------

OFFICER_PAGE_SIZE = 100
OFFICER_MAX_PAGES = 5


def collect_officers(officer_responses: DataFrame, max_pages: int = OFFICER_MAX_PAGES) -> DataFrame:
    """Officer names per company from landed pages, first-seen order, no repeats.

    Pages are walked from 0: a missing, failed or unreadable page stops the
    walk before it; a page with fewer than 100 items stops it after. Only
    the first ``max_pages`` pages are considered, so each company's list is
    bounded by ``max_pages * 100`` names.
    """
    latest = officer_responses.groupBy("company_number", "page").agg(
        F.max(F.struct("fetched_at", "response_id", "status", "body")).alias("r")
    )
    body = F.col("r.body")
    ok = (F.col("r.status") == 200) & is_json_object(body)
    items = F.coalesce(F.from_json(body, OFFICER_BODY)["items"], F.array().cast(OFFICER_BODY["items"].dataType))
    pages = latest.select(
        "company_number",
        F.struct(
            F.col("page").alias("page"),
            ok.alias("ok"),
            F.when(ok, F.size(items)).otherwise(F.lit(0)).alias("n"),
            F.when(ok, F.transform(items, lambda i: i["name"])).alias("names"),
        ).alias("p"),
    )
    present = officer_responses.select("company_number").distinct()
    walked = (
        pages.filter(F.col("p.page").between(0, max_pages - 1))
        .groupBy("company_number")
        .agg(F.array_sort(F.collect_list("p")).alias("pages"))
    )
    init = F.struct(F.lit(0).alias("expect"), F.lit(False).alias("done"))
    state = F.aggregate(
        F.col("pages"),
        init,
        lambda acc, p: F.when(
            acc["done"] | (p["page"] != acc["expect"]) | ~p["ok"],
            F.struct(acc["expect"].alias("expect"), F.lit(True).alias("done")),
        ).otherwise(
            F.struct((acc["expect"] + 1).alias("expect"), (p["n"] < OFFICER_PAGE_SIZE).alias("done"))
        ),
    )
    used = walked.select("company_number", "pages", state["expect"].alias("pages_read"))
    names = F.flatten(
        F.transform(F.filter(F.col("pages"), lambda p: p["page"] < F.col("pages_read")), lambda p: p["names"])
    )
    officers = F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))
    result = used.select("company_number", officers.alias("officers"), F.col("pages_read").cast("int"))
    return present.join(result, "company_number", "left").select(
        "company_number",
        F.coalesce("officers", F.array().cast(STRING_ARRAY)).alias("officers"),
        F.coalesce("pages_read", F.lit(0)).cast("int").alias("pages_read"),
    )


# --- ledger ------------------------------------------------------------------

OUTCOME_RANK = {"ok": 2, "not_found": 1, "error": 0}


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Per trimmed company ID: the latest outcome (ties: ok, then not_found, then error)."""
    rank = F.coalesce(*[F.when(F.col("outcome") == k, F.lit(v)) for k, v in OUTCOME_RANK.items()], F.lit(-1))
    best = F.max(F.struct("recorded_at", rank.alias("rank"), "outcome"))
    ids = ledger.select(strip_ws(F.col("company_id")).alias("id"), "recorded_at", "outcome")
    return ids.groupBy("id").agg(best.alias("b")).select("id", F.col("b.outcome").alias("last_outcome"))


def sync_candidates(fin: DataFrame, ledger: DataFrame, halves: list[tuple[int, str]]) -> DataFrame:
    """Recent filers whose ledger entry is not final (ok or not_found)."""
    ids = (
        fin.filter(halves_predicate(halves))
        .select(F.nullif(strip_ws(F.col("companies_house_registered_number")), F.lit("")).alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    status = ledger_status(ledger)
    j = ids.join(status, "id", "left")
    return j.filter(~F.coalesce(F.col("last_outcome").isin("ok", "not_found"), F.lit(False))).select(
        "id", "last_outcome"
    )


def metadata_rows(df: DataFrame, stamp, year: int, half: str, number: Column, officers: Column | None = None) -> DataFrame:
    """Rows in the added-metadata schema from a frame holding the profile fields."""
    values = {
        "companies_house_registered_number": number,
        "officers": officers if officers is not None else F.lit(None).cast(STRING_ARRAY),
        "last_updated": F.lit(stamp).cast("timestamp"),
        "year": F.lit(int(year)),
        "half": F.lit(half),
    }
    return df.select(*[(values[c] if c in values else F.col(c)).alias(c) for c in ADDED_METADATA_COLUMNS])
