"""Jobs over landed archives and their documents.

Each takes ``(spark, tables_root)`` plus keyword parameters. Jobs that need
facts parse the documents once per run with ``parse_documents``; the SQL
constants state the results of the jobs that work on names alone.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import clean_amount as clean_amount_col
from ledgerlake.functions.amounts import value_kind
from ledgerlake.operators import facts as X
from ledgerlake.operators import figures, taxonomy
from ledgerlake.schemas import concept_map
from ledgerlake.sources import documents as D
from ledgerlake.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ixbrl_docs")


def ingestible_docs(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    return docs.filter(D.is_ingestible(F.col("member")))


def parsed_ingestible(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ingestible documents, one row per distinct seq."""
    docs = ingestible_docs(spark, root).select("seq", "archive", "member", "run_code", "landed_at", "content")
    return X.parse_documents(docs).dropDuplicates(["seq"])


def expand_archives(spark: SparkSession, root: str) -> DataFrame:
    """Ingestible documents in landed archives, once each, with their nesting."""
    return D.expand_archives(_docs(spark, root))


EXPAND_ARCHIVES_SQL = """
SELECT DISTINCT seq, archive, member, run_code,
  string_split(member, '::')[-1] AS doc_name,
  CASE WHEN len(string_split(member, '::')) > 1
       THEN array_to_string(string_split(member, '::')[1:len(string_split(member, '::')) - 1], '::') END AS inner,
  octet_length(content)::BIGINT AS size
FROM ixbrl_docs
WHERE regexp_matches(lower(string_split(member, '::')[-1]), '\\.(html|xhtml|htm)$')
"""


def select_bundle_month(spark: SparkSession, root: str, year: int = 2009, month: int = 3) -> DataFrame:
    """Documents of one month's inner daily archives inside a yearly bundle."""
    rows = D.select_bundle_month(_docs(spark, root), year, month)
    return rows.select("seq", "member", "run_code", "zip_url").dropDuplicates(["seq"])


SELECT_BUNDLE_MONTH_SQL = """
SELECT DISTINCT seq, member,
  regexp_extract(string_split(member, '::')[1], '^Accounts_Bulk_Data-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.zip$', 1) AS run_code,
  archive || '::' || string_split(member, '::')[1] AS zip_url
FROM ixbrl_docs
WHERE archive = 'Accounts_Monthly_Data-JanuaryToDecember2009.zip'
  AND regexp_full_match(string_split(member, '::')[1], 'Accounts_Bulk_Data-2009-03-[0-9]{2}\\.zip')
  AND regexp_matches(lower(string_split(member, '::')[-1]), '\\.(html|xhtml|htm)$')
"""


def select_daily_archive(spark: SparkSession, root: str, run_date: str = "2025-06-09") -> DataFrame:
    """The daily archive a run on ``run_date`` ingests."""
    return D.select_daily_archive(read_table(spark, root, "archive_files"), run_date)


SELECT_DAILY_ARCHIVE_SQL = """
WITH c AS (
  SELECT name, min(path) AS path, regexp_extract(name, '^Accounts_Bulk_Data-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.zip$', 1) AS run_code
  FROM archive_files
  WHERE regexp_full_match(name, 'Accounts_Bulk_Data-[0-9]{4}-[0-9]{2}-[0-9]{2}\\.zip')
  GROUP BY name)
SELECT name, path, run_code FROM c
WHERE try_cast(run_code AS DATE) BETWEEN DATE '2025-06-05' AND DATE '2025-06-09'
ORDER BY run_code DESC LIMIT 1
"""


def select_monthly_archive(spark: SparkSession, root: str, year: int = 2024, month: int = 10) -> DataFrame:
    """The archive a bulk run for one month reads."""
    return D.select_monthly_archive(read_table(spark, root, "archive_files"), year, month)


SELECT_MONTHLY_ARCHIVE_SQL = """
SELECT name, path, '2024-10' AS run_code, choice = 2 AS is_bundle FROM (
  SELECT name, path,
    CASE WHEN name = 'Accounts_Monthly_Data-October2024.zip' AND NOT contains(path, '/archive/') THEN 0
         WHEN name = 'Accounts_Monthly_Data-October2024.zip' THEN 1 END AS choice
  FROM archive_files) WHERE choice IS NOT NULL
ORDER BY choice, path LIMIT 1
"""


def select_snapshot(spark: SparkSession, root: str, today: str = "2025-04-15") -> DataFrame:
    """The register snapshot file to use on ``today``."""
    return D.select_snapshot(read_table(spark, root, "archive_files"), today)


SELECT_SNAPSHOT_SQL = """
SELECT name, path, snapshot_month FROM (
  SELECT name, path,
    CASE name WHEN 'BasicCompanyDataAsOneFile-2025-04-01.zip' THEN 0
              WHEN 'BasicCompanyDataAsOneFile-2025-03-01.zip' THEN 1 END AS choice,
    CASE name WHEN 'BasicCompanyDataAsOneFile-2025-04-01.zip' THEN DATE '2025-04-01'
              WHEN 'BasicCompanyDataAsOneFile-2025-03-01.zip' THEN DATE '2025-03-01' END AS snapshot_month
  FROM archive_files) WHERE choice IS NOT NULL
ORDER BY choice, path LIMIT 1
"""


def extract_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every tagged fact of every ingestible document, in document order."""
    return X.extract_facts(parsed_ingestible(spark, root))


def figures_by_year(spark: SparkSession, root: str) -> DataFrame:
    """This year's and last year's amounts of every ingestible document, with sign and scale applied."""
    docs = ingestible_docs(spark, root).select("seq", "content")
    return figures.figures_by_year(X.parse_documents(docs))


def restated_figures(spark: SparkSession, root: str) -> DataFrame:
    """Last year's figures that companies changed after filing them."""
    return figures.restated_figures(figures_by_year(spark, root))


def first_fact(spark: SparkSession, root: str) -> DataFrame:
    """One value per document and concept."""
    return X.first_fact(X.extract_facts(parsed_ingestible(spark, root)))


def resolve_concepts(spark: SparkSession, root: str, overrides: dict[str, list[str]] | None = None) -> DataFrame:
    """Per document and field, the first candidate concept present."""
    first = X.first_fact(X.extract_facts(parsed_ingestible(spark, root)))
    return X.resolve_concepts(first, X.concept_map_frame(spark, overrides))


def resolve_concepts_skip_blank(
    spark: SparkSession, root: str, overrides: dict[str, list[str]] | None = None
) -> DataFrame:
    """Per document and field, the first candidate concept with a usable value."""
    first = X.first_fact(X.extract_facts(parsed_ingestible(spark, root)))
    return X.resolve_concepts_skip_blank(first, X.concept_map_frame(spark, overrides))


# Filing rows as a report: provenance first, then the extracted fields, the
# always-null columns, the error and the half-year.
BUILD_FILINGS_COLUMNS = [
    "seq", "run_code", "zip_url", "file_type", "company_id", "companies_house_registered_number",
    "entity_current_legal_name", "balance_sheet_date", "period_start", "period_end",
    "tangible_fixed_assets", "debtors", "cash_bank_in_hand", "current_assets", "creditors_due_within_one_year",
    "net_current_assets_liabilities", "total_assets_less_current_liabilities",
    "net_assets_liabilities_including_pension_asset_liability", "called_up_share_capital", "shareholder_funds",
    "date", "taxonomy", "company_dormant", "average_number_employees_during_period",
    "creditors_due_after_one_year", "profit_loss_account_reserve", "error", "year", "half",
]


def build_filings(spark: SparkSession, root: str) -> DataFrame:
    """One filing row per ingestible document, routed with its landing date as fallback."""
    docs = ingestible_docs(spark, root).select("seq", "archive", "member", "run_code", "landed_at", "content")
    return X.build_filings(X.parse_documents(docs)).select(*BUILD_FILINGS_COLUMNS)


def capture_errors(spark: SparkSession, root: str) -> DataFrame:
    """Filing rows of the documents that could not be parsed, with the error text."""
    rows = build_filings(spark, root)
    return rows.filter(F.col("error").isNotNull()).select("seq", "run_code", "zip_url", "file_type", "error", "year", "half")


def classify_values(spark: SparkSession, root: str) -> DataFrame:
    """Numeric or text label of every fact value, as the profiler reads it."""
    facts = extract_facts(spark, root)
    return facts.select("seq", "pos", value_kind(F.col("text_joined")).alias("kind"))


def clean_amount(spark: SparkSession, root: str) -> DataFrame:
    """Amount read from every numeric fact."""
    facts = extract_facts(spark, root).filter(F.col("element") == "nonFraction")
    return facts.select("seq", "pos", "text", clean_amount_col(F.col("text")).alias("amount"))


def _profiled_docs(spark: SparkSession, root: str, archive: str | None) -> DataFrame:
    docs = _docs(spark, root).filter(D.is_profiled(F.col("member")))
    if archive is not None:
        docs = docs.filter(F.col("archive") == archive)
    return docs.select("seq", "content")


def _profile(parsed: DataFrame) -> DataFrame:
    return X.concept_profile(X.concept_occurrences(parsed.dropDuplicates(["seq"])))


def concept_profile(spark: SparkSession, root: str) -> DataFrame:
    """Concept usage across the top-level documents of every archive."""
    return _profile(X.parse_documents(_profiled_docs(spark, root, None)))


def write_profile_reports(profile: DataFrame, out_dir: str, top_n: int = 30) -> dict[str, str]:
    """Write the profile as reports: CSV by count (descending), TSV in first-seen order, top ``top_n``.

    Samples have newlines replaced already; CSV quotes are doubled. Each
    report is one file of one row per concept (the taxonomy bounds it).
    """
    paths = {
        "by_count_csv": f"{out_dir}/concepts_by_count",
        "first_seen_tsv": f"{out_dir}/concepts_first_seen",
        "top_csv": f"{out_dir}/top_concepts",
    }
    ordered = profile.orderBy(F.col("count").desc(), F.col("first_seen").asc()).coalesce(1)
    ordered.write.option("header", True).option("quote", '"').option("escape", '"').csv(paths["by_count_csv"])
    profile.orderBy("first_seen").coalesce(1).write.option("header", True).option("sep", "\t").csv(
        paths["first_seen_tsv"]
    )
    X.top_concepts(profile, top_n).coalesce(1).write.option("header", True).option("escape", '"').csv(paths["top_csv"])
    return paths


def concept_profile_report(
    spark: SparkSession, root: str, archive: str = "Accounts_Monthly_Data-July2024.zip"
) -> DataFrame:
    """Concept usage in one archive's top-level documents; also writes the three reports."""
    from ledgerlake.session import new_work_dir

    profile = _profile(X.parse_documents(_profiled_docs(spark, root, archive)))
    staged = new_work_dir(spark, "concept-profile")
    profile.write.parquet(f"{staged}/profile")
    profile = spark.read.parquet(f"{staged}/profile")
    write_profile_reports(profile, staged)
    return profile


def concept_profile_sample(
    spark: SparkSession, root: str, archive: str = "Accounts_Monthly_Data-July2024.zip", limit: int = 300
) -> DataFrame:
    """Concept usage in the first ``limit`` documents (by arrival) of one archive."""
    docs = _profiled_docs(spark, root, archive)
    first_seqs = docs.select("seq").distinct().orderBy("seq").limit(limit)
    chosen = docs.join(first_seqs, "seq", "left_semi")
    return _profile(X.parse_documents(chosen))


def top_concepts(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The most used concepts across all profiled documents."""
    return X.top_concepts(concept_profile(spark, root), n)


def field_coverage(spark: SparkSession, root: str, overrides: dict[str, list[str]] | None = None) -> DataFrame:
    """Per target field, how many documents each candidate concept filled, and how many had none."""
    parsed = parsed_ingestible(spark, root)
    resolved = X.resolve_fields(parsed.select("seq", "facts"), overrides)
    fields = list(concept_map(overrides))
    per_field = resolved.select(
        "seq",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"_f_{f}.concept").alias("concept"),
                        F.col(f"_f_{f}.text").alias("text"),
                    )
                    for f in fields
                ]
            )
        ).alias("x"),
    ).select("seq", "x.field", "x.concept", "x.text")
    counted = per_field.groupBy("field", "concept").agg(
        F.count_distinct("seq").alias("documents"),
        F.count_distinct(F.when(F.col("concept").isNotNull() & (F.col("text") == ""), F.col("seq"))).alias("blank"),
    )
    # Every field gets its "no candidate present" row, with zero documents when all had one.
    zero = spark.createDataFrame(
        [(f, None, 0, 0) for f in fields], "field string, concept string, documents bigint, blank bigint"
    )
    return counted.unionByName(zero).groupBy("field", "concept").agg(
        F.sum("documents").cast("long").alias("documents"), F.sum("blank").cast("long").alias("blank")
    )


def archive_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed archive: rows, documents, ingestible ones, with facts, with a company number."""
    docs = _docs(spark, root)
    raw = docs.groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("documents"),
        F.count_distinct("run_code").alias("run_codes"),
    )
    parsed = parsed_ingestible(spark, root).select(
        "seq", "archive", "facts", F.exists("facts", lambda f: f["concept"].isNotNull()).alias("has_facts")
    )
    resolved = X.resolve_fields(parsed, only=["company_id"]).select(
        "seq",
        "archive",
        "has_facts",
        (F.coalesce(F.col("_f_company_id.text"), F.lit("")) != "").alias("has_id"),
    )
    per_archive = resolved.groupBy("archive").agg(
        F.count(F.lit(1)).alias("ingestible"),
        F.count_if(F.coalesce(F.col("has_facts"), F.lit(False))).alias("with_facts"),
        F.count_if("has_id").alias("with_id"),
    )
    joined = raw.join(per_archive, "archive", "left")
    return joined.select(
        "archive",
        "rows",
        "documents",
        F.coalesce("ingestible", F.lit(0)).cast("long").alias("ingestible"),
        F.coalesce("with_facts", F.lit(0)).cast("long").alias("with_facts"),
        F.coalesce("with_id", F.lit(0)).cast("long").alias("with_id"),
        "run_codes",
    )


def taxonomy_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts taxonomies the ingestible documents use, and how much of each the concept map covers."""
    return taxonomy.coverage(ingestible_docs(spark, root), concept_map())
