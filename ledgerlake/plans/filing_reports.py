"""Reports over stored filings.

``dormant_filers``: per half-year, active companies whose latest filing
carries no amounts at all.

``figures_change``: per company, the filings of its two latest dates and how current
assets, net current assets and shareholder funds moved between them.

``filing_lateness``: per company (digits key), how many of its stored filings
arrived more than nine months after their balance-sheet date, the usual
deadline for private companies' accounts. The arrival date is the run that
brought the filing in (``run_code``: a day, or the first of the month for
monthly archives).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import iso_date
from ledgerlake.functions.ids import first_digits_key
from ledgerlake.operators.search import filing_date, keyed_filings, search_companies
from ledgerlake.plans import sql_parts as Q
from ledgerlake.schemas import AMOUNT_FIELDS
from ledgerlake.sources.tables import read_table

DEADLINE_MONTHS = 9


def run_date(run_code: F.Column) -> F.Column:
    """The day a run happened: YYYY-MM-DD as is, YYYY-MM as its first day."""
    return F.coalesce(iso_date(run_code), iso_date(F.concat(run_code, F.lit("-01"))))


def filing_lateness(spark: SparkSession, root: str, deadline_months: int = DEADLINE_MONTHS) -> DataFrame:
    """Per company: filings, dated filings, late filings, their share and the worst delay in days."""
    fin = read_table(spark, root, "financials").select(
        "seq",
        first_digits_key("companies_house_registered_number", "company_id").alias("company_id"),
        iso_date(F.col("balance_sheet_date")).alias("bsd"),
        run_date(F.col("run_code")).alias("arrived"),
    )
    fin = fin.dropDuplicates(["seq"])  # stored copies of a filing count once
    fin = fin.filter(F.col("company_id").isNotNull())
    dated = F.col("bsd").isNotNull() & F.col("arrived").isNotNull()
    late = dated & (F.col("arrived") > F.add_months(F.col("bsd"), deadline_months))
    per = fin.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(dated).alias("dated_filings"),
        F.count_if(late).alias("late_filings"),
        F.max(F.when(dated, F.datediff("arrived", "bsd"))).alias("max_days_to_file"),
    )
    return per.select(
        "company_id",
        "filings",
        "dated_filings",
        "late_filings",
        F.when(F.col("dated_filings") > 0, F.col("late_filings") / F.col("dated_filings")).alias("late_share"),
        "max_days_to_file",
    )


_RUN_DATE = (
    "coalesce(" + Q.iso_date("run_code") + ", " + Q.iso_date("run_code || '-01'") + ")"
)

FILING_LATENESS_SQL = (
    "WITH f AS (SELECT coalesce(" + Q.digits_key("companies_house_registered_number") + ", "
    + Q.digits_key("company_id") + ") AS company_id, " + Q.iso_date("balance_sheet_date") + " AS bsd, "
    + _RUN_DATE + " AS arrived FROM financials QUALIFY row_number() OVER (PARTITION BY seq) = 1), "
    "g AS (SELECT company_id, count(*) AS filings, "
    "count(*) FILTER (WHERE bsd IS NOT NULL AND arrived IS NOT NULL) AS dated_filings, "
    "count(*) FILTER (WHERE bsd IS NOT NULL AND arrived IS NOT NULL AND arrived > bsd + INTERVAL 9 MONTH) AS late_filings, "
    "max(CASE WHEN bsd IS NOT NULL AND arrived IS NOT NULL THEN (arrived - bsd)::INT END) AS max_days_to_file "
    "FROM f WHERE company_id IS NOT NULL GROUP BY company_id) "
    "SELECT company_id, filings, dated_filings, late_filings, "
    "CASE WHEN dated_filings > 0 THEN late_filings / dated_filings END AS late_share, max_days_to_file FROM g"
)


def figures_change(spark: SparkSession, root: str) -> DataFrame:
    """Per company: the filings of its two latest dates and the change in key figures.

    Of several filings for one date, such as an amendment and its original,
    the last to arrive counts, so a period is never compared with itself.
    They are reduced to one before companies' rows come together.
    """
    keyed = keyed_filings(read_table(spark, root, "financials"))
    figures = ["current_assets", "net_current_assets_liabilities", "shareholder_funds"]
    dated = keyed.select("key", "seq", filing_date(keyed).alias("filing_date"), *figures)
    last = dated.groupBy("key", "filing_date").agg(F.max(F.struct("seq", "filing_date", *figures)).alias("row"))
    w = Window.partitionBy("key").orderBy(F.col("filing_date").desc_nulls_last())
    top = last.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 2)
    per = top.groupBy("key").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("row"))).alias("l"), F.max(F.when(F.col("_rank") == 2, F.col("row"))).alias("p")
    )
    out = [
        F.col("key").alias("company_id"),
        F.col("l.seq").alias("latest_seq"),
        F.col("p.seq").alias("previous_seq"),
        F.col("l.filing_date").alias("latest_date"),
        F.col("p.filing_date").alias("previous_date"),
    ]
    for f in figures:
        latest, previous = F.col(f"l.{f}"), F.col(f"p.{f}")
        out += [latest.alias(f), previous.alias(f"previous_{f}"), (latest - previous).alias(f"{f}_change")]
    return per.select(*out)


FIGURES_CHANGE_SQL = (
    "WITH " + Q.keyed_financials_cte() + ", "
    "d AS (SELECT *, row_number() OVER (PARTITION BY key, _fdate ORDER BY seq DESC) AS arrival FROM fk), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY _fdate DESC NULLS LAST) AS dr FROM d WHERE arrival = 1) "
    "SELECT l.key AS company_id, l.seq AS latest_seq, p.seq AS previous_seq, l._fdate AS latest_date, "
    "p._fdate AS previous_date, "
    + ", ".join(
        f"l.{f} AS {f}, p.{f} AS previous_{f}, l.{f} - p.{f} AS {f}_change"
        for f in ["current_assets", "net_current_assets_liabilities", "shareholder_funds"]
    )
    + " FROM r l LEFT JOIN r p ON p.key = l.key AND p.dr = 2 WHERE l.dr = 1"
)


def dormant_filers(spark: SparkSession, root: str) -> DataFrame:
    """Per half-year of the latest filing: active companies, and those whose latest filing has no amounts.

    Active means the newest metadata status reads 'active' in any case. A
    filing "has no amounts" when all ten balance-sheet amounts are null.
    """
    fin, meta = read_table(spark, root, "financials"), read_table(spark, root, "company_meta")
    rows = search_companies(fin, meta, None, ["company_id", "company_status", "year", "half", *AMOUNT_FIELDS])
    active = rows.filter(F.lower(F.col("company_status")) == "active")
    empty = F.coalesce(*[F.col(c) for c in AMOUNT_FIELDS]).isNull()
    return active.groupBy("year", "half").agg(
        F.count(F.lit(1)).alias("active_companies"), F.count_if(empty).alias("without_amounts")
    )


DORMANT_FILERS_SQL = (
    Q.search_cte(latest=True)
    + "\nSELECT year, half, count(*) AS active_companies, count(*) FILTER (WHERE coalesce("
    "tangible_fixed_assets, debtors, cash_bank_in_hand, current_assets, creditors_due_within_one_year, "
    "net_current_assets_liabilities, total_assets_less_current_liabilities, "
    "net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, shareholder_funds) IS NULL) "
    "AS without_amounts FROM s WHERE lower(company_status) = 'active' GROUP BY year, half"
)
