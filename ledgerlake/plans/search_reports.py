"""Search jobs over a tables folder, each with the SQL that states its result.

Every job takes ``(spark, tables_root)`` plus keyword parameters with
defaults, reads the stored ``financials`` and ``company_meta`` tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.ids import first_digits_key
from ledgerlake.operators import search as S
from ledgerlake.plans import sql_parts as Q
from ledgerlake.schemas import TABLE_SCHEMAS
from ledgerlake.sources.tables import read_table


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "financials"), read_table(spark, root, "company_meta")


def search_companies(
    spark: SparkSession, root: str, criteria: S.SearchCriteria | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Latest filing per company joined to its newest metadata, filtered."""
    fin, meta = _tables(spark, root)
    return S.search_companies(fin, meta, criteria, columns)


SEARCH_COMPANIES_SQL = Q.search_cte(latest=True) + "\nSELECT * FROM s"


def search_all_filings(
    spark: SparkSession, root: str, criteria: S.SearchCriteria | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Every keyed filing joined to its company's newest metadata, filtered."""
    fin, meta = _tables(spark, root)
    return S.search_all_filings(fin, meta, criteria, columns)


SEARCH_ALL_FILINGS_SQL = Q.search_cte(latest=False) + "\nSELECT * FROM s"

MANUFACTURER_CRITERIA = S.SearchCriteria(
    status="active", section="C", numeric=[S.NumericBound("current_assets", minimum=100000.0)]
)


def active_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """Active companies in manufacturing (section C) whose latest filing shows
    at least 100,000 of current assets."""
    cols = ["company_id", "entity_current_legal_name", "current_assets", "seq", "balance_sheet_date"]
    rows = search_companies(spark, root, MANUFACTURER_CRITERIA, cols)
    return rows.select(*cols)


ACTIVE_MANUFACTURERS_SQL = (
    Q.search_cte(latest=True)
    + "\nSELECT company_id, entity_current_legal_name, current_assets, seq, balance_sheet_date FROM s "
    + "WHERE company_status = 'active' AND "
    + Q.any_section("sic_codes", "C")
    + " AND current_assets IS NOT NULL AND NOT isnan(current_assets) AND current_assets >= 100000"
)


def latest_filing(spark: SparkSession, root: str) -> DataFrame:
    """Each company's latest filing, keyed by the digits key."""
    return S.latest_filing(read_table(spark, root, "financials"))


LATEST_FILING_SQL = (
    "WITH "
    + Q.keyed_financials_cte()
    + ",\n"
    + Q.latest_filing_cte()
    + "\nSELECT * EXCLUDE (_fdate) FROM fl"
)


def unique_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The newest metadata row per company key."""
    return S.unique_metadata(S.conform_metadata(read_table(spark, root, "company_meta")))


UNIQUE_METADATA_SQL = "WITH " + Q.conformed_metadata_cte() + ",\n" + Q.unique_metadata_cte() + "\nSELECT * FROM mu"


def conform_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata from all writers in one schema with a digits key."""
    return S.conform_metadata(read_table(spark, root, "company_meta"))


CONFORM_METADATA_SQL = "WITH " + Q.conformed_metadata_cte() + "\nSELECT * FROM mc"


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Choices for the category and status filters."""
    return S.facet_values(read_table(spark, root, "company_meta"))


FACET_VALUES_SQL = (
    "WITH "
    + Q.conformed_metadata_cte()
    + ",\n"
    + Q.unique_metadata_cte()
    + ",\nv AS (SELECT DISTINCT 'company_type' AS facet, company_type AS value FROM mu WHERE company_type IS NOT NULL "
    + "UNION SELECT DISTINCT 'company_status', company_status FROM mu WHERE company_status IS NOT NULL)\n"
    + "SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY value))::INT AS rank FROM v"
)


def filter_name(spark: SparkSession, root: str, q: str = "logistics") -> DataFrame:
    """Companies whose metadata name contains ``q``, ignoring case, literally."""
    cols = ["company_id", "entity_current_legal_name"]
    rows = search_companies(spark, root, S.SearchCriteria(name=q), cols)
    return rows.select(*cols)


FILTER_NAME_SQL = (
    Q.search_cte()
    + "\nSELECT company_id, entity_current_legal_name FROM s WHERE contains(lower(entity_current_legal_name), 'logistics')"
)


def filter_id(spark: SparkSession, root: str, q: str = "No. 04512345") -> DataFrame:
    """The company whose key equals the digits of ``q``."""
    cols = ["company_id", "seq"]
    rows = search_companies(spark, root, S.SearchCriteria(company_id=q), cols)
    return rows.select(*cols)


FILTER_ID_SQL = Q.search_cte() + "\nSELECT company_id, seq FROM s WHERE company_id = '4512345'"


def filter_sic(spark: SparkSession, root: str, q: str = "62020, 64209;01110") -> DataFrame:
    """Companies having any of the SIC codes in ``q`` (leading digits compared)."""
    cols = ["company_id", "sic_codes"]
    rows = search_companies(spark, root, S.SearchCriteria(sic=q), cols)
    return rows.select(*cols)


FILTER_SIC_SQL = (
    Q.search_cte()
    + "\nSELECT company_id, sic_codes FROM s WHERE coalesce(len(list_filter(sic_codes, lambda c: "
    + Q.sic_digits("c")
    + " IN ('62020', '64209', '01110'))) > 0, false)"
)


def filter_category_status(
    spark: SparkSession, root: str, category: str | None = "Private Limited Company", status: str | None = "Active"
) -> DataFrame:
    """Exact, case-sensitive match on category and status."""
    cols = ["company_id", "company_type", "company_status"]
    rows = search_companies(spark, root, S.SearchCriteria(category=category, status=status), cols)
    return rows.select(*cols)


FILTER_CATEGORY_STATUS_SQL = (
    Q.search_cte()
    + "\nSELECT company_id, company_type, company_status FROM s "
    + "WHERE company_type = 'Private Limited Company' AND company_status = 'Active'"
)


def filter_incorporated(
    spark: SparkSession, root: str, date_from: str | None = "1990-01-01", date_to: str | None = "2010-12-31"
) -> DataFrame:
    """Incorporation date within an inclusive range; malformed bounds ignored."""
    cols = ["company_id", "incorporation_date"]
    rows = search_companies(spark, root, S.SearchCriteria(incorporated_from=date_from, incorporated_to=date_to), cols)
    return rows.select(*cols)


FILTER_INCORPORATED_SQL = (
    Q.search_cte()
    + "\nSELECT company_id, incorporation_date FROM s "
    + "WHERE incorporation_date >= DATE '1990-01-01' AND incorporation_date <= DATE '2010-12-31'"
)


def filter_section(spark: SparkSession, root: str, letter: str = "J") -> DataFrame:
    """Companies with any SIC code in the industry section ``letter``."""
    cols = ["company_id", "sic_codes"]
    rows = search_companies(spark, root, S.SearchCriteria(section=letter), cols)
    return rows.select(*cols)


FILTER_SECTION_SQL = Q.search_cte() + "\nSELECT company_id, sic_codes FROM s WHERE " + Q.any_section("sic_codes", "J")


def filter_numeric(
    spark: SparkSession, root: str, column: str = "net_current_assets_liabilities", minimum: float | None = 0.0,
    maximum: float | None = 50000.0,
) -> DataFrame:
    """Inclusive bounds on one figure of the latest filing; missing values fail.

    A column that the table lacks sets no bound: all companies come, with a null value.
    """
    if column not in TABLE_SCHEMAS["financials"].fieldNames():
        return search_companies(spark, root, None, ["company_id"]).select("company_id", F.lit(None).cast("double").alias("value"))
    crit = S.SearchCriteria(numeric=[S.NumericBound(column, minimum, maximum)])
    rows = search_companies(spark, root, crit, ["company_id", column])
    return rows.select("company_id", F.col(column).cast("double").alias("value"))


FILTER_NUMERIC_SQL = (
    Q.search_cte()
    + "\nSELECT company_id, net_current_assets_liabilities AS value FROM s "
    + "WHERE net_current_assets_liabilities IS NOT NULL AND NOT isnan(net_current_assets_liabilities) "
    + "AND net_current_assets_liabilities >= 0 AND net_current_assets_liabilities <= 50000"
)


def page_results(spark: SparkSession, root: str, requests: int = 2, criteria: S.SearchCriteria | None = None) -> DataFrame:
    """One page view of search results: the first 50 per request, in a stable order."""
    return S.page_results(search_companies(spark, root, criteria, ["company_id", "seq"]), requests)


PAGE_RESULTS_SQL = (
    Q.search_cte()
    + "\nSELECT * FROM (SELECT (row_number() OVER (ORDER BY company_id, seq))::INT AS position, "
    + "company_id, seq FROM s) WHERE position <= 100"
)


def company_filing_history(spark: SparkSession, root: str, q: str = "04512345") -> DataFrame:
    """Every stored filing of one company, found by any spelling of its number."""
    cols = [
        "company_id", "company_status", "seq", "run_code", "balance_sheet_date", "period_end", "current_assets",
        "shareholder_funds", "year", "half",
    ]
    rows = search_all_filings(spark, root, S.SearchCriteria(company_id=q), cols)
    return rows.select(*cols)


COMPANY_FILING_HISTORY_SQL = (
    Q.search_cte(latest=False)
    + "\nSELECT company_id, company_status, seq, run_code, balance_sheet_date, period_end, current_assets, "
    + "shareholder_funds, year, half FROM s WHERE company_id = '4512345'"
)


def digits_key(spark: SparkSession, root: str) -> DataFrame:
    """The search key of every stored filing."""
    fin = read_table(spark, root, "financials")
    return fin.select(
        "seq",
        "companies_house_registered_number",
        "company_id",
        first_digits_key("companies_house_registered_number", "company_id").alias("key"),
    )


DIGITS_KEY_SQL = (
    "SELECT seq, companies_house_registered_number, company_id, coalesce("
    + Q.digits_key("companies_house_registered_number")
    + ", "
    + Q.digits_key("company_id")
    + ") AS key FROM financials"
)


def _number_text(c: F.Column) -> F.Column:
    """A double as its shortest round-trip decimal text, e.g. 1234.5 or 10000000.0."""
    plain = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(c.isNull(), F.lit(None)).when(plain.isNotNull(), plain).otherwise(c.cast("string"))


def search_rows_as_text(rows: DataFrame) -> DataFrame:
    """Search rows with every column rendered as CSV text (lists as JSON)."""
    out = []
    for field in rows.schema.fields:
        c = F.col(field.name)
        t = field.dataType.simpleString()
        if t.startswith("array"):
            v = F.to_json(c)
        elif t in ("double", "float"):
            v = _number_text(c)
        elif t == "date":
            v = F.date_format(c, "yyyy-MM-dd")
        else:
            v = c.cast("string")
        out.append(v.alias(field.name))
    return rows.select(*out)


def write_search_csv(rows: DataFrame, path: str) -> None:
    """Write search rows as one CSV file with a header.

    Fields with commas, quotes or newlines are quoted with quotes doubled;
    nulls are empty fields. One file means one writing task; the rows are a
    search result, one per matching company at most.
    """
    (
        search_rows_as_text(rows)
        .orderBy("company_id", "seq")
        .coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


EXPORT_COLUMNS = [
    "company_id", "entity_current_legal_name", "company_type", "company_status", "incorporation_date",
    "sic_codes", "filed_name", "balance_sheet_date", "current_assets", "seq",
]


def export_search_csv(spark: SparkSession, root: str, criteria: S.SearchCriteria | None = None) -> DataFrame:
    """Export a search to one CSV file and read the listed columns back as text."""
    from ledgerlake.session import new_work_dir

    crit = criteria if criteria is not None else MANUFACTURER_CRITERIA
    path = new_work_dir(spark, "search-export")
    write_search_csv(search_companies(spark, root, crit), path)
    back = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # An empty field reads back as null; as file text it is the empty string.
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS])


def section_figures_by_half(spark: SparkSession, root: str) -> DataFrame:
    """Per half-year of the latest filing and industry section: companies and current assets.

    A company counts once in each section its SIC codes fall in. The median
    is approximate (a bounded-memory quantile sketch per group), since a
    section can hold a large share of all companies; counts and totals are
    exact.
    """
    from ledgerlake.functions.sic import section_label, sic_section

    rows = search_companies(spark, root, None, ["company_id", "sic_codes", "current_assets", "year", "half"])
    sections = F.array_distinct(F.filter(F.transform("sic_codes", sic_section), lambda s: s.isNotNull()))
    exploded = rows.select("company_id", "current_assets", "year", "half", F.explode(sections).alias("section"))
    return exploded.groupBy("year", "half", "section", section_label(F.col("section")).alias("section_label")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("current_assets").alias("with_current_assets"),
        F.sum("current_assets").alias("total_current_assets"),
        F.percentile_approx("current_assets", 0.5, 10000).alias("median_current_assets"),
    )


EXPORT_SEARCH_CSV_SQL = (
    Q.search_cte(latest=True)
    + "\nSELECT coalesce(company_id, '') AS company_id, coalesce(entity_current_legal_name, '') AS entity_current_legal_name, "
    "coalesce(company_type, '') AS company_type, coalesce(company_status, '') AS company_status, "
    "coalesce(strftime(incorporation_date, '%Y-%m-%d'), '') AS incorporation_date, "
    "coalesce(to_json(sic_codes)::VARCHAR, '') AS sic_codes, coalesce(filed_name, '') AS filed_name, "
    "coalesce(balance_sheet_date, '') AS balance_sheet_date, coalesce(current_assets::VARCHAR, '') AS current_assets, "
    "coalesce(seq::VARCHAR, '') AS seq FROM s WHERE company_status = 'active' AND "
    + Q.any_section("sic_codes", "C")
    + " AND current_assets IS NOT NULL AND NOT isnan(current_assets) AND current_assets >= 100000"
)
