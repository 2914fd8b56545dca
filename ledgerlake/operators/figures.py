"""Amounts as accounts state them: for this year and for the year before.

A filing prints last year's figures beside this year's. Kept apart, they show
whether a company later changed what it had filed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import clean_amount
from ledgerlake.functions.dates import normalize_date
from ledgerlake.functions.ids import register_number
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.facts import concept_map_frame, resolve_fields
from ledgerlake.schemas import AMOUNT_FIELDS

YEARS = {"cy": "this_year", "py": "last_year"}
"""Contexts of an amount, and the column each fills."""


def stated_amount(fact: Column) -> Column:
    """A fact's amount with its scale (a power of ten) and sign applied; null if unreadable."""
    scale = strip_ws(fact["scale"])
    power = F.coalesce(F.when(scale.rlike("^[+-]?[0-9]+$"), scale.try_cast("int")), F.lit(0))
    amount = clean_amount(fact["text"])
    scaled = F.when(power < 0, amount / F.pow(F.lit(10.0), -power)).otherwise(amount * F.pow(F.lit(10.0), power))
    return F.when(fact["sign"] == "-", -scaled).otherwise(scaled)


def figures_by_year(parsed: DataFrame, cmap: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document and amount field, with this year's and last year's amount.

    Of a field's candidate concepts the first with a readable amount for that
    year counts, and its first such fact. Facts that a truncated document cuts
    off don't count. Repeated documents give the same rows once.
    """
    whole = F.filter("facts", lambda f: ~f["cut"])
    stated = F.filter(whole, lambda f: (f["element"] == "nonFraction") & f["context_ref"].isin(*YEARS))
    documents = resolve_fields(parsed.select("seq", whole.alias("facts"), stated.alias("stated")), cmap, only=["company_id", "balance_sheet_date", "period_end"])
    facts = documents.select(
        "seq",
        F.col("_f_company_id.text").alias("registered"),
        F.coalesce(normalize_date(F.col("_f_balance_sheet_date.text")), normalize_date(F.col("_f_period_end.text"))).alias("filing_date"),
        F.explode("stated").alias("fact"),
    )
    facts = facts.select("*", F.col("fact.concept").alias("concept"), stated_amount(F.col("fact")).alias("amount")).filter("amount is not null")
    candidates = concept_map_frame(parsed.sparkSession, cmap).filter(F.col("field").isin(AMOUNT_FIELDS))
    found = facts.join(F.broadcast(candidates), "concept")
    choice = F.struct("priority", F.col("fact.pos").alias("pos"), "amount")
    best = found.groupBy("seq", "field").agg(
        F.max("registered").alias("companies_house_registered_number"),
        F.max("filing_date").alias("filing_date"),
        *(F.min(F.when(F.col("fact.context_ref") == context, choice)).alias(column) for context, column in YEARS.items()),
    )
    return best.select("seq", "field", "companies_house_registered_number", "filing_date", *(F.col(f"{column}.amount").alias(column) for column in YEARS.values()))


def restated_figures(figures: DataFrame) -> DataFrame:
    """Last year's amounts that differ from what the company filed a year earlier.

    ``figures`` is the result of ``figures_by_year``. Filings are first reduced
    to one per company and date, and earlier ones to one per month, so the join
    by company and month stays small for any company. A difference under 1 is
    rounding.
    """
    rows = figures.withColumn("company_number", register_number("companies_house_registered_number")).filter("company_number is not null and filing_date is not null")
    stated = F.map_from_entries(F.collect_list(F.struct("field", F.struct(*YEARS.values()))))
    filings = rows.groupBy("company_number", "filing_date", "seq").agg(stated.alias("stated"))
    filings = filings.groupBy("company_number", "filing_date").agg(F.max_by(F.struct("seq", "stated"), "seq").alias("filing"))
    filings = filings.withColumn("month", F.year("filing_date") * 12 + F.month("filing_date"))
    earlier = filings.groupBy("company_number", F.col("month") + 12).agg(F.max_by("filing", "filing_date").alias("earlier")).toDF("company_number", "month", "earlier")
    pairs = filings.join(earlier, ["company_number", "month"]).select("company_number", "filing_date", "filing.seq", F.col("earlier.seq").alias("earlier_seq"), "earlier", F.explode("filing.stated").alias("field", "newer"))
    filed, restated = F.try_element_at("earlier.stated", F.col("field"))["this_year"], F.col("newer.last_year")
    changed = pairs.select("company_number", "filing_date", "field", "seq", "earlier_seq", filed.alias("filed"), restated.alias("restated"), (restated - filed).alias("change"))
    return changed.filter(F.abs("change") >= 1)
