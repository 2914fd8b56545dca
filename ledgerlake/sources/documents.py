"""Landed archive listings and the documents inside them.

Archives are listed in ``archive_files`` and their members, one row per
document with its bytes, in ``ixbrl_docs``. Member paths join nesting levels
with ``::``. Selection works on names only, so no document bytes are read
for archives or members that are not wanted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import MONTH_NAMES

DAILY_NAME = "^Accounts_Bulk_Data-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.zip$"
BUNDLE_NAME = "^Accounts_Monthly_Data-JanuaryToDecember([0-9]{4})\\.zip$"
# Years published only as a yearly bundle of daily archives.
BUNDLE_YEARS = (2008, 2009)


def last_segment(member: Column) -> Column:
    return F.element_at(F.split(member, "::"), -1)


def first_segment(member: Column) -> Column:
    return F.split(member, "::").getItem(0)


def is_ingestible(member: Column) -> Column:
    """Ingest reads members whose last segment is .html, .xhtml or .htm, any case."""
    return F.lower(last_segment(member)).rlike("\\.(html|xhtml|htm)$")


def is_profiled(member: Column) -> Column:
    """The concept profiler reads top-level .html and .xml members, any case."""
    return (~member.contains("::")) & F.lower(member).rlike("\\.(html|xml)$")


def filing_zip_url(archive: Column, member: Column) -> Column:
    """Provenance: the archive, or for yearly-bundle members bundle::inner archive."""
    return F.when(
        archive.rlike(BUNDLE_NAME) & member.contains("::"),
        F.concat_ws("::", archive, first_segment(member)),
    ).otherwise(archive)


def expand_archives(docs: DataFrame) -> DataFrame:
    """The ingestible documents, once each, with their place in the archive."""
    segments = F.split(F.col("member"), "::")
    inner = F.when(F.size(segments) > 1, F.array_join(F.slice(segments, 1, F.size(segments) - 1), "::"))
    return (
        docs.filter(is_ingestible(F.col("member")))
        .select(
            "seq",
            "archive",
            "member",
            "run_code",
            last_segment(F.col("member")).alias("doc_name"),
            inner.alias("inner"),
            F.length(F.col("content")).cast("long").alias("size"),
        )
        .dropDuplicates(["seq"])
    )


def select_bundle_month(docs: DataFrame, year: int, month: int) -> DataFrame:
    """Members of a yearly bundle that sit inside that month's inner daily archives."""
    bundle = f"Accounts_Monthly_Data-JanuaryToDecember{year}.zip"
    first = first_segment(F.col("member"))
    inner_date = F.regexp_extract(first, DAILY_NAME, 1)
    return (
        docs.filter(
            (F.col("archive") == bundle)
            & first.rlike(f"^Accounts_Bulk_Data-{year:04d}-{month:02d}-[0-9]{{2}}\\.zip$")
            & is_ingestible(F.col("member"))
        )
        .withColumn("run_code", inner_date)
        .withColumn("zip_url", F.concat_ws("::", F.col("archive"), first))
    )


def _smallest_path(listing: DataFrame) -> DataFrame:
    w = Window.partitionBy("name").orderBy("path")
    return listing.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def select_daily_archive(listing: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The newest exactly-named daily archive dated run_date-4 .. run_date, or none."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    code = F.regexp_extract(F.col("name"), DAILY_NAME, 1)
    day = F.try_to_date(code, "yyyy-MM-dd")
    candidates = listing.filter(F.col("name").rlike(DAILY_NAME)).withColumn("_day", day)
    candidates = candidates.filter(F.col("_day").between(F.lit(d - dt.timedelta(days=4)), F.lit(d)))
    best = _smallest_path(candidates).orderBy(F.col("_day").desc()).limit(1)
    return best.select("name", "path", F.date_format("_day", "yyyy-MM-dd").alias("run_code"))


def monthly_archive_name(year: int, month: int) -> str:
    return f"Accounts_Monthly_Data-{MONTH_NAMES[month - 1]}{year}.zip"


def select_monthly_archive(listing: DataFrame, year: int, month: int) -> DataFrame:
    """Monthly archive at its primary path, else its archived copy, else the year bundle."""
    name = monthly_archive_name(year, month)
    bundle = f"Accounts_Monthly_Data-JanuaryToDecember{year}.zip"
    in_archive = F.col("path").contains("/archive/")
    choice = (
        F.when((F.col("name") == name) & ~in_archive, F.lit(0))
        .when((F.col("name") == name) & in_archive, F.lit(1))
        .when((F.col("name") == bundle) & F.lit(year in BUNDLE_YEARS), F.lit(2))
    )
    ranked = listing.withColumn("_choice", choice).filter(F.col("_choice").isNotNull())
    best = ranked.orderBy("_choice", "path").limit(1)
    return best.select(
        "name",
        "path",
        F.lit(f"{year:04d}-{month:02d}").alias("run_code"),
        (F.col("_choice") == 2).alias("is_bundle"),
    )


def select_snapshot(listing: DataFrame, today: dt.date | str) -> DataFrame:
    """This month's register snapshot file, else last month's."""
    d = today if isinstance(today, dt.date) else dt.date.fromisoformat(today)
    this_month = d.replace(day=1)
    last_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    names = {f"BasicCompanyDataAsOneFile-{m.isoformat()}.zip": (i, m) for i, m in enumerate([this_month, last_month])}
    choice = None
    month = None
    for n, (i, m) in names.items():
        choice = F.when(F.col("name") == n, F.lit(i)) if choice is None else choice.when(F.col("name") == n, F.lit(i))
        month = F.when(F.col("name") == n, F.lit(m)) if month is None else month.when(F.col("name") == n, F.lit(m))
    ranked = listing.withColumn("_choice", choice).filter(F.col("_choice").isNotNull())
    best = ranked.orderBy("_choice", "path").limit(1)
    return best.select("name", "path", month.alias("snapshot_month"))
