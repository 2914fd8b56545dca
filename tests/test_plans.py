"""Physical-plan checks: no Python in search or enrichment, no cartesian joins, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlake.plans import enrich_jobs, ingest, search_reports
from ledgerlake.sources.tables import read_table

PYTHON_NODES = ("MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        search_reports.active_manufacturers,
        search_reports.search_companies,
        search_reports.filter_section,
        search_reports.page_results,
        enrich_jobs.missing_ids,
        enrich_jobs.lookup_profiles,
        enrich_jobs.overlay_search,
        enrich_jobs.collect_officers,
        enrich_jobs.match_snapshot,
        enrich_jobs.load_summary,
    ],
)
def test_no_python_and_no_cartesian(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert not any(n in text for n in PYTHON_NODES), text
    assert not any(n in text for n in CARTESIAN), text


def test_half_filters_reach_the_scan(spark, sf01):
    text = plan_text(enrich_jobs.filter_recent_halves(spark, sf01, "2025-03-01"))
    assert "PushedFilters" in text and "EqualTo(year" in text and "EqualTo(half" in text


def test_archive_filter_reaches_the_scan(spark, sf01):
    docs = ingest.archive_documents(read_table(spark, sf01, "ixbrl_docs"), "Accounts_Bulk_Data-2025-06-09.zip")
    text = plan_text(docs)
    assert "EqualTo(archive,Accounts_Bulk_Data-2025-06-09.zip)" in text


def test_search_reads_only_needed_columns(spark, sf01):
    text = plan_text(search_reports.filter_id(spark, sf01))
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("tangible_fixed_assets" not in line for line in read_schemas)
