"""Job-level properties: CSV export round trip, bundle ingest, snapshot matching, daily sync."""

from __future__ import annotations

import csv
import glob
import json
import os

from pyspark.sql import functions as F

from ledgerlake.operators import enrich as E
from ledgerlake.operators import store as ST
from ledgerlake.plans import enrich_jobs as J
from ledgerlake.plans import ingest
from ledgerlake.plans.search_reports import search_rows_as_text, write_search_csv
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_table


def test_search_csv_round_trip(spark, scratch_dir):
    # Made-up result rows with awkward text.
    rows = spark.createDataFrame(
        [
            ("1", 'A "quoted", name\nwith newline', ["62020", "x,y"], 1234.5, 10000000.0, 7),
            ("2", None, None, None, 0.1, 8),
        ],
        "company_id string, entity_current_legal_name string, sic_codes array<string>, current_assets double, "
        "debtors double, seq long",
    )
    path = os.path.join(scratch_dir, "out")
    write_search_csv(rows, path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as f:
        back = list(csv.reader(f))
    assert back[0] == rows.columns
    assert back[1] == ["1", 'A "quoted", name\nwith newline', json.dumps(["62020", "x,y"], separators=(",", ":")),
                       "1234.5", "10000000.0", "7"]
    assert back[2] == ["2", "", "", "", "0.1", "8"]
    text = {r["company_id"]: r for r in search_rows_as_text(rows).collect()}
    assert text["1"]["current_assets"] == "1234.5"


def test_bundle_month_ingest_is_idempotent(spark, sf01, scratch_dir):
    paths = ST.store_paths(scratch_dir)
    ST.init_store(read_table(spark, sf01, "financials"), paths["financials"])
    before = ingest.read_financials_store(spark, paths["financials"]).count()
    [name] = ingest.ingest_months(spark, sf01, paths["financials"], paths["rejects"], [(2009, 3)])
    assert name == "Accounts_Monthly_Data-JanuaryToDecember2009.zip"
    store = ingest.read_financials_store(spark, paths["financials"])
    added = store.filter(F.col("zip_url").startswith(name + "::Accounts_Bulk_Data-2009-03-")).collect()
    rejected = spark.read.parquet(paths["rejects"]).count() if os.path.exists(paths["rejects"]) else 0
    assert added or rejected
    assert all(r["run_code"].startswith("2009-03-") for r in added)
    once = sorted(tuple(map(str, r)) for r in store.collect())
    ingest.ingest_months(spark, sf01, paths["financials"], paths["rejects"], [(2009, 3)])
    assert sorted(tuple(map(str, r)) for r in ingest.read_financials_store(spark, paths["financials"]).collect()) == once
    assert len(once) >= before - 1


def test_match_snapshot_rows(spark, sf01):
    rows = J.match_snapshot(spark, sf01).collect()
    fin = read_table(spark, sf01, "financials")
    missing = {r["id"] for r in E.missing_ids(fin, read_table(spark, sf01, "company_meta"), 2024, "H1").collect()}
    crosswalk = {r["canonical"]: r["original"] for r in E.id_crosswalk(fin, [(2024, "H1")]).collect()}
    snap_canon = {
        r[0]
        for r in read_table(spark, sf01, "register_snapshot")
        .select(E.canonical_of_padded(F.col("company_number")))
        .collect()
        if r[0] is not None
    }
    numbers = [r["companies_house_registered_number"] for r in rows]
    assert len(numbers) == len(set(numbers))
    assert sorted(numbers) == sorted(crosswalk[c] for c in missing & snap_canon)
    assert all((r["year"], r["half"]) == (2024, "H1") for r in rows)


def test_daily_sync_records_every_candidate(spark, sf01, scratch_dir):
    store = os.path.join(scratch_dir, "meta")
    ledger = os.path.join(scratch_dir, "ledger")
    ST.init_store(read_table(spark, sf01, "company_meta"), store)
    read_table(spark, sf01, "sync_ledger").write.parquet(ledger)
    candidates = {r["id"] for r in J.sync_candidates(spark, sf01).collect()}
    rows = J.sync(spark, sf01, store, ledger, J.DEFAULT_AS_OF, J.DEFAULT_STAMP, ledger=spark.read.parquet(ledger)).collect()
    new = spark.read.parquet(ledger).filter(F.col("recorded_at") == F.lit(J.DEFAULT_STAMP)).collect()
    assert sorted(r["company_id"] for r in new) == sorted(candidates)
    ok = {r["company_id"] for r in new if r["outcome"] == "ok"}
    assert {r["companies_house_registered_number"] for r in rows} == ok
    assert all((r["year"], r["half"]) == (2025, "H2") for r in rows)
    again = E.sync_candidates(read_table(spark, sf01, "financials"), spark.read.parquet(ledger), J.recent_halves(J.DEFAULT_AS_OF))
    remaining = {r["id"] for r in again.collect()}
    assert remaining == {r["company_id"] for r in new if r["outcome"] == "error"}


def test_untouched_halves_are_not_written(spark, sf01):
    base = read_table(spark, sf01, "financials")
    paths = ST.store_paths(new_work_dir(spark, "touched-halves"))
    batch = base.filter("year = 2024 AND half = 'H1'").limit(5).withColumn("run_code", F.lit("again"))
    halves = ST.upsert_financials(spark, paths["financials"], batch, paths["rejects"], base=base)
    stored = ingest.read_financials_store(spark, paths["financials"])
    assert halves == [(2024, "H1")] == ST.touched_halves(stored)
    after = ingest.changed_financials(spark, base, paths["financials"])
    assert after.filter("run_code = 'again'").count() > 0
    other = "NOT (year = 2024 AND half = 'H1')"
    assert after.filter(other).exceptAll(base.filter(other)).isEmpty()
    assert after.filter(other).count() == base.filter(other).count()


def test_several_months_at_once_equal_single_runs(spark, sf01):
    months = [(2009, 3), (2024, 7)]
    once, singly = (ST.store_paths(new_work_dir(spark, "months")) for _ in range(2))
    names = ingest.ingest_months(spark, sf01, once["financials"], once["rejects"], months)
    for month in months:
        ingest.ingest_months(spark, sf01, singly["financials"], singly["rejects"], [month])
    a, b = (ingest.read_financials_store(spark, p["financials"]) for p in (once, singly))
    assert len(names) == 2 and a.count() == b.count() > 0
    assert a.exceptAll(b).isEmpty()
