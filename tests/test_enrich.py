"""Enrichment jobs against brute-force Python versions and rerun properties.

Response bodies built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import enrich as E
from ledgerlake.operators import store as ST
from ledgerlake.plans import enrich_jobs as J
from ledgerlake.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def brute_force_officers(rows):
    """Officer walk in plain Python over (company, page, id, status, body, fetched_at) rows."""
    latest = {}
    for r in rows:
        k = (r["company_number"], r["page"])
        if k not in latest or (r["fetched_at"], r["response_id"]) > (latest[k]["fetched_at"], latest[k]["response_id"]):
            latest[k] = r
    out = {}
    for company in {r["company_number"] for r in rows}:
        names, used = [], 0
        for page in range(5):
            r = latest.get((company, page))
            if r is None or r["status"] != 200:
                break
            try:
                body = json.loads(r["body"])
            except ValueError:
                break
            if not isinstance(body, dict):
                break
            items = body.get("items") or []
            used += 1
            for it in items:
                n = it.get("name") if isinstance(it, dict) else None
                if n and n not in names:
                    names.append(n)
            if len(items) < 100:
                break
        out[company] = (names, used)
    return out


def test_collect_officers_matches_brute_force(spark, sf01):
    responses = read_table(spark, sf01, "officer_responses")
    got = {r["company_number"]: (list(r["officers"]), r["pages_read"]) for r in E.collect_officers(responses).collect()}
    want = brute_force_officers([r.asDict() for r in responses.collect()])
    assert got == want


def test_collect_officers_stops_at_failed_page(spark):
    def page(p, status, n):
        body = json.dumps({"items": [{"name": f"P{p} N{i}"} for i in range(n)], "items_per_page": 100})
        return (p + 1, "01234567", p, status, body, T0)

    rows = [page(0, 200, 100), page(1, 500, 0), page(2, 200, 100)]
    df = spark.createDataFrame(rows, "response_id long, company_number string, page int, status int, body string, fetched_at timestamp")
    r = E.collect_officers(df).first()
    assert r["pages_read"] == 1 and len(r["officers"]) == 100


def test_lookup_outcomes(spark):
    wanted = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "id string")
    profile = json.dumps({"company_name": "A Ltd", "type": "ltd", "company_status": "active"})
    responses = spark.createDataFrame(
        [
            (1, "00000001", None, 500, "<html>", T0),
            (2, "00000001", None, 200, profile, T0 + dt.timedelta(days=1)),
            (3, "00000002", None, 404, '{"errors": []}', T0),
            (4, "00000003", None, 429, "", T0),
        ],
        "response_id long, company_number string, page int, status int, body string, fetched_at timestamp",
    )
    got = {r["id"]: r for r in E.lookup_profiles(wanted, responses).collect()}
    assert got["1"]["outcome"] == "found" and got["1"]["entity_current_legal_name"] == "A Ltd"
    assert got["1"]["sic_codes"] == []
    assert got["2"]["outcome"] == "not_found" and got["3"]["outcome"] == "error" and got["4"]["outcome"] == "missing"


def test_overlay_takes_first_matching_hit_and_never_empty(spark):
    base = spark.createDataFrame(
        [("00123456", "A Ltd", "ltd", "active", None, ["1"], "P1", "T1"), ("00000009", "", "ltd", "active", None, ["1"], "P", "T")],
        "company_number string, entity_current_legal_name string, company_type string, company_status string, "
        "incorporation_date string, sic_codes array<string>, registered_office_postcode string, registered_office_post_town string",
    )
    body = json.dumps(
        {
            "items": [
                {"company_number": "99999999", "company_status": "x"},
                {"company_number": "123456", "company_status": "dissolved", "sic_codes": [],
                 "registered_office_address": {"postal_code": "", "locality": "NEWTOWN"}},
                {"company_number": "00123456", "company_status": "later"},
            ]
        }
    )
    searches = spark.createDataFrame(
        [(1, "00123456", "A Ltd", 200, body, T0), (2, "00000009", "", 200, body, T0)],
        "response_id long, company_number string, query string, status int, body string, fetched_at timestamp",
    )
    got = {r["company_number"]: r for r in E.overlay_search(base, searches).collect()}
    a = got["00123456"]
    assert a["overlaid"] and a["company_status"] == "dissolved" and a["sic_codes"] == ["1"]
    assert a["registered_office_postcode"] == "P1" and a["registered_office_post_town"] == "NEWTOWN"
    assert not got["00000009"]["overlaid"]


def test_backfill_second_run_adds_nothing(spark, sf01, scratch_dir):
    path = os.path.join(scratch_dir, "meta")
    ST.init_store(read_table(spark, sf01, "company_meta"), path)
    snapshot = read_table(spark, sf01, "register_snapshot")
    first = J.backfill(spark, sf01, path, 2024, "H1", J.DEFAULT_STAMP, snapshot)
    added = first.collect()
    assert added, "the backfill should find companies to fill"
    numbers = [r["companies_house_registered_number"] for r in added]
    assert len(numbers) == len(set(numbers))
    second = J.backfill(spark, sf01, path, 2024, "H1", J.DEFAULT_STAMP, snapshot)
    assert second.count() == 0


def test_resumable_fill_after_stop_equals_one_run(spark, sf01, scratch_dir, monkeypatch):
    one = os.path.join(scratch_dir, "one")
    two = os.path.join(scratch_dir, "two")
    for p in (one, two):
        ST.init_store(read_table(spark, sf01, "company_meta"), p)
    J.profile_fill(spark, sf01, one, 2024, "H1", J.DEFAULT_STAMP, commit_every=20)
    append = ST.append_new_keys

    def append_then_stop(path, rows):
        append(path, rows)
        raise KeyboardInterrupt

    monkeypatch.setattr(ST, "append_new_keys", append_then_stop)
    with pytest.raises(KeyboardInterrupt):
        J.profile_fill(spark, sf01, two, 2024, "H1", J.DEFAULT_STAMP, commit_every=20)
    monkeypatch.undo()
    J.profile_fill(spark, sf01, two, 2024, "H1", J.DEFAULT_STAMP, commit_every=20)

    def added(p):
        rows = J.read_metadata_store(spark, p).filter(F.col("last_updated") == F.lit(J.DEFAULT_STAMP))
        return sorted(tuple(str(v) for v in r) for r in rows.collect())

    a, b = added(one), added(two)
    assert a == b and len(a) > 20
    ids = [r[0] for r in b]
    assert len(ids) == len(set(ids))


def test_sync_candidates_respects_ledger(spark, sf01):
    got = {r["id"]: r["last_outcome"] for r in J.sync_candidates(spark, sf01).collect()}
    assert all(v not in ("ok", "not_found") for v in got.values())


def test_snapshot_zip_round_trip(spark, scratch_dir):
    import csv
    import zipfile

    from ledgerlake.sources.snapshot import read_snapshot_zip

    # Made-up register rows, with a quoted comma, a line break and an empty SIC column.
    rows = [
        ["CompanyName", " CompanyNumber", "RegAddress.PostTown", "RegAddress.PostCode", "CompanyCategory",
         "CompanyStatus", "IncorporationDate", "SICCode.SicText_1", "SICCode.SicText_2"],
        ["ACME, LTD", "00000001", 'TOWN "UPON"\r\nHILL', "AB1 2CD", "Private Limited Company", "Active", "13/04/1986",
         "62020 - Computer consultancy work", ""],
    ]
    csv_path = os.path.join(scratch_dir, "BasicCompanyData.csv")
    with open(csv_path, "w", newline="") as f:
        csv.writer(f).writerows(rows)
    zip_path = os.path.join(scratch_dir, "snapshot.zip")
    with zipfile.ZipFile(zip_path, "w") as z:
        z.write(csv_path, "BasicCompanyData.csv")
    snap = read_snapshot_zip(spark, zip_path)
    got = E.project_snapshot(snap, T0).first()
    assert got["companies_house_registered_number"] == "00000001"
    assert got["entity_current_legal_name"] == "ACME, LTD"
    assert got["registered_office_post_town"] == 'TOWN "UPON"\r\nHILL' and snap.count() == 1
    assert got["incorporation_date"] == "1986-04-13"
    assert got["sic_codes"] == ["62020 - Computer consultancy work"]
    empty = os.path.join(scratch_dir, "empty.zip")
    with zipfile.ZipFile(empty, "w") as z:
        z.writestr("readme.txt", "no table here")
    damaged = os.path.join(scratch_dir, "damaged.zip")
    with open(zip_path, "rb") as whole, open(damaged, "wb") as part:
        part.write(whole.read()[:100])
    for unusable in (empty, damaged, os.path.join(scratch_dir, "absent.zip")):
        assert read_snapshot_zip(spark, unusable) is None


def test_backfill_fails_with_its_profile_tier(spark, sf01, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "meta")
    ST.init_store(read_table(spark, sf01, "company_meta"), store)
    broken = F.raise_error(F.lit("lost")).cast("string")
    overlay = E.overlay_search
    monkeypatch.setattr(E, "overlay_search", lambda *a: overlay(*a).withColumn("company_status", broken))
    with pytest.raises(Exception, match="lost"):
        J.backfill(spark, sf01, store, 2024, "H1", J.DEFAULT_STAMP, read_table(spark, sf01, "register_snapshot")).collect()
