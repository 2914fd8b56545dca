"""Reading landed ZIP archives: nesting, corrupt inner archives, member order.

The archives and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from ledgerlake.sources.archives import read_archive_documents
from ledgerlake.sources.documents import expand_archives


def _zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_nested_archive_round_trip(spark, scratch_dir):
    inner = _zip_bytes([("doc1.html", b"<html>1</html>"), ("doc2.pdf", b"%PDF")])
    outer_path = os.path.join(scratch_dir, "Accounts_Bulk_Data-2024-05-01.zip")
    with open(outer_path, "wb") as f:
        f.write(
            _zip_bytes(
                [
                    ("A.HTML", b"<html>A</html>"),
                    ("b.xml", b"<xml/>"),
                    ("inner.zip", inner),
                    ("bad.zip", b"this is not a zip archive"),
                ]
            )
        )
    bundle_path = os.path.join(scratch_dir, "Accounts_Monthly_Data-JanuaryToDecember2009.zip")
    with open(bundle_path, "wb") as f:
        f.write(_zip_bytes([("Accounts_Bulk_Data-2009-03-05.zip", _zip_bytes([("x.html", b"<html>x</html>")]))]))
    t0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    listing = spark.createDataFrame(
        [
            ("Accounts_Bulk_Data-2024-05-01.zip", outer_path, t0),
            ("Accounts_Monthly_Data-JanuaryToDecember2009.zip", bundle_path, t0 + dt.timedelta(days=1)),
        ],
        "name string, path string, modified_at timestamp",
    )
    docs = read_archive_documents(listing).cache()
    got = {r["member"]: r for r in docs.collect()}
    assert set(got) == {
        "A.HTML", "b.xml", "inner.zip::doc1.html", "inner.zip::doc2.pdf", "Accounts_Bulk_Data-2009-03-05.zip::x.html"
    }
    assert got["inner.zip::doc1.html"]["content"] == b"<html>1</html>"
    assert got["A.HTML"]["run_code"] == "2024-05-01"
    assert got["Accounts_Bulk_Data-2009-03-05.zip::x.html"]["run_code"] == "2009-03-05"
    order = [r["member"] for r in docs.orderBy("seq").collect()]
    assert order == ["A.HTML", "b.xml", "inner.zip::doc1.html", "inner.zip::doc2.pdf", "Accounts_Bulk_Data-2009-03-05.zip::x.html"]
    ingestible = sorted(r["member"] for r in expand_archives(docs).collect())
    assert ingestible == ["A.HTML", "Accounts_Bulk_Data-2009-03-05.zip::x.html", "inner.zip::doc1.html"]
    filtered = read_archive_documents(listing, member_filter=F.lower(F.col("member")).endswith(".html"))
    assert "b.xml" not in {r["member"] for r in filtered.collect()}


def test_zip_archive_ingest_round_trip(spark, scratch_dir):
    from ledgerlake.operators import store as ST
    from ledgerlake.plans import ingest

    doc = (
        "<html><ix:nonNumeric name='bus:UKCompaniesHouseRegisteredNumber'>01234567</ix:nonNumeric>"
        "<ix:nonNumeric name='bus:BalanceSheetDate'>31 March 2024</ix:nonNumeric>"
        "<ix:nonFraction name='core:CurrentAssets'>1,500</ix:nonFraction></html>"
    ).encode()
    path = os.path.join(scratch_dir, "Accounts_Bulk_Data-2024-05-01.zip")
    with open(path, "wb") as f:
        f.write(_zip_bytes([("a.html", doc), ("b.pdf", b"%PDF"), ("c.html", b"<html>no facts</html>")]))
    listing = spark.createDataFrame(
        [("Accounts_Bulk_Data-2024-05-01.zip", path, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))],
        "name string, path string, modified_at timestamp",
    )
    paths = ST.store_paths(os.path.join(scratch_dir, "store"))
    halves = ingest.ingest_zip_archives(spark, listing, paths["financials"], paths["rejects"])
    assert halves == [(2024, "H1")]
    rows = ingest.read_financials_store(spark, paths["financials"]).collect()
    assert [(r["companies_house_registered_number"], r["current_assets"], r["run_code"]) for r in rows] == [
        ("01234567", 1500.0, "2024-05-01")
    ]
    assert [r["reason"] for r in spark.read.parquet(paths["rejects"]).collect()] == ["missing_id"]


def test_damaged_deep_and_repeated_members(spark, scratch_dir):
    deep = b"<html>deep</html>"
    for level in range(6):
        deep = _zip_bytes([(f"level{level}.zip" if level else "deep.html", deep)])
    inner = bytearray(_zip_bytes([("good.html", b"<html>good</html>"), ("bad.html", b"<html>damaged</html>"), ("last.html", b"<html>last</html>")]))
    at = inner.index(b"damaged")
    inner[at : at + 7] = b"DAMAGED"  # deliberately corrupted: the checksum no longer fits
    path = os.path.join(scratch_dir, "a.zip")
    with open(path, "wb") as f:
        f.write(_zip_bytes([("deep.zip", deep), ("inner.zip", bytes(inner)), ("same.html", b"1"), ("same.html", b"2")]))
    listing = spark.createDataFrame([("a.zip", path, dt.datetime(2024, 5, 1))], "name string, path string, modified_at timestamp")
    rows = read_archive_documents(listing).orderBy("seq").collect()
    assert [bytes(r["content"]) for r in rows] == [
        b"<html>deep</html>", b"<html>good</html>", b"<html>last</html>", b"1", b"2"
    ]
    assert len({r["seq"] for r in rows}) == 5


def test_rejects_of_two_days_are_kept(spark, scratch_dir):
    from ledgerlake.operators import store as ST
    from ledgerlake.plans import ingest

    paths = ST.store_paths(os.path.join(scratch_dir, "store"))
    for day in (1, 2, 2):
        name = f"Accounts_Bulk_Data-2024-05-0{day}.zip"
        path = os.path.join(scratch_dir, name)
        with open(path, "wb") as f:
            f.write(_zip_bytes([("a.html", b"<html>no facts</html>")]))
        listing = spark.createDataFrame([(name, path, dt.datetime(2024, 5, day))], "name string, path string, modified_at timestamp")
        ingest.ingest_zip_archives(spark, listing, paths["financials"], paths["rejects"])
    assert sorted(r["run_code"] for r in spark.read.parquet(paths["rejects"]).collect()) == ["2024-05-01", "2024-05-02"]


def test_damaged_archives_stop_nothing_and_numbers_go_on(spark, scratch_dir):
    from ledgerlake.operators import store as ST
    from ledgerlake.plans import ingest

    def document(number: int) -> bytes:
        return f"<html><ix:nonNumeric name='bus:UKCompaniesHouseRegisteredNumber'>0000000{number}</ix:nonNumeric></html>".encode()

    # deliberately corrupted or locked archives
    locked = bytearray(_zip_bytes([("secret.html", b"<html/>")]))
    locked[6] |= 1
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    contents = {
        "b.zip": _zip_bytes([("z.html", document(1)), ("a.html", document(2)), ("locked.zip", bytes(locked)), ("no.html", b"<html/>")]),
        "a.zip": _zip_bytes([("x.zip", _zip_bytes([("y.html", document(3))]))]),
        "broken.zip": b"PK not a zip",
    }
    for name, data in contents.items():
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(data)
    listing = spark.createDataFrame([(n, os.path.join(scratch_dir, n), dt.datetime(2024, 5, 1)) for n in contents], "name string, path string, modified_at timestamp")
    paths = ST.store_paths(os.path.join(scratch_dir, "store"))
    seen = set()
    for run in (1, 2):
        ingest.ingest_zip_archives(spark, listing, paths["financials"], paths["rejects"], damaged_path=paths["damaged"])
        rows = ingest.read_financials_store(spark, paths["financials"]).orderBy("seq").collect()
        rejects = spark.read.parquet(paths["rejects"]).collect()
        assert [r["companies_house_registered_number"][-1] for r in rows] == ["3", "2", "1"] and len(rejects) == 1
        numbers = {r["seq"] for r in [*rows, *rejects]}
        assert len(numbers) == 4 and min(numbers) > max(seen, default=0)
        seen |= numbers
        damaged = spark.read.parquet(paths["damaged"]).collect()
        assert sorted((r["archive"], r["member"]) for r in damaged) == sorted([("b.zip", "locked.zip::secret.html"), ("broken.zip", None)] * run, key=str)


def test_neighbours_are_read_by_one_task_in_small_parts(spark, scratch_dir):
    from ledgerlake.sources import archives

    page = b"<html>" + b"x" * 300_000
    inner = [(f"{i:02d}.zip", _zip_bytes([("page.html", b"<html/>")])) for i in range(40)]
    contents = {"pages.zip": [(f"{i:02d}.html", page) for i in range(40)], "zips.zip": inner}
    for name, members in contents.items():
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(_zip_bytes(members))
    listing = spark.createDataFrame([(n, os.path.join(scratch_dir, n), dt.datetime(2024, 5, 1)) for n in contents], "name string, path string, modified_at timestamp")
    found = read_archive_documents(listing).select("archive", F.spark_partition_id().alias("task")).collect()
    tasks = {n: [r["task"] for r in found if r["archive"] == n] for n in contents}
    assert [len(tasks[n]) for n in contents] == [40, 40]
    assert len(set(tasks["pages.zip"])) == 1 and len(set(tasks["zips.zip"])) > 1
    parts = list(archives._read_members(iter([archives.list_members(listing).toPandas()])))
    assert sum(map(len, parts)) == 80 and max(part["content"].str.len().sum() for part in parts) < 2 << 20
