"""Landed ZIP archives -> document rows (the shape of ``ixbrl_docs``).

A ZIP cannot be split, but its central directory can be read cheaply. So:

1. one small task per archive lists its members (names and positions) from
   the central directory, without reading member bytes;
2. the member list is spread over many tasks in blocks of neighbours; members
   that are ZIPs themselves are spread one by one;
3. each task opens its archives by path and reads only its members, one
   document at a time. Members that are ZIPs themselves are read as streams,
   however large or deeply nested, and their members come out as
   ``outer.zip::inner.html``. A member or archive too damaged to be read gives
   a row that says why in ``problem``; all others stay.

Archives are opened by path, so the landing folder must be mounted where
executors run (a shared file system). Rows carry a ``seq`` in arrival order:
archives by modification time then path, members by position, nested
members in archive order (archive rank * 2^44 + member position * 2^20 +
index within the member), so numbering needs no shuffle of document bytes.
It is unique within one listing.
"""

from __future__ import annotations

import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import MONTH_NAMES
from ledgerlake.session import ship_by_value
from ledgerlake.sources.documents import BUNDLE_NAME, DAILY_NAME, first_segment

MEMBER_SCHEMA = "archive string, path string, landed_at timestamp, rank long, member string, member_pos long, problem string"
DOCUMENT_SCHEMA = "archive string, landed_at timestamp, member string, seq long, content binary, problem string"
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, NotImplementedError)
"""What broken, encrypted or oddly compressed archives raise."""
CHUNK_BYTES = 1 << 20
"""Bytes of documents that a reading task holds before it hands them on."""
BLOCK_MEMBERS = 250
"""Neighbouring members that one task reads, so that few tasks open the same archive."""


def open_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> IO[bytes]:
    if member.flag_bits & 1:
        raise zipfile.BadZipFile("it is encrypted")
    return archive.open(member)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch.itertuples(index=False):
            try:
                with zipfile.ZipFile(archive.path) as z:
                    members = [(i.filename, pos, None) for pos, i in enumerate(z.infolist()) if not i.is_dir()]
            except DAMAGE as damage:
                members = [(None, 0, str(damage))]
            found = pd.DataFrame(members, columns=["member", "member_pos", "problem"])
            yield found.assign(**archive._asdict())[["archive", "path", "landed_at", "rank", "member", "member_pos", "problem"]]


def _documents(archive: zipfile.ZipFile, member: zipfile.ZipInfo, name: str) -> Iterator[tuple[str, bytes | None, str | None]]:
    """The member as (name, bytes, problem), or all documents inside when it is a ZIP."""
    try:
        with open_member(archive, member) as stream:
            if not member.filename.lower().endswith(".zip"):
                yield name, stream.read(), None
                return
            with zipfile.ZipFile(stream) as inner:
                for info in inner.infolist():
                    if not info.is_dir():
                        yield from _documents(inner, info, f"{name}::{info.filename}")
    except DAMAGE as damage:
        yield name, None, str(damage) or type(damage).__name__


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "landed_at", "member", "seq", "content", "problem"]
    rows, held = [], 0
    for batch in batches:
        damaged = batch["problem"].notna()
        for m in batch[damaged].itertuples(index=False):
            rows.append((m.archive, m.landed_at, m.member, m.rank << 44, None, m.problem))
        for path, members in batch[~damaged].groupby("path", sort=False):
            with zipfile.ZipFile(path) as z:
                infos = z.infolist()
                for m in members.itertuples(index=False):
                    first = m.rank * (1 << 44) + m.member_pos * (1 << 20)
                    for i, (name, content, problem) in enumerate(_documents(z, infos[m.member_pos], m.member)):
                        rows.append((m.archive, m.landed_at, name, first + i, content, problem))
                        held += len(content or b"")
                        if held >= CHUNK_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
    yield pd.DataFrame(rows, columns=columns)


def list_members(listing: DataFrame) -> DataFrame:
    """Members of each listed archive, from central directories only, with the archive's arrival rank."""
    ship_by_value(sys.modules[__name__])
    # One row per archive file: the listing is small, so ranking it in one window is cheap.
    rank = F.row_number().over(Window.orderBy("modified_at", "path")).cast("long")
    archives = listing.select(F.col("name").alias("archive"), "path", F.col("modified_at").alias("landed_at"), rank.alias("rank"))
    tasks = max(1, listing.sparkSession.sparkContext.defaultParallelism)
    return archives.repartition(tasks).mapInPandas(_list_members, MEMBER_SCHEMA)


def run_code_for(archive: F.Column, member: F.Column) -> F.Column:
    """Run code: in a year bundle the inner daily archive's date, else the daily date, else YYYY-MM of a monthly name."""
    inner = F.when(archive.rlike(BUNDLE_NAME), F.nullif(F.regexp_extract(first_segment(member), DAILY_NAME, 1), F.lit("")))
    daily = F.nullif(F.regexp_extract(archive, DAILY_NAME, 1), F.lit(""))
    month_name = F.regexp_extract(archive, "^Accounts_Monthly_Data-([A-Za-z]+)([0-9]{4})\\.zip$", 1)
    year = F.regexp_extract(archive, "^Accounts_Monthly_Data-([A-Za-z]+)([0-9]{4})\\.zip$", 2)
    months = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])
    monthly = F.when(year != "", F.concat_ws("-", year, F.try_element_at(months, month_name)))
    return F.coalesce(inner, daily, monthly)


def read_archives(listing: DataFrame, member_filter: F.Column | None = None) -> DataFrame:
    """Everything inside listed archives: seq, archive, member, run_code, landed_at, content and problem.

    ``listing`` has ``name``, ``path`` and ``modified_at`` (as ``archive_files``).
    ``member_filter`` (on ``member``) drops unwanted top-level members before
    any bytes are read; nested members are all kept and can be filtered after.
    What can't be read has a ``problem`` and no ``content``; for a whole archive
    ``member`` is null too.
    """
    members = list_members(listing)
    if member_filter is not None:
        members = members.filter(member_filter | F.lower(F.col("member")).endswith(".zip") | F.col("problem").isNotNull())
    tasks = max(1, listing.sparkSession.sparkContext.defaultParallelism * 4)
    is_zip = F.lower(F.col("member")).endswith(".zip")
    block = F.when(is_zip, -F.col("member_pos")).otherwise(F.floor(F.col("member_pos") / BLOCK_MEMBERS))
    return members.repartition(tasks, "path", block).mapInPandas(_read_members, DOCUMENT_SCHEMA).select(
        "seq", "archive", "member", run_code_for(F.col("archive"), F.col("member")).alias("run_code"), "landed_at", "content", "problem"
    )


def read_archive_documents(
    listing: DataFrame,
    landed_at: F.Column | None = None,
    seq_base: int = 0,
    member_filter: F.Column | None = None,
) -> DataFrame:
    """The readable documents of ``read_archives``, as rows like those of ``ixbrl_docs``."""
    return read_archives(listing, member_filter).filter("problem is null").select(
        (F.lit(seq_base) + F.col("seq")).alias("seq"),
        "archive",
        "member",
        "run_code",
        (landed_at if landed_at is not None else F.col("landed_at")).cast("timestamp").alias("landed_at"),
        "content",
    )
