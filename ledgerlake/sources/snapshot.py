"""The monthly register snapshot: a ZIP holding one large CSV, all columns text.

A ZIP cannot be split, so one task unpacks the first CSV member. It splits the
text into records itself, since line breaks inside quotes belong to a field, and
stores them as a table in the shared work folder, some thousands at a time. All
further work reads that table in parallel. The ZIP is opened by path, so the
landing folder must be mounted where executors run.
"""

from __future__ import annotations

import csv
import io
import logging
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir, ship_by_value
from ledgerlake.sources import archives

RECORDS_AT_ONCE = 20_000
LONGEST_FIELD = 1 << 30

log = logging.getLogger(__name__)


def _batch(first: int, records: list[list[str] | None], problem: str | None = None) -> pa.RecordBatch:
    columns = {
        "place": pa.array(range(first, first + len(records)), pa.int64()),
        "fields": pa.array(records, pa.list_(pa.string())),
        "problem": pa.array([problem] * len(records), pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the first CSV member, or what keeps it from being read."""
    csv.field_size_limit(LONGEST_FIELD)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            try:
                with zipfile.ZipFile(path) as archive:
                    tables = [info for info in archive.infolist() if info.filename.lower().endswith(".csv")]
                    if not tables:
                        yield _batch(0, [None], "it holds no CSV file")
                        continue
                    text = io.TextIOWrapper(archives.open_member(archive, tables[0]), encoding="utf-8-sig", errors="replace", newline="")
                    records, first = (record for record in csv.reader(text) if record), 0
                    while some := list(islice(records, RECORDS_AT_ONCE)):
                        yield _batch(first, some)
                        first += len(some)
            except (*archives.DAMAGE, FileNotFoundError) as damage:
                yield _batch(0, [None], f"{type(damage).__name__}: {damage}")


def read_snapshot_zip(spark: SparkSession, zip_path: str) -> DataFrame | None:
    """The first CSV table of a landed snapshot ZIP, every column as text; missing fields are null.

    None, with a warning, if the ZIP is absent or damaged or holds no CSV table.
    """
    ship_by_value(archives, sys.modules[__name__])
    folder = new_work_dir(spark, "snapshot")
    path = spark.range(1).coalesce(1).select(F.lit(zip_path).alias("path"))
    path.mapInArrow(_records, "place long, fields array<string>, problem string").write.parquet(folder)
    stored = spark.read.parquet(folder)
    first = stored.filter("place = 0").orderBy(F.col("problem").isNull()).first()
    if first is None or first["problem"]:
        log.warning("no register snapshot in %s: %s", zip_path, first["problem"] if first else "its CSV file is empty")
        return None
    names = {name: i for i, name in reversed(list(enumerate(first["fields"])))}
    return stored.filter("place > 0").select(*(F.get("fields", F.lit(i)).alias(name) for name, i in sorted(names.items(), key=lambda item: item[1])))
