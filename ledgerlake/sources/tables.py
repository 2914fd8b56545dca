"""Reading the stored and landed tables with declared schemas.

A table lives at ``{root}/{name}.parquet``: a single file or a directory of
files, optionally partitioned ``year=/half=``. Reading with the declared
schema keeps always-null columns typed and lets Catalyst push filters and
column pruning into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def halves_predicate(halves: Iterable[tuple[int, str]]):
    """Filter on the partition columns for a set of (year, half) pairs."""
    cond = None
    for year, half in halves:
        c = (F.col("year") == F.lit(int(year))) & (F.col("half") == F.lit(half))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def scan_financials(
    spark: SparkSession,
    root: str,
    halves: Iterable[tuple[int, str]] | None = None,
    require_metadata: bool = True,
) -> DataFrame:
    """Every stored filing of the chosen halves (all when unset), as stored.

    The half filter sits on the partition columns, so a partitioned store
    prunes directories and a single file skips row groups by statistics.
    Fails when the financials or the metadata table holds no rows, since a
    search over an empty side would silently return nothing.
    """
    fin = read_table(spark, root, "financials")
    if fin.limit(1).count() == 0:
        raise ValueError("the financials table has no rows")
    if require_metadata and read_table(spark, root, "company_meta").limit(1).count() == 0:
        raise ValueError("the company metadata table has no rows")
    if halves is not None:
        fin = fin.filter(halves_predicate(list(halves)))
    return fin
