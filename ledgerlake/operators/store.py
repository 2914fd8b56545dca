"""The half-year stores: keyed merges, rejects and partition-scoped writes.

Both stores are Parquet tables partitioned ``year=/half=``. A merge touches
only the halves that receive rows: it reads just those partitions (partition
pruning), merges old and new rows per key with a pre-aggregating ``max``
over an ordering struct, and writes back with dynamic partition overwrite,
so every other half keeps its files untouched. Spark's commit protocol
stages the new files and swaps partitions only after every task succeeded;
a lost executor just reruns its tasks against the still-present old files.
Plain Parquet has no multi-partition transaction, so one writer per store
is assumed and every batch is replayable: merging the same batch again
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import strip_ws
from ledgerlake.schemas import (
    FINANCIALS_COLUMNS,
    FINANCIALS_SCHEMA,
    METADATA_COLUMNS,
    METADATA_SCHEMA,
)
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import halves_predicate

REJECT_COLUMNS = [*FINANCIALS_COLUMNS, "reason"]
_ARRIVALS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("landed_at", T.TimestampType()), FINANCIALS_SCHEMA["year"], FINANCIALS_SCHEMA["half"]])


def filing_key() -> list[Column]:
    """Store key of a filing: registered number and balance-sheet date, else period end, as text.

    Grouping treats nulls as equal, so a company's undated rows of one half
    collapse to one row.
    """
    return [
        F.col("companies_house_registered_number").alias("_k1"),
        F.coalesce("balance_sheet_date", "period_end").alias("_k2"),
    ]


def conform(df: DataFrame, columns: list[str], schema) -> DataFrame:
    """Columns in store order and types; absent columns become typed nulls."""
    return df.select(
        *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(schema[c].dataType).alias(c)
            for c in columns
        ]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the store's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table, or an empty one with the schema when the path is absent."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_halves(df: DataFrame, path: str) -> None:
    """Replace exactly the (year, half) partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "half")
        .parquet(path)
    )


def touched_halves(rows: DataFrame) -> list[tuple[int, str]]:
    """Distinct (year, half) of a batch; at most two per calendar year."""
    return sorted((r["year"], r["half"]) for r in rows.select("year", "half").distinct().collect())


def rows_of_halves(
    spark: SparkSession, path: str, schema, halves: list[tuple[int, str]], base: DataFrame | None = None
) -> DataFrame:
    """Stored rows of these halves; ``base`` gives the rows of halves that the store doesn't hold yet."""
    stored = read_store(spark, path, schema).filter(halves_predicate(halves))
    if base is None:
        return stored
    absent = sorted(set(halves) - set(touched_halves(stored)))
    return stored.unionByName(conform(base, schema.fieldNames(), schema).filter(halves_predicate(absent)))


def replace_halves(base: DataFrame, changed: DataFrame) -> DataFrame:
    """The base table, with every half that ``changed`` holds taken from there."""
    in_changed = F.coalesce(halves_predicate(touched_halves(changed)), F.lit(False))
    return base.filter(~in_changed).unionByName(changed)


def merge_filings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new filing rows of the same halves, one row per store key.

    New rows beat old ones, then the larger seq wins. The winner is taken whole,
    nulls included. Old rows without a registered number are kept as they are
    (they have no key to merge on).
    """
    rows = conform(old, FINANCIALS_COLUMNS, FINANCIALS_SCHEMA).withColumn("_new", F.lit(0)).unionByName(
        conform(new, FINANCIALS_COLUMNS, FINANCIALS_SCHEMA).withColumn("_new", F.lit(1))
    )
    keyed = rows.filter(F.col("companies_house_registered_number").isNotNull())
    unkeyed = rows.filter(F.col("companies_house_registered_number").isNull() & (F.col("_new") == 0))
    payload = [c for c in FINANCIALS_COLUMNS]
    best = F.max(F.struct("_new", F.col("seq").alias("_seq"), *[F.col(c) for c in payload]))
    merged = (
        keyed.groupBy("year", "half", *filing_key())
        .agg(best.alias("_b"))
        .select(*[F.col(f"_b.{c}").alias(c) for c in payload])
    )
    return merged.unionByName(unkeyed.select(*payload))


def split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a registered number, and the null-number rows with a reason."""
    has_id = F.col("companies_house_registered_number").isNotNull()
    reason = F.when(F.col("error").isNotNull(), F.lit("parse_error")).otherwise(F.lit("missing_id"))
    return rows.filter(has_id), rows.filter(~has_id).withColumn("reason", reason)


def reject_rows(fin: DataFrame) -> DataFrame:
    """Stored rows with no usable registered number (null or only white space)."""
    blank = F.col("companies_house_registered_number").isNull() | (
        strip_ws(F.col("companies_house_registered_number")) == ""
    )
    reason = F.when(F.col("error").isNotNull(), F.lit("parse_error")).otherwise(F.lit("missing_id"))
    return fin.filter(blank).select("seq", "run_code", "zip_url", "error", reason.alias("reason"))


def upsert_rejects(
    spark: SparkSession, path: str, rejects: DataFrame, halves: list[tuple[int, str]] | None = None
) -> None:
    """Add rejected rows once each (by archive and seq) to the rejects table."""
    halves = touched_halves(rejects) if halves is None else halves
    if not halves:
        return
    schema = _reject_schema()
    old = read_store(spark, path, schema).filter(halves_predicate(halves))
    merged = old.unionByName(conform(rejects, REJECT_COLUMNS, schema)).dropDuplicates(["seq", "run_code", "zip_url"])
    write_halves(merged, path)


def replace_rejects(spark: SparkSession, path: str, rejects: DataFrame) -> None:
    """Add rejected rows; those that an archive had before are replaced when it is read again."""
    halves = touched_halves(rejects)
    if halves:
        old = read_store(spark, path, _reject_schema()).filter(halves_predicate(halves))
        kept = old.join(rejects.select("zip_url").distinct(), "zip_url", "left_anti").select(*REJECT_COLUMNS)
        write_halves(kept.unionByName(conform(rejects, REJECT_COLUMNS, _reject_schema())), path)


def last_seq(*tables: DataFrame) -> int:
    """The largest ``seq`` in any of the tables, 0 if there is none."""
    return max(table.agg(F.max("seq")).first()[0] or 0 for table in tables)


def _reject_schema():
    return T.StructType([*FINANCIALS_SCHEMA.fields, T.StructField("reason", T.StringType())])


def staged(df: DataFrame, label: str = "staged") -> DataFrame:
    """The frame written once as a table in the shared checkpoint folder, lineage cut.

    Later steps (finding touched halves, rejects, the merge) read the
    written rows instead of recomputing an expensive parse, and a lost
    executor recomputes from these files, not from the source.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_financials(
    spark: SparkSession,
    store_path: str,
    new_rows: DataFrame,
    rejects_path: str | None = None,
    base: DataFrame | None = None,
) -> list[tuple[int, str]]:
    """Merge a batch into the financials store; returns the halves written.

    With ``base``, the store holds changes to that table: a half missing from
    the store is merged with the table's rows of it, others aren't copied.

    Null-number rows go to the rejects table, never into the store. The
    store is created when absent; an unreadable existing store fails the job.
    """
    new_rows = staged(conform(new_rows, FINANCIALS_COLUMNS, FINANCIALS_SCHEMA), "financials-batch")
    accepted, rejected = split_rejects(new_rows)
    groups = (
        new_rows.select("year", "half", F.col("companies_house_registered_number").isNotNull().alias("ok"))
        .distinct()
        .collect()
    )
    halves = sorted({(r["year"], r["half"]) for r in groups if r["ok"]})
    reject_halves = sorted({(r["year"], r["half"]) for r in groups if not r["ok"]})
    if rejects_path is not None:
        upsert_rejects(spark, rejects_path, rejected, reject_halves)
    if not halves:
        return []
    old = rows_of_halves(spark, store_path, FINANCIALS_SCHEMA, halves, base)
    write_halves(merge_filings(old, accepted), store_path)
    return halves


def upsert_in_arrival_order(
    spark: SparkSession, store_path: str, arrivals_path: str, new_rows: DataFrame, rejects_path: str, base: DataFrame | None = None
) -> None:
    """Merge filing rows with their ``landed_at``, so that the latest arrival wins in any split into batches.

    The store itself has no arrival times. They are kept beside it by half and
    ``seq``, for rows that came this way; any other stored row is older than
    those. The store is written first: a batch that failed in between is
    replayed, and its rows then meet themselves.
    """
    columns = [*FINANCIALS_COLUMNS, "landed_at"]
    new_rows = staged(new_rows.select(*columns), "arrived-filings")
    accepted, rejected = split_rejects(new_rows)
    upsert_rejects(spark, rejects_path, rejected)
    halves = touched_halves(accepted)
    if not halves:
        return
    arrivals = read_store(spark, arrivals_path, _ARRIVALS).filter(halves_predicate(halves))
    old = rows_of_halves(spark, store_path, FINANCIALS_SCHEMA, halves, base).join(arrivals, ["year", "half", "seq"], "left").select(*columns)
    keyed = old.filter("companies_house_registered_number is not null").unionByName(accepted)
    last = F.max(F.struct("landed_at", F.col("seq").alias("_seq"), F.struct(*FINANCIALS_COLUMNS).alias("row")))
    merged = keyed.groupBy("year", "half", *filing_key()).agg(last.alias("last")).select("last.row.*", "last.landed_at")
    merged = staged(merged.unionByName(old.filter("companies_house_registered_number is null")), "merged-filings")
    write_halves(merged.drop("landed_at"), store_path)
    write_halves(merged.filter("landed_at is not null").select(*_ARRIVALS.fieldNames()).distinct(), arrivals_path)


def dedupe_keep_last(fin: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per (year, half) and key, the row with the largest seq (null keys equal)."""
    key = key or ["companies_house_registered_number", "balance_sheet_date"]
    payload = list(fin.columns)
    best = F.max(F.struct(F.col("seq").alias("_seq"), *[F.col(c) for c in payload]))
    groups = ["year", "half", *[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]]
    return fin.groupBy(*groups).agg(best.alias("_b")).select(*[F.col(f"_b.{c}").alias(c) for c in payload])


def merge_metadata(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new metadata rows of one half, one row per registered number.

    The number is ``companies_house_registered_number``, or ``company_number`` in
    rows of the writer that names it so; rows with neither form one group.
    New over old, then later ``last_updated``; the winner is taken whole, so
    a new row without officers erases old officers.
    """
    rows = conform(old, METADATA_COLUMNS, METADATA_SCHEMA).withColumn("_new", F.lit(0)).unionByName(
        conform(new, METADATA_COLUMNS, METADATA_SCHEMA).withColumn("_new", F.lit(1))
    )
    payload = list(METADATA_COLUMNS)
    best = F.max(
        F.struct(
            F.col("_new"),
            F.col("last_updated").isNotNull().alias("_has_ts"),
            F.col("last_updated").alias("_ts"),
            *[F.col(c) for c in payload],
        )
    )
    return (
        rows.groupBy("year", "half", F.coalesce("companies_house_registered_number", "company_number").alias("_k"))
        .agg(best.alias("_b"))
        .select(*[F.col(f"_b.{c}").alias(c) for c in payload])
    )


def upsert_metadata(spark: SparkSession, store_path: str, new_rows: DataFrame) -> list[tuple[int, str]]:
    """Merge metadata rows into their halves of the metadata store."""
    new_rows = staged(conform(new_rows, METADATA_COLUMNS, METADATA_SCHEMA), "metadata-batch")
    halves = touched_halves(new_rows)
    if not halves:
        return []
    old = read_store(spark, store_path, METADATA_SCHEMA).filter(halves_predicate(halves))
    write_halves(merge_metadata(old, new_rows), store_path)
    return halves


def append_new_keys(store_path: str, rows: DataFrame) -> None:
    """Add metadata rows whose keys the store does not hold yet.

    Used by fills whose rows are, by construction, for companies missing
    from the half: appending cannot collide with a stored key, leaves every
    existing row untouched and commits through Spark's staged output.
    """
    conform(rows, METADATA_COLUMNS, METADATA_SCHEMA).write.mode("append").partitionBy("year", "half").parquet(
        store_path
    )


def init_store(df: DataFrame, path: str) -> str:
    """Write a table as a new partitioned store at ``path`` (which must not exist)."""
    df.write.mode("errorifexists").partitionBy("year", "half").parquet(path)
    return path


def store_paths(work_dir: str) -> dict[str, str]:
    return {
        "financials": os.path.join(work_dir, "financials"),
        "rejects": os.path.join(work_dir, "financials_rejects"),
        "damaged": os.path.join(work_dir, "damaged_members"),
        "company_meta": os.path.join(work_dir, "company_meta"),
        "ledger": os.path.join(work_dir, "sync_ledger"),
    }
