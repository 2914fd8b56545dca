"""Continuous ingest of landed filing documents with Structured Streaming.

Document rows landed as Parquet files are read as a file stream with the
declared schema. Each micro-batch is parsed, turned into filing rows and
merged into the half-year store by ``foreachBatch``. Progress (which files
were taken) lives in the checkpoint folder, so a restarted query skips
what was committed and repeats nothing; a batch that failed half-way is
replayed whole, and the merge is idempotent.

No watermark is used: a filing for any past half-year must still update
that half, so there is no lateness cut-off and no state to expire.
Documents are applied in arrival order: the merge keeps the row that landed
last, then the larger ``seq``, whichever batch it came in, so any split of the
input gives the same store as one batch. Arrival times are kept in a table
beside the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import facts as X
from ledgerlake.operators import store as ST
from ledgerlake.plans.ingest import changed_financials
from ledgerlake.schemas import IXBRL_DOCS_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.sources.documents import is_ingestible
from ledgerlake.sources.tables import read_table, table_path


def source_pattern(path: str) -> str:
    """A file-stream source path for a landing folder or a single landed file.

    The file source needs a folder or a glob; a one-character class on the
    last character turns a plain path into a glob matching exactly it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def document_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingestible landed documents as a stream (declared schema, no inference)."""
    reader = spark.readStream.schema(IXBRL_DOCS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    docs = reader.parquet(source_pattern(source))
    return docs.filter(is_ingestible(F.col("member"))).select(
        "seq", "archive", "member", "run_code", "landed_at", "content"
    )


def batch_writer(store_path: str, rejects_path: str, base: DataFrame | None = None):
    """The ``foreachBatch`` function merging one micro-batch into the store (of changes to ``base``, if given)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = X.build_filings(X.parse_documents(batch), extra=["landed_at"])
        ST.upsert_in_arrival_order(batch.sparkSession, store_path, f"{store_path.rstrip('/')}_arrivals", rows, rejects_path, base)

    return apply


def start_filings_stream(
    spark: SparkSession,
    source: str,
    store_path: str,
    rejects_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base: DataFrame | None = None,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops once caught up."""
    writer = (
        document_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(batch_writer(store_path, rejects_path, base))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_filings_stream(spark: SparkSession, tables_root: str) -> DataFrame:
    """The financials table after streaming in every landed document; only touched halves are written."""
    base = read_table(spark, tables_root, "financials")
    paths = ST.store_paths(new_work_dir(spark, "ingest-stream"))
    query = start_filings_stream(
        spark,
        table_path(tables_root, "ixbrl_docs"),
        paths["financials"],
        paths["rejects"],
        new_work_dir(spark, "ingest-stream-progress"),
        base=base,
    )
    query.awaitTermination()
    return changed_financials(spark, base, paths["financials"])
