"""Tables a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import new_work_dir


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and read them back.

    Later steps then start from files that every executor sees: a lost
    executor doesn't repeat the steps before, and a table used twice is
    computed once.
    """
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
