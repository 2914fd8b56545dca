"""Session helpers: a local session for trying the library, and work folders.

Jobs that write tables (stores, rejects, staging, stream progress) write
under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor sees the same files and a lost executor's work can be
recomputed from durable inputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "ledgerlake") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When unset, a local session gets a fresh temporary folder; a cluster
    session must name a shared one, since a machine-local folder would not
    be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ledgerlake-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


def ship_by_value(*modules) -> None:
    """Pickle these modules' functions by value for Python workers.

    Executors then need no installed copy of the library: the functions a
    task runs travel with the task.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
