"""Session settings and the shared work folder for hand-off tables.

Jobs write hand-off tables (features, scores, landed feeds) into a folder
under the cluster's checkpoint directory, which on a cluster is shared
storage every executor can reach. The setting is read from the session; a
local session without one gets a fresh scratch folder, never a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "limitwise") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off, RocksDB stream state)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up if missing.

    Reads `spark.checkpoint.dir` (or the context's checkpoint directory). Only
    a local-mode session without one gets its own scratch folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
        configured = tempfile.mkdtemp(prefix="limitwise-")
        sc.setCheckpointDir(configured)
        configured = sc.getCheckpointDir() or configured
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor repeats tasks of the step at hand,
    never the steps before it.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
