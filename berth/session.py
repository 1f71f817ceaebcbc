"""Session helpers: building a session and finding the shared work folder.

Jobs that persist intermediate results (stored tables, stream checkpoints,
saved models, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage; this
module never invents a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app: str = "berth",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings these jobs assume.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time; ungrouped MIN/MAX/COUNT over Parquet
    (next sequence numbers, row counts) are answered from file footers; the
    session time zone is UTC because every timestamp in the tables is UTC.  With ``master=None`` the master
    comes from the launcher (spark-submit on a cluster).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.aggregatePushdown", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: jobs must not fall back to a
    machine-local temporary folder, which executors on other hosts cannot see.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` only when the session names no checkpoint folder."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder and return a DataFrame reading it.

    Used where one intermediate result feeds several branches of a plan, so
    each branch reads the written rows instead of recomputing them; a lost
    executor then recomputes from the checkpoint, not from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
