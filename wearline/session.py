"""Session helpers: where a job keeps its tables, models and checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.wearline.workspace"


def build_session(app_name: str = "wearline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables and models the jobs write.

    ``spark.wearline.workspace`` names it; otherwise it is the session's warehouse folder,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """Folder of this application's models and registry, so that a run sees its own models."""
    return f"{workspace(spark)}/runs/{spark.sparkContext.applicationId}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the workspace is set only when none is."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
