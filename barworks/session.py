"""Session helpers: building a session and finding the shared folder for written layers."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Session setting naming the folder under which jobs keep their layers, models and tables.
WORK_DIR_CONF = "spark.barworks.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "barworks") -> SparkSession:
    """A session with the settings the jobs are tuned for: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Broadcast a join side only once adaptive execution has measured it, never on an
        # estimate made before the job ran.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def in_one_process(spark: SparkSession) -> bool:
    """Whether driver and tasks share one process, and so its local files and databases."""
    return re.match(r"local(\[|$)", spark.sparkContext.master) is not None


def work_dir(spark: SparkSession) -> str:
    """Folder for written layers, models and checkpoints, the same in every session.

    Order of preference: the ``spark.barworks.workDir`` setting, then a ``barworks`` folder
    inside the configured checkpoint directory (``spark.checkpoint.dir``, shared by the
    cluster). Only a local-mode session without either gets a fresh temporary folder, which
    also becomes its checkpoint directory; a cluster session without one is an error,
    because a machine-local folder is not visible to every executor.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir()
    if checkpoint:
        # Spark adds a random folder of the session's own to the configured one.
        return checkpoint.rstrip("/").rpartition("/")[0] + "/barworks"
    if not in_one_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir (or spark.barworks.workDir) to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="barworks-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def written(df: DataFrame) -> DataFrame:
    """``df`` saved in the cluster's checkpoint folder, so later steps neither repeat nor lose it.

    The folder is the session's ``spark.checkpoint.dir``. Only a local session without one gets
    a temporary folder.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        work_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint()


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
