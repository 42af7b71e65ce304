"""Spark session and working-folder helpers.

Jobs that cut lineage or keep streaming progress write into the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage; the
library only reads it. Callers without a cluster setting (tests, a laptop) pass
their own folder through :func:`ensure_checkpoint_dir`, which sets it only when
it is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "depotflow",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package.

    Adds the folder holding the package to the PYTHONPATH that Spark passes to
    Python workers started for UDFs created afterwards. On a cluster the
    package is normally installed on the executors or shipped with
    ``--py-files``; then this is harmless.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is set."""
    current = checkpoint_root(spark, required=False)
    if current:
        return current
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value and required:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for this job")
    return value


def work_root(spark: SparkSession) -> str:
    """Folder for job state: ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage. Only in local mode,
    where driver and executors share one machine, is a fresh temporary folder
    set when the setting is missing.
    """
    root = checkpoint_root(spark, required=False)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="depotflow-"))
    return checkpoint_root(spark, required=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the checkpoint folder.

    Survives executor loss, unlike a local checkpoint, because the files live on
    the shared storage named by ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    root = work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
