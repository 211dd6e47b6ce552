"""Session helpers: a sane local session for tests and a shared work folder.

Jobs that write intermediate tables, snapshots, checkpoints or models put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
names shared storage; it is only filled in here when it is unset, which is the
case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "starpost") -> SparkSession:
    """Build (or reuse) a local session with UTC time and adaptive execution."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.  A local session gets a temporary one when none is set; a cluster
    session must name it, because executors and driver have no other folder in common."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get(CHECKPOINT_CONF, None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        current = tempfile.mkdtemp(prefix="starpost-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return str(current).rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of ``job``.

    The folder is not created; writers create it, and writers that must refuse
    an existing folder can rely on it being new.
    """
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "starpost-work", f"{job}-{uuid.uuid4().hex[:12]}")


def stage(df, job: str, name: str = "staged"):
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    A job that needs one parsed input for two outputs (for example a result
    and a quarantine table) stages it instead of caching it: the input is
    parsed once, the lineage is cut at shared storage, and nothing stays
    pinned in executor memory after the job."""
    path = os.path.join(work_path(df.sparkSession, job), name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
