"""Session and working-folder helpers.

Jobs that write intermediate or output datasets need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; jobs create their folders below it. Only when a
session has no checkpoint folder at all (a local test session) is one created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pipekit", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on, UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pipekit-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back, with a short plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pipekit/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


# Folders written by this process. Library code physically removes only folders listed here.
_WRITTEN_HERE: set[str] = set()


def remember_written(path: str) -> str:
    """Record that this process wrote ``path`` (so it may remove it later in the same run)."""
    _WRITTEN_HERE.add(path.rstrip("/"))
    return path


def written_here(path: str) -> bool:
    """True when ``path`` or a folder above it was written by this process."""
    p = path.rstrip("/")
    while p:
        if p in _WRITTEN_HERE:
            return True
        if "/" not in p:
            break
        p = p.rsplit("/", 1)[0]
    return False
