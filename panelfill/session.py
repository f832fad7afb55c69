"""Where jobs write: a fresh folder per run under the session's shared folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Used where a session on one machine names no folder.
default_folder: str | None = None


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which every executor must reach.

    Without the setting an application may name its own in ``default_folder``,
    which only sessions with a local master use.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and sc.master.startswith("local"):
        configured = default_folder
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<shared>/panelfill/<job>/<stamp>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/panelfill/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the storage Spark writes to (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back.

    Reading back cuts the lineage, so later steps start from the written
    table.  Columns keep their order and types, partition columns included.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in df.dtypes])


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly under ``path`` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()]
