"""Shared working folders.

Stage outputs, stream checkpoints and lineage cuts go under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.  A
session without that setting gets a folder under its warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local_path(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getUri().getScheme() == "file"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none.

    Raises ValueError on a cluster whose only candidate is a local path, since
    executors on other machines could not read what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        if not sc.master.startswith("local") and _is_local_path(spark, folder):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pavesafe-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a
    DataFrame reading it back, with a plan of one scan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Unlike a checkpoint the result has known file sizes, so later joins can
    choose between broadcast and shuffle by its real size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
