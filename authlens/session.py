"""Session settings the jobs rely on, and the shared work folder for lineage cuts and
streaming state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so login times are shown as written."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one that all its machines share. Only a local session may leave it unset;
    it then gets a private folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="authlens-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/authlens/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a folder of its own and read back. Like a checkpoint, it is worked out only
    once, but it takes less room, and each reader loads only the columns that it needs."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
