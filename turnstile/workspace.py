"""Shared work folders for jobs that write intermediate or published tables.

On a cluster every executor must see what a job writes, so work folders live
under the checkpoint directory the session names (``spark.checkpoint.dir``),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). When neither is set, the session's
    warehouse folder is used, which a cluster shares by design, and the
    checkpoint directory is pointed below it so ``DataFrame.checkpoint`` works.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_turnstile_checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Nothing is created; writers create the folder on first write.
    """
    return f"{checkpoint_root(spark)}/turnstile-work/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, so that later steps don't compute it again."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
