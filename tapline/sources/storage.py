"""Where jobs keep what they write.

Jobs write their tables under a *store*: a folder on shared storage.  The store
comes from the ``spark.tapline.store`` setting; when that is unset, a fresh
folder is made under the session's ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Nothing here falls back to a machine-local folder:
without either setting a job refuses to run.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "spark.tapline.store"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (shared storage) or spark.tapline.store "
            "before running jobs that write tables"
        )
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The store folder of this session, see the module docstring."""
    root = spark.conf.get(STORE_SETTING, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/tapline-store"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the store, for one run of one job."""
    return f"{store_root(spark)}/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df`` to the checkpoint folder and return it with its lineage cut.

    The rows are persisted while the checkpoint is written: a checkpoint
    otherwise computes its input twice, once for the action and once for the
    write.  The cached copy is released once the checkpoint files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
