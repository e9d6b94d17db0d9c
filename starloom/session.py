"""Session helpers: shared scratch folders and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session
    that names none gets a private folder, created and registered here; on a
    cluster a machine-local folder would be invisible to the executors, so a
    missing setting is an error there.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="starloom-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared checkpoint folder.

    Each call names a new location, so concurrent or repeated runs never
    overwrite one another and no job has to delete a folder it did not make.
    """
    return f"{checkpoint_root(spark)}/starloom/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str, spark: SparkSession | None = None):
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back, in ``spark`` if given.

    Iterative jobs use this to cut lineage: the returned DataFrame's plan is a
    plain Parquet scan, carrying none of the previous rounds' plans,
    statistics or constraints, and it survives the loss of any executor.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
