"""Session helpers: shared work folder and scoped configuration."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below it,
    so that the files survive the loss of any executor.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if spark.sparkContext.master.startswith("local"):
        # In local mode the driver's disk is the only disk, so a fresh
        # folder there is shared by every executor thread.
        path = tempfile.mkdtemp(prefix="tickflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder, for tables a job stages itself."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "tickflow", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the checkpoint folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stage_table(df, *parts: str):
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    A stage boundary: later steps read a columnar table (with column pruning
    and no recomputation of the upstream plan), and the lineage is cut, so
    losing an executor later never re-runs the upstream work.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, *parts)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
