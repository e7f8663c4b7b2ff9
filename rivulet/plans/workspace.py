"""Where jobs keep checkpoints, stand-in topics and intermediate tables.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``,
read from the session. Each run takes a new, uniquely named sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be named in ``spark.checkpoint.dir`` (a folder every executor can
    reach); without one this raises. A local session that names none gets a fresh temporary
    folder, since driver and executors share one machine there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-checkpoints-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (created by its first writer)."""
    return f"{checkpoint_root(spark)}/rivulet-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint folder and read it back, cutting lineage."""
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary(df: DataFrame, spark: SparkSession, name: str) -> Iterator[DataFrame]:
    """``df`` written and read back like :func:`materialize`, but only for the block: its rows are off the disk after it."""
    path = new_folder(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Every query run in the block removes its shuffle files when it ends.

    Otherwise they stay until the driver collects its garbage, and those of many steps fill the disks together.
    """
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def materialize_turn(df: DataFrame, path: str, turn: int) -> DataFrame:
    """Write the state of an iteration after ``turn`` turns, made from that of the turn before, and read it back.

    ``path`` comes from :func:`new_folder`. The state of two turns before is overwritten, so disk use doesn't grow
    with the turns. Unlike a checkpoint, files tell the planner their true size. A checkpoint keeps the estimate of
    its plan, which is a product for a join: over many turns of joins it grows to numbers of so many digits
    that they fill the memory of Spark's driver.
    """
    place = f"{path}/{turn % 2}"
    df.write.mode("overwrite").parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
