"""Session helpers: where durable intermediate data may go, and cutting lineage."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Event keys and readings take up a third less than with Parquet's default.
COMPRESSION = "zstd"


class _Stages(threading.local):
    """Folders written by materialize() inside the running temporary_stages() blocks of a thread."""

    def __init__(self) -> None:
        self.blocks: list[list[str]] = []


_stages = _Stages()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    The SparkContext's checkpoint directory, which may have been set in code,
    or else ``spark.checkpoint.dir``. Nothing here sets it: a cluster names a
    shared folder, and tests set their own.
    """
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder.

    Used for tables a job writes only to hand them to a later step (a layer
    store of a one-off run, a stream's checkpoint). Raises when the session
    names no checkpoint folder, rather than falling back to a machine-local
    path that other executors could not see.
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/rigwatch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *by: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as Parquet to a new folder below the shared
    checkpoint folder and read back, so later steps neither recompute them
    nor depend on the executors that computed them, and still get column
    pruning and filter pushdown. Without a checkpoint folder (a bare local
    session) the rows are cached instead. Columns in ``by`` partition the files.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.persist()
    path = scratch_path(spark, "stage")
    if _stages.blocks:
        _stages.blocks[-1].append(path)
    df.write.partitionBy(*by).parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`materialize` writes inside the block when it ends.

    For jobs whose results are stored or collected by then: nothing that reads
    the materialised rows may be used afterwards. Jobs in other threads keep theirs.
    """
    _stages.blocks.append([])
    try:
        yield
    finally:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in _stages.blocks.pop():
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
