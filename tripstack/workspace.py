"""Where jobs put the tables they write when the caller gives no location.

Written tables go under the shared folder the cluster names in ``spark.checkpoint.dir``, never a
machine-local temporary folder: every executor and a restarted driver can reach it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or else one in its warehouse, which is shared too."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], None]]]:
    """Two functions for the steps of a long job: one stores a table, the other frees its disk when no step needs it any more.

    What is left at the end of the block is freed too. Inside the block Spark also removes the shuffled rows of each
    action when it ends, so that the job takes as much disk as its largest step, not as all of them.
    """
    folders: dict[int, tuple[DataFrame, str]] = {}

    def store(rows: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, name)
        rows.write.parquet(folder)
        stored = spark.read.schema(rows.schema).parquet(folder)
        folders[id(stored)] = stored, folder
        return stored

    def free(stored: DataFrame) -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop(id(stored))[1])
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield store, free
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
        for stored, _ in list(folders.values()):
            free(stored)
