"""What readers of a table see: one small file names the folders that belong to it.

Writers put rows into folders of their own, which nobody reads yet, and then publish them: the next numbered
file under ``published`` appears whole or not at all. So a job that stops at any point leaves readers the old
state, and one change can replace parts of several tables at once. If two jobs publish at the same time, the
second one finds its number taken, looks at what the first one published, and applies its change to that.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

WRITE = "write"
#: Folders that a task fills at the same time; it sorts only the rows of any further ones.
OPEN_FOLDERS = 64
_OPEN_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def new_write() -> str:
    """Folder name of one write, as a partition folder so that Spark can read several writes as one table."""
    return f"{WRITE}=w{uuid.uuid4().hex[:16]}"


def write_partitioned(rows: DataFrame, folder: str, columns: list[str]) -> None:
    """Write rows to a new folder, with a folder in it for each value of ``columns``.

    Tasks keep the files of several folders open, so they needn't hold and sort all of their rows first. This
    raises a setting of the session, which changes no result.
    """
    conf = rows.sparkSession.conf
    if int(conf.get(_OPEN_SETTING)) < OPEN_FOLDERS:
        conf.set(_OPEN_SETTING, OPEN_FOLDERS)
    rows.write.partitionBy(*columns).parquet(folder)


def partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Partition folders ``depth`` levels below a folder, relative to it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder + "/*=*" * depth)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted("/".join(str(f.getPath().toString()).split("/")[-depth:]) for f in found or [])


class Published:
    """The published state of the tables under one root: a dictionary that JSON can hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = f"{root.rstrip('/')}/published"
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._keep_existing = spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        self._io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils

    def read(self) -> dict:
        """The state as last published; empty before the first time."""
        return self._latest()[1]

    def update(self, change: Callable[[dict], dict]) -> dict:
        """Publish what ``change`` makes of the current state, and return it."""
        while True:
            number, state = self._latest()
            new = change(state)
            if new == state or self._create(number + 1, json.dumps(new)):
                return new

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.folder}/{name}")

    def _latest(self) -> tuple[int, dict]:
        pattern = self._path("*.json")
        files = pattern.getFileSystem(self._conf).globStatus(pattern)
        number = max((int(f.getPath().getName().removesuffix(".json")) for f in files or []), default=0)
        if not number:
            return 0, {}
        path = self._path(f"{number:012d}.json")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return number, json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _create(self, number: int, text: str) -> bool:
        """Make a numbered file appear with its whole content, unless another job was first."""
        draft, path = self._path(f".{uuid.uuid4().hex}"), self._path(f"{number:012d}.json")
        fs = path.getFileSystem(self._conf)
        stream = fs.create(draft, False)
        stream.write(text.encode())
        stream.close()
        context = self._hadoop.FileContext.getFileContext(path.toUri(), self._conf)
        try:
            context.rename(fs.makeQualified(draft), fs.makeQualified(path), self._keep_existing)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception.getClass()):
                raise
            fs.delete(draft, False)
            return False
