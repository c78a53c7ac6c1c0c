"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file path (``a.parquet`` becomes ``a.parque[t]``).

    The streaming file source wants a folder or a glob; this lets it follow a single file too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    single_file: bool = False,
    max_files_per_trigger: int | None = None,
    lineage: bool = False,
) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (or of one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(exact_file_glob(path) if single_file else path)
    if lineage:
        df = df.withColumns({S.SOURCE_PATH: F.col("_metadata.file_path"), S.SOURCE_ROW: F.col("_metadata.row_index")})
    return df


def is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
