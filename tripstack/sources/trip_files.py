"""Parquet sources for trip data, with optional storage lineage.

Lineage columns say where each row is stored: ``source_path`` (the file) and ``source_row`` (the
row's position in that file, from Spark's ``_metadata.row_index``). They give every row occurrence
a stable identity, independent of how files are split into tasks, which the trip-id numbering and
the repeatable sample rely on. They must be taken on the scan itself, before any filter or
aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.functions.months import expand_months


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema; a missing path raises ``PATH_NOT_FOUND``."""
    return spark.read.parquet(path)


def _with_lineage(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            S.SOURCE_PATH: F.col("_metadata.file_path"),
            S.SOURCE_ROW: F.col("_metadata.row_index"),
        }
    )


def read_trip_table(spark: SparkSession, path: str, lineage: bool = False) -> DataFrame:
    """Read stacked trip records that already carry a ``source_file`` column.

    With ``lineage=True`` the storage position columns are added on the scan.
    """
    df = spark.read.parquet(path)
    return _with_lineage(df) if lineage else df


def read_trip_files(
    spark: SparkSession,
    paths: Iterable[str],
    schema: T.StructType | None = None,
    lineage: bool = True,
) -> DataFrame:
    """Read monthly trip files as one table, tagging each row with its file name.

    The files are read under one explicit schema (the expected trip schema by default): a column a
    file lacks reads as null, instead of Spark silently dropping columns missing from the one
    footer it would otherwise infer from. Integer and floating columns are read at their widest
    width - so a file storing ``bigint`` where the schema says ``int`` still reads - and then cast
    to the schema; a value that does not fit fails the read. A missing path is an error.
    """
    paths = list(paths)
    if not paths:
        raise ValueError("no trip files to read")
    target = schema or S.trip_schema()
    df = spark.read.schema(widened_schema(target)).parquet(*paths)
    df = df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields],
        F.col("_metadata.file_name").alias(S.SOURCE_FILE),
        F.col("_metadata"),
    )
    df = _with_lineage(df) if lineage else df
    return df.drop("_metadata")


def widened_schema(schema: T.StructType) -> T.StructType:
    """The schema with integer columns as ``bigint`` and floating columns as ``double``."""
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    floats = (T.FloatType, T.DoubleType)

    def widen(t: T.DataType) -> T.DataType:
        if isinstance(t, ints):
            return T.LongType()
        if isinstance(t, floats):
            return T.DoubleType()
        return t

    return T.StructType([T.StructField(f.name, widen(f.dataType), True) for f in schema.fields])


def read_month_range(
    spark: SparkSession, root: str, start: str, end: str, schema: T.StructType | None = None, lineage: bool = True
) -> DataFrame:
    """Read the monthly files from ``start`` to ``end`` inclusive under ``root`` as one table.

    The range is checked (``ValueError`` if invalid or reversed) before any file is touched; a
    month whose file is missing makes the read fail instead of silently returning fewer months.
    """
    return read_trip_files(spark, month_file_paths(root, expand_months(start, end)), schema, lineage)


def month_file_paths(root: str, months: Iterable[str]) -> list[str]:
    """Paths of the monthly files for the given ``yyyy-MM`` months under ``root``."""
    root = root.rstrip("/")
    return [f"{root}/{S.month_file_name(m)}" for m in months]


def conform_to_trip_schema(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The 25 trip columns under the expected types, plus the ``keep`` columns in front.

    A missing column becomes a typed null; a present one is cast to the expected type.
    """
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for name, type_name in S.TRIP_COLUMN_TYPES:
        t = S.spark_type(type_name)
        if name in present:
            cols.append(F.col(name).cast(t).alias(name))
        else:
            cols.append(F.lit(None).cast(t).alias(name))
    return df.select(*cols)
