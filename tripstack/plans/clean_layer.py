"""The clean trip table: one row per trip, codes written one way, impossible rides set aside.

Trips are compared in all their columns with one grouping, which adds up copies before its shuffle. One write
then fills both tables, the clean one and the quarantine, each partitioned by the month the trip took place;
they are published together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.functions.months import month_of
from tripstack.sources.published import Published, new_write, partition_folders

PICKUP_MONTH = "pickup_month"
CLEAN, QUARANTINE = "clean_trips", "quarantined_trips"
_COLUMNS = [S.TRIP_KEY, S.PARTITION_COL, PICKUP_MONTH, *S.TRIP_COLUMNS]


def uniform_code(text: Column) -> Column:
    """A code without outer blanks and in capitals (a-z only); null if nothing is left."""
    code = F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(code != "", code)


def distinct_trips(rejoined: DataFrame) -> DataFrame:
    """One row per trip of one processed date, with uniform codes, its smallest ``trip_id`` and ``pickup_month``.

    Rows are one trip if they agree in all trip columns after their codes are made uniform; null equals null, NaN
    equals NaN and -0.0 equals 0.0.
    """
    codes = {name: uniform_code(F.col(name)) for name, kind in S.TRIP_COLUMN_TYPES if kind == "string"}
    trips = rejoined.withColumns(codes).groupBy(S.PARTITION_COL, *S.TRIP_COLUMNS).agg(F.min(S.TRIP_KEY).alias(S.TRIP_KEY))
    return trips.withColumn(PICKUP_MONTH, month_of("pickup_datetime")).select(*_COLUMNS)


def write_clean_layer(rejoined: DataFrame, root: str) -> None:
    """Write the trips of one processed date to the clean table and the quarantine under ``root``, replacing both.

    A trip that ends before it starts goes to quarantine; every other trip is clean, also without either time.
    """
    spark = rejoined.sparkSession
    backwards = F.coalesce(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(False))
    table = F.when(backwards, QUARANTINE).otherwise(CLEAN).alias("table")
    write = new_write()
    distinct_trips(rejoined).select("*", table).write.partitionBy("table", PICKUP_MONTH).parquet(f"{root}/{write}")
    tables = {f"{name}": [] for name in (CLEAN, QUARANTINE)}
    for folder in partition_folders(spark, f"{root}/{write}", 2):
        tables[folder.split("/")[0].partition("=")[2]].append(f"{write}/{folder}")
    Published(spark, root).update(lambda _: tables)


def read_clean_layer(spark: SparkSession, root: str, table: str = CLEAN) -> DataFrame:
    """The clean trips or the quarantined ones, as last written."""
    keys = [T.StructField(S.TRIP_KEY, T.LongType()), *(T.StructField(c, T.StringType()) for c in (S.PARTITION_COL, PICKUP_MONTH))]
    schema = T.StructType(keys + S.trip_schema().fields)
    folders = Published(spark, root).read()[table]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/{f}" for f in folders)).select(*_COLUMNS)
