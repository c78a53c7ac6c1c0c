"""Raw tables that are joined again without moving a row.

All context tables are catalog tables with the same buckets of trip ids. Writing them shuffles each table once;
after that, every join of theirs on ``trip_id`` reads matching buckets side by side. It pays where the wide table
is rebuilt often. Sessions that share the catalog share the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.plans.raw_layer import run_together


def write_bucketed_tables(
    numbered: DataFrame, contexts: Mapping[str, list[str]], database: str, buckets: int = 200, location: str | None = None
) -> None:
    """Write one run date's context tables to a new ``database``; a table that exists already is an error.

    Choose ``buckets`` so that one bucket of the widest table fits a task, about its size in gigabytes times eight.
    """
    spark = numbered.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
    run_together(
        [
            (lambda name=name, columns=columns: numbered.select(S.TRIP_KEY, S.PARTITION_COL, *columns)
             .repartition(buckets, S.TRIP_KEY).write.bucketBy(buckets, S.TRIP_KEY).sortBy(S.TRIP_KEY).saveAsTable(f"{database}.{name}"))
            for name, columns in contexts.items()
        ]
    )


def rejoin_bucketed_tables(spark: SparkSession, contexts: Mapping[str, list[str]], database: str) -> DataFrame:
    """The wide trip table from the bucketed tables of one run date, bucket by bucket."""
    names = list(contexts)
    wide = spark.table(f"{database}.{names[0]}")
    for name in names[1:]:
        wide = wide.join(spark.table(f"{database}.{name}").drop(S.PARTITION_COL).hint("merge"), S.TRIP_KEY)
    return wide.select(S.TRIP_KEY, S.PARTITION_COL, *(F.col(c) for c in S.TRIP_COLUMNS))
