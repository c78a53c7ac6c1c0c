"""Feeding the four raw tables from a stream of trip rows.

Each micro-batch is numbered with ``assign_trip_id`` (dense within the batch) and shifted by the
number of rows of all earlier batches, read from a small batch ledger; so ids are unique and
cover 0 to n-1 across batches. The four tables are partitioned by ``processed_date`` and
``batch_id`` and written with dynamic partition overwrite, and the ledger entry for a batch is
written last: a batch replayed after a crash rewrites exactly its own partitions with the same
ids, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.operators.contexts import rejoin_raw_tables, split_by_context
from tripstack.operators.keys import assign_trip_id, plan_trip_ids, release, resolve_processed_date, stamp_processed_date
from tripstack.plans.raw_layer import read_stored, run_together, table_path
from tripstack.streaming.sources import is_single_file, read_parquet_stream
from tripstack.workspace import path_exists

BATCH_COL = "batch_id"
#: Files of one micro-batch, which is held while its tables are written; the others wait for the next.
FILES_PER_BATCH = 8
LEDGER_SCHEMA = T.StructType([T.StructField("n_rows", T.LongType()), T.StructField(BATCH_COL, T.LongType())])


def _ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/_batches"


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def rows_before(spark: SparkSession, root: str, batch_id: int) -> int:
    """Rows written by all batches before ``batch_id``."""
    path = _ledger_path(root)
    if not path_exists(spark, path):
        return 0
    got = spark.read.schema(LEDGER_SCHEMA).parquet(path).filter(F.col(BATCH_COL) < batch_id).agg(F.sum("n_rows")).first()[0]
    return int(got or 0)


def write_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    processed_date: str,
    contexts: Mapping[str, list[str]],
) -> None:
    """Number, stamp, split and write one micro-batch, then record it in the ledger."""
    spark = batch.sparkSession
    batch = batch.persist()
    plan = None
    try:
        n = batch.count()
        if n:
            offset = rows_before(spark, root, batch_id)
            plan = plan_trip_ids(batch, reliable=False)
            numbered = assign_trip_id(batch, plan=plan).withColumn(S.TRIP_KEY, F.col(S.TRIP_KEY) + F.lit(offset))
            stamped = stamp_processed_date(numbered.drop(S.SOURCE_MONTH), processed_date)
            tables = {
                name: df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
                for name, df in split_by_context(stamped, contexts).items()
            }
            run_together(
                [
                    (lambda df=df, name=name: write_partitioned(df, table_path(root, name), [S.PARTITION_COL, BATCH_COL]))
                    for name, df in tables.items()
                ]
            )
        (
            spark.createDataFrame([(n, batch_id)], LEDGER_SCHEMA)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(_ledger_path(root))
        )
    finally:
        if plan is not None:
            release(plan)
        batch.unpersist()


def run_until_drained(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    root: str,
    checkpoint: str,
    processed_date=None,
    contexts: Mapping[str, list[str]] | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Stream the trip files under ``path`` into the raw layer at ``root`` until none are left."""
    date = resolve_processed_date(processed_date)
    contexts = dict(contexts or S.DEFAULT_CONTEXTS)
    src = read_parquet_stream(
        spark, path, schema, single_file=is_single_file(spark, path),
        max_files_per_trigger=max_files_per_trigger, lineage=True,
    )
    q = (
        src.writeStream.foreachBatch(lambda b, i: write_batch(b, i, root, date, contexts))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_rejoined(
    spark: SparkSession, root: str, processed_date=None, contexts: Mapping[str, list[str]] | None = None
) -> DataFrame:
    """The streamed raw tables of one date, read back and rejoined."""
    date = resolve_processed_date(processed_date)
    tables = {
        name: read_stored(spark, table_path(root, name), [f"{S.PARTITION_COL}={date}"], columns)
        for name, columns in (contexts or S.DEFAULT_CONTEXTS).items()
    }
    return rejoin_raw_tables(tables)
