"""Landing monthly files as the source publishes them.

The stream is the source catalog: each new catalog row announces a published monthly file. A
micro-batch handles its announcements in ``published_at`` order: months already landed are
skipped, files readable in full are landed whole (one job, dynamic partition overwrite by month,
so a file offered twice lands once), and files that are cut short or fail while being
read are written to an ``unreadable`` report instead of staging. The checkpoint keeps progress across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.plans.ingest import land_files
from tripstack.sources.staging import StagingArea
from tripstack.streaming.sources import is_single_file, read_parquet_stream
from tripstack.workspace import path_exists

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("bytes_readable", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField(S.SOURCE_MONTH, T.StringType()),
    ]
)


def land_announcements(batch: DataFrame, batch_id: int, trips: DataFrame, staging: StagingArea) -> None:
    """Land the files announced in one micro-batch of catalog rows."""
    spark = batch.sparkSession
    files = (
        batch.select("file_name", "source_month", "content_length", "bytes_readable", "published_at")
        .orderBy("published_at", "file_name")
        .collect()
    )
    landed = staging.landed_months()
    todo, bad = {}, []
    for f in files:
        if f.source_month in landed or f.source_month in todo:
            continue
        if f.bytes_readable == f.content_length:
            todo[f.source_month] = f
        else:
            bad.append((f.file_name, f.content_length, f.bytes_readable, "cut short", batch_id, f.source_month))
    if todo:
        errors = land_files(staging, trips, {m: f.file_name for m, f in todo.items()})
        done = {m: f for m, f in todo.items() if m not in errors}
        counts = staging.month_counts(list(done))
        staging.record([(f.file_name, m, f.content_length, counts[m], batch_id) for m, f in done.items()])
        bad += [
            (f.file_name, f.content_length, f.bytes_readable, errors[m], batch_id, m) for m, f in todo.items() if m in errors
        ]
    if bad:
        (
            spark.createDataFrame(bad, REPORT_SCHEMA)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(S.SOURCE_MONTH)
            .parquet(f"{staging.root}/unreadable")
        )


def run_until_drained(
    spark: SparkSession,
    catalog_path: str,
    catalog_schema: T.StructType,
    trips: DataFrame,
    staging: StagingArea,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Follow the catalog under ``catalog_path`` and land every announced month until drained."""
    events = read_parquet_stream(
        spark, catalog_path, catalog_schema, single_file=is_single_file(spark, catalog_path),
        max_files_per_trigger=max_files_per_trigger,
    )
    q = (
        events.writeStream.foreachBatch(lambda b, i: land_announcements(b, i, trips, staging))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    # a catalog file that grew after the stream had read it is not read again: offer what it lists now
    land_announcements(spark.read.schema(catalog_schema).parquet(catalog_path), -1, trips, staging)


def unreadable_report(spark: SparkSession, staging: StagingArea) -> DataFrame:
    """Cut-short files the stream refused to land."""
    path = f"{staging.root}/unreadable"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(path)
