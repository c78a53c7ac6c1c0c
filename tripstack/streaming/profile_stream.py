"""Monthly row counts and the null profile, kept current while trip rows stream in.

Both are stateful streaming aggregations in complete mode; each micro-batch replaces the sink
with the current totals. Counts group by the month of the file a row arrived in, not by its
pickup time, so no watermark applies and no late row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.functions.months import file_month
from tripstack.operators.profile import missing_counts, profile_from_counts
from tripstack.streaming.sources import is_single_file, read_parquet_stream


def _drain(agg: DataFrame, out: str, checkpoint: str, shape) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(out)

    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def monthly_row_counts(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream trip rows from ``path`` until drained; per-month row counts read back from ``out``."""
    src = read_parquet_stream(
        spark, path, schema, single_file=is_single_file(spark, path), max_files_per_trigger=max_files_per_trigger
    )
    agg = src.groupBy(file_month(S.SOURCE_FILE).alias(S.SOURCE_MONTH)).agg(F.count(F.lit(1)).alias("n_rows"))
    _drain(agg, out, checkpoint, lambda b: b)
    return spark.read.parquet(out).select(S.SOURCE_MONTH, "n_rows")


def null_profile(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream trip rows from ``path`` until drained; the null profile read back from ``out``."""
    src = read_parquet_stream(
        spark, path, schema, single_file=is_single_file(spark, path), max_files_per_trigger=max_files_per_trigger
    )
    fields = list(schema.fields)
    agg = src.agg(F.count(F.lit(1)).alias("_rows"), *missing_counts(fields))
    _drain(agg, out, checkpoint, lambda b: profile_from_counts(b, fields))
    return spark.read.parquet(out).select("column_name", "dtype", "null_count", "null_pct")
