"""Exploring one monthly file: schema and null shares from a sample, and a quick duration check."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.functions.nulls import is_missing
from tripstack.operators.profile import describe_schema, row_count
from tripstack.operators.sampling import preview, random_sample
from tripstack.operators.trips import select_trip_file, trip_durations

log = logging.getLogger(__name__)


def _count_file(rows: DataFrame, source_file: str) -> int:
    total = row_count(rows).first()[0]
    if total == 0:
        raise FileNotFoundError(f"no trip file named {source_file!r}")
    log.warning("%s holds %d rows", source_file, total)
    return total


def explore_trip_month(
    trips: DataFrame, source_file: str, n: int = 50_000, seed: int = 0, columns: list[str] | None = None
) -> DataFrame:
    """Schema of one file with declared nullability, and null shares estimated from a sample.

    The file's rows are counted, its schema listed, and one uniform sample of ``min(n, rows)``
    rows drawn; a single aggregation over that sample gives every column's null share (null, or
    NaN in floating columns), exact when the file has at most ``n`` rows.
    """
    cols = columns or [c for c in S.TRIP_COLUMNS if c in trips.columns]
    rows = select_trip_file(trips, source_file, check=False)
    total = _count_file(rows, source_file)
    sample = random_sample(rows, n, seed, total=total)
    fields = [f for f in rows.schema.fields if f.name in cols]
    agg = sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        *[F.count_if(is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    shares = agg.select(
        "sample_rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("_missing"))
                    for i, f in enumerate(fields)
                ]
            )
        ),
    )
    schema = describe_schema(rows.select(*[f.name for f in fields]))
    return schema.join(shares, "column_name", "inner").select(
        "position",
        "column_name",
        "data_type",
        "nullable",
        F.col("sample_rows").cast("bigint").alias("sample_rows"),
        F.try_divide(F.col("_missing") * F.lit(100.0), F.col("sample_rows")).alias("null_pct"),
    )


@dataclass
class MonthCheck:
    """Result of a quick check of one monthly file."""

    total_rows: int
    rows: DataFrame


def data_check_month(trips: DataFrame, source_file: str, n: int = 10) -> MonthCheck:
    """The file's total row count, and ``n`` of its rows with waiting and travel times."""
    rows = select_trip_file(trips, source_file, check=False)
    total = _count_file(rows, source_file)
    return MonthCheck(total, preview(trip_durations(rows), n))
