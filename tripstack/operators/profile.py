"""Profiles: counts, schema listing, null shares, table shapes and schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.functions.durations import elapsed_seconds
from tripstack.functions.months import file_month
from tripstack.functions.nulls import is_missing


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row counted, repeated rows included (the scan reads no columns)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, exact name, Spark type name and declared nullability.

    ``nullable`` is the schema's flag, not a statement about observed values; see ``null_profile``.
    Reads no rows.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def _pct(count_col: str, total_col: str):
    return F.bround(F.try_divide(F.col(count_col) * F.lit(100.0), F.col(total_col)), 2)


def missing_counts(fields: list[T.StructField]) -> list:
    return [F.count_if(is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)]


def _unpivot(fields: list[T.StructField], keep: list[str]) -> list:
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"_m{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return [*keep, F.inline(entries)]


def null_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per column: Spark type, count of null (or NaN in floating columns) and its share 0-100.

    One aggregation over the input - a single scan with map-side partial aggregation - then an
    unpivot of the one-row result. ``null_pct`` is rounded half-even to 2 decimals and is null for
    an empty input. Empty or blank strings are values.
    """
    wanted = None if columns is None else set(columns)
    fields = [f for f in df.schema.fields if wanted is None or f.name in wanted]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *missing_counts(fields))
    return profile_from_counts(agg, fields)


def profile_from_counts(agg: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Unpivot a one-row aggregate of ``_rows`` and ``missing_counts`` into the null profile."""
    return agg.select(*_unpivot(fields, ["_rows"])).select(
        "column_name", "dtype", "null_count", _pct("null_count", "_rows").alias("null_pct")
    )


def monthly_null_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Null counts and shares of each trip column per monthly file.

    ``all_null`` marks a column that is empty for the whole month, which is how a column that
    appears or vanishes between months shows up in the stacked table.
    """
    cols = list(columns) if columns is not None else [c for c in S.TRIP_COLUMNS if c in df.columns]
    by_name = {f.name: f for f in df.schema.fields}
    fields = [by_name[c] for c in cols]
    agg = (
        df.withColumn(S.SOURCE_MONTH, file_month(S.SOURCE_FILE))
        .groupBy(S.SOURCE_MONTH)
        .agg(F.count(F.lit(1)).alias("n_rows"), *missing_counts(fields))
    )
    return agg.select(*_unpivot(fields, [S.SOURCE_MONTH, "n_rows"])).select(
        S.SOURCE_MONTH,
        "column_name",
        "n_rows",
        "null_count",
        _pct("null_count", "n_rows").alias("null_pct"),
        (F.col("null_count") == F.col("n_rows")).alias("all_null"),
    )


def month_drift(df: DataFrame) -> DataFrame:
    """How far each trip column's values moved from one monthly file to the next, from 0 (equal shares) to 1.

    For text and zone ids the distance is half the summed difference of all values' shares; for numbers, and for
    times by their time of day, the largest difference of the shares up to any value. Nulls and NaN are left out and
    reported as ``missing_share``. Equal values are added up before they are shuffled, and only the distinct values
    of one column in two months ever meet in one task.
    """
    entries = []
    for name, kind in S.TRIP_COLUMN_TYPES:
        c, text, number = F.col(name), F.lit(None).cast("string"), F.lit(None).cast("double")
        if kind == "string" or name in ("PULocationID", "DOLocationID"):
            text = c.cast("string")
        elif kind == "timestamp_ntz":
            number = elapsed_seconds(F.date_trunc("day", c).cast("timestamp_ntz"), c)
        else:
            number = F.nanvl(c.cast("double"), number)
        entries.append(F.struct(F.lit(name).alias("column_name"), text.alias("text"), number.alias("number")))
    values = df.select(file_month(S.SOURCE_FILE).alias(S.SOURCE_MONTH), F.inline(F.array(*entries)))
    counts = values.groupBy(S.SOURCE_MONTH, "column_name", "text", "number").agg(F.count("*").alias("n")).checkpoint()

    column = [S.SOURCE_MONTH, "column_name"]
    missing = F.col("text").isNull() & F.col("number").isNull()
    totals = counts.groupBy(*column).agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing"))
    in_order = Window.partitionBy("column_name").orderBy(S.SOURCE_MONTH)
    share = F.col("missing") / F.col("rows")
    totals = totals.select(
        *column,
        (F.col("rows") - F.col("missing")).alias("present"),
        F.lag(S.SOURCE_MONTH).over(in_order).alias("previous_month"),
        F.lead(S.SOURCE_MONTH).over(in_order).alias("next_month"),
        share.alias("missing_share"),
        F.lag(share).over(in_order).alias("previous_missing_share"),
    ).checkpoint()

    shares = counts.where(~missing).join(F.broadcast(totals), column).withColumn("share", F.col("n") / F.col("present"))
    sides = shares.select(*column, "text", "number", "share").unionByName(
        shares.select(F.col("next_month").alias(S.SOURCE_MONTH), "column_name", "text", "number", (-F.col("share")).alias("share"))
    )
    moved = sides.groupBy(*column, "text", "number").agg(F.sum("share").alias("moved"))
    up_to = F.sum("moved").over(Window.partitionBy(*column).orderBy("number").rowsBetween(Window.unboundedPreceding, 0))
    distances = (
        moved.withColumn("up_to", F.when(F.col("text").isNull(), F.abs(up_to)))
        .groupBy(*column)
        .agg(F.least(F.coalesce(F.max("up_to"), F.sum(F.abs("moved")) / 2), F.lit(1.0)).alias("distance"))
    )
    both = totals.alias("t").join(
        totals.select(F.col(S.SOURCE_MONTH).alias("previous_month"), "column_name", F.col("present").alias("before")), ["previous_month", "column_name"]
    )
    distance = F.when((F.col("present") > 0) & (F.col("before") > 0), F.col("distance"))
    return both.join(distances, column, "left").select(
        *column, "previous_month", "missing_share", "previous_missing_share", distance.alias("distance")
    ).select(S.SOURCE_MONTH, "column_name", "previous_month", "missing_share", "previous_missing_share", "distance")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``n_rows`` and ``n_columns``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_schema_frame(spark: SparkSession, expected: list[tuple[str, str]] | None = None) -> DataFrame:
    """The expected columns as a small table ``column_name, expected_type``."""
    return spark.createDataFrame(expected or S.TRIP_COLUMN_TYPES, "column_name string, expected_type string")


def schema_drift_report(
    file_columns: DataFrame, expected: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Columns per file that are missing, extra, or stored under another type than expected.

    ``file_columns`` lists each file's stored schema (``file_name, column_name, data_type``).
    Names compare exactly, so a case-only difference is a missing plus an extra column. Missing
    columns come from each file's own (schema-sized) name set, never from pairing every file with
    every expected column.
    """
    expected = expected or S.TRIP_COLUMN_TYPES
    spark = file_columns.sparkSession
    exp = F.broadcast(expected_schema_frame(spark, expected))
    stored = file_columns.select("file_name", "column_name", F.col("data_type").alias("stored_type")).distinct()

    present = stored.join(exp, "column_name", "left").select(
        "file_name",
        "column_name",
        F.when(F.col("expected_type").isNull(), F.lit("extra"))
        .when(F.col("expected_type") != F.col("stored_type"), F.lit("type"))
        .alias("problem"),
        "expected_type",
        "stored_type",
    ).filter(F.col("problem").isNotNull())

    names = F.array(*[F.lit(n) for n, _ in expected])
    missing = (
        stored.groupBy("file_name")
        .agg(F.collect_set("column_name").alias("_stored"))
        .select("file_name", F.explode(F.array_except(names, F.col("_stored"))).alias("column_name"))
        .join(exp, "column_name", "inner")
        .select(
            "file_name",
            "column_name",
            F.lit("missing").alias("problem"),
            "expected_type",
            F.lit(None).cast("string").alias("stored_type"),
        )
    )
    return present.unionByName(missing)
