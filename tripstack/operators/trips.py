"""Per-trip derived columns and data-quality counts over stacked monthly trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.functions.durations import elapsed, elapsed_seconds
from tripstack.functions.months import file_month, month_of

DURATION_COLUMNS = [
    "hvfhs_license_num",
    "dispatching_base_num",
    "originating_base_num",
    "request_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    "time_to_pickup",
    "time_to_arrival",
    "trip_miles",
    "trip_time",
    "driver_pay",
]


def trip_durations(df: DataFrame) -> DataFrame:
    """Wait (request to pickup) and ride (pickup to dropoff) beside dispatch, distance and pay."""
    return df.withColumns(
        {
            "time_to_pickup": elapsed("request_datetime", "pickup_datetime"),
            "time_to_arrival": elapsed("pickup_datetime", "dropoff_datetime"),
        }
    ).select(*DURATION_COLUMNS)


def duration_checks(df: DataFrame) -> DataFrame:
    """Per monthly file: rows, missing waits, negative waits, negative and zero-length rides.

    Comparisons are made on the timestamps themselves (pickup before request is a negative wait),
    which is exact and avoids building intervals.
    """
    req, pick, drop = F.col("request_datetime"), F.col("pickup_datetime"), F.col("dropoff_datetime")
    return (
        df.withColumn(S.SOURCE_MONTH, file_month(S.SOURCE_FILE))
        .groupBy(S.SOURCE_MONTH)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(req.isNull() | pick.isNull()).alias("null_wait"),
            F.count_if(pick < req).alias("negative_wait"),
            F.count_if(drop < pick).alias("negative_ride"),
            F.count_if(drop == pick).alias("zero_ride"),
        )
    )


def monthly_row_counts(df: DataFrame) -> DataFrame:
    """Per monthly file: rows (repeats included) and rows whose pickup lies outside the file's month."""
    month = file_month(S.SOURCE_FILE)
    return (
        df.groupBy(S.SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(month_of("pickup_datetime") != month).alias("n_late"),
        )
        .select(file_month(S.SOURCE_FILE).alias(S.SOURCE_MONTH), S.SOURCE_FILE, "n_rows", "n_late")
    )


def late_trip_rows(df: DataFrame) -> DataFrame:
    """Rows per (file month, pickup month) pair where the two months differ."""
    return (
        df.select(
            file_month(S.SOURCE_FILE).alias(S.SOURCE_MONTH),
            month_of("pickup_datetime").alias("pickup_month"),
        )
        .filter(F.col(S.SOURCE_MONTH) != F.col("pickup_month"))
        .groupBy(S.SOURCE_MONTH, "pickup_month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


DUPLICATE_REPORT_COLUMNS = [
    "source_file",
    "hvfhs_license_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "driver_pay",
]


def duplicate_trip_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows occurring more than once (all columns equal), with their number of copies.

    One grouping over all columns. Copies are added up before the shuffle, so a row repeated very
    often does not crowd one task. Nulls count as equal, and so do NaN values.
    """
    cols = columns or [c for c in df.columns if c not in (S.SOURCE_PATH, S.SOURCE_ROW)]
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select(*[c for c in DUPLICATE_REPORT_COLUMNS if c in cols], "n_copies")
    )


def select_trip_file(df: DataFrame, file_name: str, check: bool = True) -> DataFrame:
    """Rows of one monthly file (exact name); ``FileNotFoundError`` when the file has no rows.

    With ``check=False`` the caller takes over the emptiness check (for instance from a count it
    needs anyway).
    """
    rows = df.filter(F.col(S.SOURCE_FILE) == F.lit(file_name))
    if check and rows.limit(1).count() == 0:
        raise FileNotFoundError(f"no trip file named {file_name!r}")
    return rows


def trip_time_mismatch(df: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Per monthly file: rows whose reported ``trip_time`` strays from dropoff - pickup.

    The files carry both the reported seconds on trip and the two timestamps; they should agree
    to within a second. ``n_mismatch`` counts rows further apart than ``tolerance_seconds``,
    ``n_zero_trip_time`` rows reporting zero seconds, and ``max_abs_diff_seconds`` the largest gap.
    The elapsed time is taken on the zone-less wall clock, exact to the microsecond.
    """
    gap = F.abs(F.col("trip_time").cast("double") - elapsed_seconds("pickup_datetime", "dropoff_datetime"))
    return (
        df.withColumn(S.SOURCE_MONTH, file_month(S.SOURCE_FILE))
        .withColumn("_gap", gap)
        .groupBy(S.SOURCE_MONTH)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_gap") > F.lit(float(tolerance_seconds))).alias("n_mismatch"),
            F.count_if(F.col("trip_time") == 0).alias("n_zero_trip_time"),
            F.max("_gap").alias("max_abs_diff_seconds"),
        )
    )


BASE_COLUMNS = ["dispatching_base_num", "originating_base_num"]


def base_spelling_variants(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Base codes written in more than one way (case or surrounding blanks), with rows per spelling.

    The raw layer copies codes unchanged, so ``B02764``, ``b02764`` and ``B02764 `` stay three
    values; this report shows where that happens. Rows are first counted per distinct spelling -
    an aggregation combined map-side, whose result is as small as the set of codes - and only
    that small table is grouped by the normalised code.
    """
    cols = columns or BASE_COLUMNS
    spellings = None
    for c in cols:
        part = (
            df.filter(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("spelling"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(c).alias("column_name"), "spelling", "n_rows")
        )
        spellings = part if spellings is None else spellings.unionByName(part)
    normalised = spellings.withColumn("base_code", F.upper(F.trim(F.col("spelling"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "base_code"))
    return (
        normalised.withColumn("n_spellings", variants)
        .filter(F.col("n_spellings") > 1)
        .select("column_name", "base_code", "spelling", "n_rows")
    )
