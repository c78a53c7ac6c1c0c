"""Month-range requests of the landing job: validation, expansion and what is still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.functions.months import month_ordinal, month_valid, normalise_month, ordinal_to_month, parse_month


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with their normalised ends, month count and problem (null when valid).

    One row per distinct ``run_id`` (a run logged twice is one run). ``problem`` is ``bad_start``
    when the start is invalid, ``bad_end`` when only the end is, ``reversed`` when start is after
    end.
    """
    r = requests.dropDuplicates(["run_id"])
    s_ok, e_ok = month_valid("start_month"), month_valid("end_month")
    s_o, e_o = month_ordinal("start_month"), month_ordinal("end_month")
    problem = (
        F.when(~s_ok, F.lit("bad_start"))
        .when(~e_ok, F.lit("bad_end"))
        .when(s_o > e_o, F.lit("reversed"))
    )
    return r.select(
        "*",
        normalise_month("start_month").alias("start_norm"),
        normalise_month("end_month").alias("end_norm"),
        s_o.alias("_start_ord"),
        e_o.alias("_end_ord"),
        problem.alias("problem"),
    ).withColumn(
        "n_months", F.when(F.col("problem").isNull(), (F.col("_end_ord") - F.col("_start_ord") + 1).cast("int"))
    )


def validate_ingest_requests(requests: DataFrame) -> DataFrame:
    """Per run: ``start_norm``, ``end_norm`` (``yyyy-MM`` when valid), ``n_months`` and ``problem``."""
    return checked_requests(requests).select("run_id", "start_norm", "end_norm", "n_months", "problem")


def expand_month_requests(requests: DataFrame) -> DataFrame:
    """One row per (run, month) of each valid request, months ascending with a 0-based index.

    An invalid request gives one row with null month and index. Expansion is an ``explode`` of
    an integer sequence of month ordinals, so it rolls over the year without date parsing.
    """
    c = checked_requests(requests)
    valid = F.col("problem").isNull()
    months = F.when(valid, F.sequence(F.col("_start_ord"), F.col("_end_ord")))
    return c.select("run_id", valid.alias("is_valid"), F.posexplode_outer(months).alias("_i", "_o")).select(
        "run_id",
        ordinal_to_month(F.col("_o")).alias(S.SOURCE_MONTH),
        F.col("_i").cast("int").alias("month_index"),
        "is_valid",
    )


def month_range_frame(spark: SparkSession, start: str, end: str) -> DataFrame:
    """``month_index, source_month`` for an inclusive range given as parameters.

    Raises ``ValueError`` for an invalid or reversed range before any data is read.
    """
    lo, hi = parse_month(start), parse_month(end)
    if lo > hi:
        raise ValueError(f"start month {start} is after end month {end}")
    return spark.range(lo, hi + 1).select(
        (F.col("id") - lo).cast("int").alias("month_index"),
        ordinal_to_month(F.col("id")).alias(S.SOURCE_MONTH),
    )


def month_plan(months: DataFrame, catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """For each month: its expected file name, whether it is landed, listed and readable."""
    file_name = F.concat(F.lit(S.FILE_PREFIX), F.col(S.SOURCE_MONTH), F.lit(S.FILE_SUFFIX))
    cat = catalog.select(
        "file_name",
        F.lit(True).alias("at_source"),
        (F.col("bytes_readable") == F.col("content_length")).alias("readable"),
        "content_length",
        "bytes_readable",
    )
    st = staged.select("file_name", "size_bytes")
    j = (
        months.withColumn("file_name", file_name)
        .join(cat, "file_name", "left")
        .join(st, "file_name", "left")
    )
    return j.select(
        *months.columns,
        "file_name",
        F.coalesce(F.col("at_source"), F.lit(False)).alias("at_source"),
        F.coalesce(F.col("readable"), F.lit(False)).alias("readable"),
        F.coalesce(F.col("size_bytes") == F.col("content_length"), F.lit(False)).alias("landed"),
        "content_length",
        "bytes_readable",
    )


def pending_months(months: DataFrame, catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """Months of the range not landed yet, with whether the source lists and can deliver each."""
    return (
        month_plan(months, catalog, staged)
        .filter(~F.col("landed"))
        .select(S.SOURCE_MONTH, "file_name", "at_source", "readable")
    )
