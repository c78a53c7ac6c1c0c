"""Profiles: counts, schema listing, null shares, shapes and schema drift on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripstack.operators.profile import describe_schema, null_profile, row_count, schema_drift_report, table_shapes
from tripstack.operators.trips import duplicate_trip_rows, trip_durations


def test_null_profile_counts_nan_and_null_but_not_blanks(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), ""), (None, " "), (2.0, None)], "x double, s string"
    )
    got = {r.column_name: (r.dtype, r.null_count, r.null_pct) for r in null_profile(df).collect()}
    assert got == {"x": ("double", 2, 50.0), "s": ("string", 1, 25.0)}


def test_null_profile_of_empty_input(spark):
    df = spark.createDataFrame([], "x double, s string")
    got = {r.column_name: (r.null_count, r.null_pct) for r in null_profile(df).collect()}
    assert got == {"x": (0, None), "s": (0, None)}
    assert row_count(df).first().n_rows == 0


def test_null_pct_rounds_half_even(spark):
    rows = [(None,)] + [(1,)] * 7
    got = null_profile(spark.createDataFrame(rows, "x int")).first().null_pct
    assert got == 12.5
    rows = [(None,)] * 1 + [(1,)] * 2
    assert null_profile(spark.createDataFrame(rows, "x int")).first().null_pct == 33.33


def test_describe_schema_keeps_names_and_flags(spark):
    df = spark.createDataFrame([(1, "a")], "PULocationID int, flag string")
    got = [tuple(r) for r in describe_schema(df).collect()]
    assert got == [(1, "PULocationID", "int", True), (2, "flag", "string", True)]


def test_table_shapes(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    got = {r.table_name: (r.n_rows, r.n_columns) for r in table_shapes({"a": a, "b": a.limit(0)}).collect()}
    assert got == {"a": (1, 2), "b": (0, 2)}


def test_schema_drift_names_compare_exactly(spark):
    cols = spark.createDataFrame(
        [
            ("f1", 1, "hvfhs_license_num", "string", True),
            ("f1", 2, "trip_time", "int", True),
            ("f1", 3, "PULocationId", "int", True),
            ("f1", 4, "extra_col", "double", True),
        ],
        "file_name string, position int, column_name string, data_type string, nullable boolean",
    )
    expected = [("hvfhs_license_num", "string"), ("trip_time", "bigint"), ("PULocationID", "int")]
    got = sorted(tuple(r) for r in schema_drift_report(cols, expected).collect())
    assert got == [
        ("f1", "PULocationID", "missing", "int", None),
        ("f1", "PULocationId", "extra", None, "int"),
        ("f1", "extra_col", "extra", None, "double"),
        ("f1", "trip_time", "type", "bigint", "int"),
    ]


def test_durations_edge_cases(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime
        rows = [
            (t(2025, 3, 9, 1, 30), t(2025, 3, 9, 3, 30), t(2025, 3, 9, 3, 40)),
            (None, t(2025, 1, 1, 10, 0), t(2025, 1, 1, 10, 5)),
            (t(2025, 1, 1, 10, 0, 5), t(2025, 1, 1, 10, 0, 0, 250000), t(2025, 1, 1, 10, 0, 0, 250000)),
        ]
        df = spark.createDataFrame(rows, "request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
        df = df.withColumns(
            {
                "hvfhs_license_num": F.lit("HV1"),
                "dispatching_base_num": F.lit("B1"),
                "originating_base_num": F.lit(None).cast("string"),
                "trip_miles": F.lit(1.5),
                "trip_time": F.lit(600).cast("bigint"),
                "driver_pay": F.lit(9.0),
            }
        )
        got = [(r.time_to_pickup, r.time_to_arrival) for r in trip_durations(df).collect()]
        assert got[0] == (dt.timedelta(hours=2), dt.timedelta(minutes=10))
        assert got[1] == (None, dt.timedelta(minutes=5))
        assert got[2] == (dt.timedelta(seconds=-4, microseconds=-750000), dt.timedelta(0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_duplicates_treat_nan_and_null_as_equal(spark):
    rows = [
        ("f", "HV1", None, float("nan"), 1),
        ("f", "HV1", None, float("nan"), 1),
        ("f", "HV1", None, 0.0, 1),
        ("f", "HV1", None, -0.0, 1),
        ("f", "hv1", None, 0.0, 1),
        ("g", "HV1", None, 0.0, 1),
    ]
    df = spark.createDataFrame(rows, "source_file string, hvfhs_license_num string, pickup_datetime timestamp_ntz, driver_pay double, PULocationID int")
    got = sorted((
        (r.source_file, r.hvfhs_license_num, "nan" if math.isnan(r.driver_pay) else r.driver_pay, r.n_copies)
        for r in duplicate_trip_rows(df).collect()
    ), key=str)
    assert got == [("f", "HV1", "nan", 2), ("f", "HV1", 0.0, 2)]
