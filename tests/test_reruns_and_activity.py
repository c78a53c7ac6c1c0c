"""Reruns on existing folders, half-written dates, and the activity reports. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.operators.activity import peak_trips_under_way
from tripstack.operators.contexts import contexts_frame, require_valid_contexts
from tripstack.operators.profile import null_profile
from tripstack.operators.trips import trip_time_mismatch
from tripstack.plans import jobs
from tripstack.plans.ingest import land_files
from tripstack.plans.raw_layer import build_raw_layer, raw_layer_dates, read_raw_layer
from tripstack.sources.staging import StagingArea
from tripstack.sources.trip_files import read_trip_table


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.001")


def test_landing_again_changes_nothing(spark, data, scratch):
    first = sorted(tuple(r) for r in jobs.incremental_ingest(spark, data, "2024-06", "2024-09", root=scratch).groupBy(S.SOURCE_MONTH).count().collect())
    again = jobs.incremental_ingest(spark, data, "2024-06", "2024-10", root=scratch).groupBy(S.SOURCE_MONTH).count()
    counts = sorted(tuple(r) for r in again.collect())
    assert [c for c in counts if c in first] == first and len(counts) == len(first) + (("2024-10" not in dict(first)))
    assert jobs.staging_consistency(spark, data, root=scratch).where("not consistent").count() == 0


def test_an_error_without_a_message_fails_one_month(spark, data, scratch, monkeypatch):
    trips = read_trip_table(spark, f"{data}/trip_records.parquet")
    staging, write = StagingArea(spark, scratch), StagingArea.write_months

    def failing(self, rows):
        if rows.where(F.col(S.SOURCE_MONTH) == "2024-08").count():
            raise OSError
        write(self, rows)

    monkeypatch.setattr(StagingArea, "write_months", failing)
    files = {m: S.month_file_name(m) for m in ("2024-07", "2024-08")}
    assert land_files(staging, trips, files) == {"2024-08": "OSError"}
    assert set(staging.month_counts(["2024-07"])) == {"2024-07"}


def test_an_empty_rerun_leaves_no_rows_and_half_a_date_is_not_there(spark, data, scratch):
    trips = read_trip_table(spark, f"{data}/trip_records.parquet", lineage=True)
    mapping = contexts_frame(spark, S.DEFAULT_CONTEXTS)
    assert {r.n_rows for r in build_raw_layer(trips, mapping, scratch, "20250905").collect()} == {trips.count()}
    assert {r.n_rows for r in build_raw_layer(trips.where("false"), mapping, scratch, "20250905").collect()} == {0}
    assert raw_layer_dates(spark, scratch).count() == 0
    build_raw_layer(trips, mapping, scratch, "20250905")
    # a made-up failure while one of the four tables is written
    broken = trips.withColumn("tips", F.when(F.col("tips") >= 0, F.raise_error(F.lit("simulated failure"))).otherwise(F.col("tips")))
    for date in ("20250905", "20250921"):
        with pytest.raises(Exception, match="simulated failure"):
            build_raw_layer(broken, mapping, scratch, date)
    assert {t.count() for t in read_raw_layer(spark, scratch, S.RAW_TABLES, "20250905").values()} == {trips.count()}
    with pytest.raises(FileNotFoundError):
        read_raw_layer(spark, scratch, S.RAW_TABLES, "20250921")


def test_all_violations_are_named(spark):
    columns = [f"absent{i:03}" for i in range(80)]
    with pytest.raises(ValueError, match="absent079"):
        require_valid_contexts(contexts_frame(spark, {**S.DEFAULT_CONTEXTS, "more": columns}))


def test_null_share_rounds_a_tie_to_the_even_digit(spark):
    rows = spark.range(800).select(F.when(F.col("id") > 0, F.col("id")).alias("x"))
    assert [float(r.null_pct) for r in null_profile(rows).collect()] == [0.12]


def test_time_gaps_ignore_the_session_time_zone(spark):
    pickup = dt.datetime(2025, 3, 9, 1, 50)
    rows = [("fhvhv_tripdata_2025-03.parquet", pickup, pickup + dt.timedelta(minutes=30), 1800)]
    schema = "source_file string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_time long"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert trip_time_mismatch(spark.createDataFrame(rows, schema)).first().max_abs_diff_seconds == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_peaks_count_trips_carried_over_and_exclude_ends(spark):
    at = lambda hour, minute: dt.datetime(2025, 3, 9, hour, minute)
    rides = [(at(1, 50), at(2, 20)), (at(2, 20), at(2, 30)), (at(2, 10), at(5, 0)), (at(3, 0), at(2, 0)), (at(1, 55), at(1, 55))]
    rows = spark.createDataFrame([("HV", *r) for r in rides], "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted((r.hour_start.hour, r.peak_trips, r.peak_at) for r in peak_trips_under_way(rows).collect())
    assert got == [(1, 1, at(1, 50)), (2, 2, at(2, 10)), (3, 1, at(3, 0)), (4, 1, at(4, 0))]
