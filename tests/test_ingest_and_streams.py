"""Landing runs, run replays, monthly-file reads with schema drift, and the streaming jobs."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.plans import ingest as ingest_plan
from tripstack.plans import jobs
from tripstack.sources.published import OPEN_FOLDERS, write_partitioned
from tripstack.sources.staging import StagingArea
from tripstack.sources.trip_files import month_file_paths, read_month_range, read_trip_files, read_trip_table
from tripstack.streaming import profile_stream, raw_layer_stream


def _tables(spark, data_root, folder="sf0.001"):
    d = data_root / folder

    def read(t):
        return spark.read.parquet(str(d / f"{t}.parquet"))

    return read_trip_table(spark, str(d / "trip_records.parquet")), read("source_files"), read("staged_files"), read("ingest_requests")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_landing_run_and_rerun(spark, data_root, scratch):
    trips, catalog, staged, _ = _tables(spark, data_root)
    staging = StagingArea(spark, scratch)
    adopted = ingest_plan.adopt_staged_files(staging, staged, catalog, trips)
    assert adopted == ["2024-07", "2024-08"]
    first = {r.source_month: r for r in ingest_plan.ingest_months(staging, trips, catalog, "2024-06", "2025-06").collect()}
    assert first["2024-06"].status == "failed"
    assert first["2024-07"].status == "skipped"
    assert first["2024-09"].status == "loaded"
    assert first["2025-04"].status == "failed" and first["2025-05"].status == "failed"
    assert first["2025-06"].status == "loaded" and first["2025-06"].n_rows > 0
    staged_rows = _rows(staging.read())
    assert not staging.read().filter(F.col(S.SOURCE_MONTH).isin("2025-04", "2025-05")).count()
    second = {r.source_month: r.status for r in ingest_plan.ingest_months(staging, trips, catalog, "2024-06", "2025-06").collect()}
    assert second["2024-09"] == "skipped" and second["2025-05"] == "failed"
    assert _rows(staging.read()) == staged_rows


@pytest.mark.parametrize(
    "job",
    [jobs.incremental_ingest, jobs.ingest_status, jobs.land_months_side_by_side, jobs.replay_ingest_requests, jobs.staged_null_profile, jobs.stream_ingest_months],
)
def test_landing_keeps_folders_open(spark, data_root, job):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")  # by default, each task sorts all of its rows
    assert job(spark, str(data_root / "sf0.001")).count() > 0
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == OPEN_FOLDERS


def test_one_task_fills_more_folders_than_it_keeps_open(spark, scratch):
    n = OPEN_FOLDERS + 6
    write_partitioned(spark.range(0, 3 * n, 1, 1).withColumn("part", F.col("id") % n), f"{scratch}/t", ["part"])
    got = spark.read.parquet(f"{scratch}/t").groupBy("part").agg(F.sort_array(F.collect_list("id"))).collect()
    assert {r[0]: r[1] for r in got} == {i: [i, i + n, i + 2 * n] for i in range(n)}


def test_invalid_range_reads_nothing(spark, data_root, scratch):
    trips, catalog, _, _ = _tables(spark, data_root)
    staging = StagingArea(spark, scratch)
    for start, end in (("2025-03", "2024-11"), ("2025-13", "2026-01"), (" 2025-01", "2025-02")):
        with pytest.raises(ValueError):
            ingest_plan.ingest_months(staging, trips, catalog, start, end)
    assert staging.read().count() == 0


def test_range_scan_fails_on_unreadable_month(spark, data_root):
    trips, catalog, _, _ = _tables(spark, data_root)
    with pytest.raises(ValueError):
        ingest_plan.month_range_scan(trips, catalog, "2025-03", "2025-05")
    assert ingest_plan.month_range_scan(trips, catalog, "2024-12", "2025-01").select(S.SOURCE_MONTH).distinct().count() == 2


def test_replay_runs_each_request_once_in_order(spark, data_root, scratch):
    out = jobs.replay_ingest_requests(spark, str(data_root / "sf0.001"), root=scratch)
    rows = out.collect()
    by_run: dict[int, list] = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    loaded = [r.source_month for r in rows if r.status == "loaded"]
    assert len(loaded) == len(set(loaded))
    assert all(r.status == "invalid" and r.source_month is None for r in by_run[7429031852])
    assert {r.source_month: r.status for r in by_run[7429033745]}["2025-01"] == "skipped"
    assert len(by_run[7429031072]) == 6


def test_monthly_files_read_under_one_schema(spark, scratch):
    # made-up monthly files: one lacks cbd_congestion_fee, one stores trip_time as int32
    ts = dt.datetime(2024, 12, 1, 8, 0)
    a = pa.table({"hvfhs_license_num": ["HV1"], "pickup_datetime": [ts], "trip_time": pa.array([60], pa.int32())})
    b = pa.table(
        {
            "hvfhs_license_num": ["HV2"],
            "pickup_datetime": [ts],
            "trip_time": pa.array([70], pa.int64()),
            "PULocationID": pa.array([132], pa.int64()),
            "cbd_congestion_fee": [1.5],
        }
    )
    paths = month_file_paths(scratch, ["2024-12", "2025-01"])
    pq.write_table(a, paths[0])
    pq.write_table(b, paths[1])
    df = read_trip_files(spark, paths)
    assert dict(df.dtypes)["PULocationID"] == "int"
    assert sorted(r.PULocationID or 0 for r in df.collect()) == [0, 132]
    assert dict(df.dtypes)["trip_time"] == "bigint"
    got = sorted((r.source_file, r.trip_time, r.cbd_congestion_fee) for r in df.collect())
    assert got == [("fhvhv_tripdata_2024-12.parquet", 60, None), ("fhvhv_tripdata_2025-01.parquet", 70, 1.5)]
    with pytest.raises(Exception):
        read_trip_files(spark, month_file_paths(scratch, ["2025-02"])).count()
    assert read_month_range(spark, scratch, "2024-12", "2025-1").count() == 2
    with pytest.raises(ValueError):
        read_month_range(spark, scratch, "2025-01", "2024-12")
    with pytest.raises(Exception):
        read_month_range(spark, scratch, "2024-12", "2025-02").count()


def _write_monthly_copies(spark, data_root, folder):
    trips = read_trip_table(spark, str(data_root / "sf0.001" / "trip_records.parquet"))
    names = sorted(r[0] for r in trips.select(S.SOURCE_FILE).distinct().collect())
    for i, name in enumerate(names):
        trips.filter(F.col(S.SOURCE_FILE) == name).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return trips


def test_stream_raw_layer_ids_survive_restarts(spark, data_root, scratch):
    trips = _write_monthly_copies(spark, data_root, f"{scratch}/in")
    schema = trips.schema
    layer, ck = f"{scratch}/layer", f"{scratch}/ck"
    raw_layer_stream.run_until_drained(spark, f"{scratch}/in/*", schema, layer, ck, "20250905", max_files_per_trigger=3)
    raw_layer_stream.run_until_drained(spark, f"{scratch}/in/*", schema, layer, ck, "20250905", max_files_per_trigger=3)
    out = raw_layer_stream.read_rejoined(spark, layer, "20250905")
    n = trips.count()
    assert sorted(r[0] for r in out.select(S.TRIP_KEY).collect()) == list(range(n))
    cols = S.TRIP_COLUMNS
    assert out.select(*cols).exceptAll(trips.select(*cols)).count() == 0
    assert trips.select(*cols).exceptAll(out.select(*cols)).count() == 0


def test_stream_counts_match_batch(spark, data_root, scratch):
    trips = _write_monthly_copies(spark, data_root, f"{scratch}/in")
    got = profile_stream.monthly_row_counts(spark, f"{scratch}/in/*", trips.schema, f"{scratch}/out", f"{scratch}/ck")
    want = jobs.monthly_row_counts(spark, str(data_root / "sf0.001")).select(S.SOURCE_MONTH, "n_rows")
    assert _rows(got) == _rows(want)


def test_stream_ingest_lands_each_month_once(spark, data_root, scratch):
    a = jobs.stream_ingest_months(spark, str(data_root / "sf0.001"), root=scratch).count()
    assert a == read_trip_table(spark, str(data_root / "sf0.001" / "trip_records.parquet")).count()


def test_stream_ingest_follows_catalog_files_and_restarts(spark, data_root, scratch):
    from tripstack.streaming import ingest_stream

    trips, catalog, _, _ = _tables(spark, data_root)
    rows = catalog.orderBy("published_at").collect()
    feed = f"{scratch}/feed"
    for i in range(0, len(rows), 4):
        spark.createDataFrame(rows[i:i + 4], catalog.schema).coalesce(1).write.parquet(f"{feed}/batch{i:02d}")
    staging = StagingArea(spark, f"{scratch}/staging")
    ck = f"{scratch}/ck"
    for _ in range(2):
        ingest_stream.run_until_drained(spark, f"{feed}/*", catalog.schema, trips, staging, ck, max_files_per_trigger=1)
    landed = _rows(staging.read().groupBy(S.SOURCE_MONTH).count())
    want = _rows(trips.groupBy(F.regexp_extract(S.SOURCE_FILE, r"([0-9]{4}-[0-9]{2})\.parquet$", 1).alias(S.SOURCE_MONTH)).count())
    assert landed == want
    report = ingest_stream.unreadable_report(spark, staging).collect()
    assert [r.source_month for r in report] == ["2025-05"]
    assert len(staging.ledger().collect()) == len(want)


def test_stream_raw_layer_job_on_interleaved_file(spark, data_root, scratch):
    out = jobs.stream_raw_layer(spark, str(data_root / "odd"), root=scratch)
    trips = read_trip_table(spark, str(data_root / "odd" / "trip_records.parquet"))
    n = trips.count()
    assert sorted(r[0] for r in out.select(S.TRIP_KEY).collect()) == list(range(n))
    cols = S.TRIP_COLUMNS
    assert out.select(*cols).exceptAll(trips.select(*cols)).count() == 0
    assert trips.select(*cols).exceptAll(out.select(*cols)).count() == 0
    assert {r[0] for r in out.select(S.PARTITION_COL).distinct().collect()} == {"20250905"}


def test_a_month_failing_mid_write_leaves_nothing_and_stops_nothing(spark, data_root, scratch):
    trips, catalog, _, _ = _tables(spark, data_root)
    bad = "fhvhv_tripdata_2024-11.parquet"
    # a made-up read failure: every row of one file raises while being written
    broken = trips.withColumn(
        "tips", F.when(F.col(S.SOURCE_FILE) == bad, F.raise_error(F.lit("simulated read failure"))).otherwise(F.col("tips"))
    )
    staging = StagingArea(spark, scratch)
    status = {r.source_month: r for r in ingest_plan.ingest_months(staging, broken, catalog, "2024-10", "2024-12").collect()}
    assert status["2024-11"].status == "failed" and "simulated read failure" in status["2024-11"].error
    assert status["2024-10"].status == "loaded" and status["2024-12"].status == "loaded"
    months = {r[0] for r in staging.read().select(S.SOURCE_MONTH).distinct().collect()}
    assert months == {"2024-10", "2024-12"}
    retry = {r.source_month: r.status for r in ingest_plan.ingest_months(staging, trips, catalog, "2024-10", "2024-12").collect()}
    assert retry == {"2024-10": "skipped", "2024-11": "loaded", "2024-12": "skipped"}


def test_stream_profiles_carry_state_across_batches_and_restarts(spark, data_root, scratch):
    trips = _write_monthly_copies(spark, data_root, f"{scratch}/in")
    src = f"{scratch}/in/*"
    for _ in range(2):
        nulls = profile_stream.null_profile(spark, src, trips.schema, f"{scratch}/n_out", f"{scratch}/n_ck", max_files_per_trigger=3)
        counts = profile_stream.monthly_row_counts(spark, src, trips.schema, f"{scratch}/c_out", f"{scratch}/c_ck", max_files_per_trigger=3)
    want_nulls = jobs.null_profile(spark, str(data_root / "sf0.001"))
    assert _rows(nulls) == _rows(want_nulls)
    want_counts = jobs.monthly_row_counts(spark, str(data_root / "sf0.001")).select(S.SOURCE_MONTH, "n_rows")
    assert _rows(counts) == _rows(want_counts)


def test_staging_consistency_flags_a_changed_month(spark, data_root, scratch):
    trips, catalog, _, _ = _tables(spark, data_root)
    staging = StagingArea(spark, scratch)
    ingest_plan.ingest_months(staging, trips, catalog, "2024-10", "2024-12").collect()
    assert all(r.consistent for r in ingest_plan.staging_consistency(staging, trips).collect())
    shrunk = ingest_plan.month_rows(trips, ["fhvhv_tripdata_2024-11.parquet"]).limit(5)
    shrunk.drop(S.SOURCE_MONTH).write.mode("overwrite").parquet(staging.month_folder("2024-11"))
    got = {r.source_month: (r.staged_rows, r.consistent) for r in ingest_plan.staging_consistency(staging, trips).collect()}
    assert got["2024-11"] == (5, False)
    assert got["2024-10"][1] and got["2024-12"][1]
