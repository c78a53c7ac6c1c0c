"""Physical plans: pruned scans, pushed filters, no shuffle of trip rows where none is needed."""

from __future__ import annotations

import re

from tripstack.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_table_reads_its_columns_and_shuffles_nothing(spark, data_root):
    df = jobs.raw_dispatch_base(spark, str(data_root / "sf0.01"))
    plan = plan_of(df)
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "driver_pay" not in scanned and "pickup_datetime" not in scanned
    assert "dispatching_base_num" in scanned


def test_numbering_reads_months_once_per_file(spark, data_root):
    assert "regexp" not in plan_of(jobs.assign_trip_id(spark, str(data_root / "sf0.01")))


def test_null_profile_is_one_scan(spark, data_root):
    plan = plan_of(jobs.null_profile(spark, str(data_root / "sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_row_count_reads_no_columns(spark, data_root):
    plan = plan_of(jobs.row_count(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<>" in plan


def test_range_scan_pushes_the_file_filter(spark, data_root):
    plan = plan_of(jobs.month_range_scan(spark, str(data_root / "sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(source_file", plan)


def test_no_python_in_hot_paths(spark, data_root):
    d = str(data_root / "sf0.01")
    for job in (jobs.trip_durations, jobs.duplicate_trip_rows, jobs.assign_trip_id, jobs.monthly_null_profile):
        plan = plan_of(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def _scan_metric(plan, name):
    found = []

    def walk(p):
        metrics = p.metrics()
        if p.nodeName().startswith("Scan") and metrics.contains(name):
            found.append(metrics.get(name).get().value())
        children = p.children().iterator()
        while children.hasNext():
            walk(children.next())

    walk(plan)
    return found


def test_landing_from_a_folder_reads_only_the_months_it_lands(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from tripstack.plans.ingest import month_rows
    from tripstack.sources.trip_files import month_file_paths, read_trip_files

    for i, path in enumerate(month_file_paths(scratch, ["2025-01", "2025-02", "2025-03"])):
        pq.write_table(pa.table({"trip_time": pa.array([i] * 10, pa.int64())}), path)
    source = read_trip_files(spark, [scratch])
    rows = month_rows(source, ["fhvhv_tripdata_2025-02.parquet"]).select("source_month", "trip_time")
    assert rows.filter(F.col("trip_time") == 1).count() == 10
    rows.collect()
    assert _scan_metric(rows._jdf.queryExecution().executedPlan(), "numFiles") == [1]


def test_numbering_ranks_by_window_only_for_interleaved_files(spark, data_root):
    whole = plan_of(jobs.assign_trip_id(spark, str(data_root / "sf0.01")))
    assert "Window" not in whole and "Exchange hashpartitioning" not in whole
    mixed = plan_of(jobs.assign_trip_id(spark, str(data_root / "odd")))
    assert "Window" in mixed


def test_duplicate_rows_take_one_scan_and_one_shuffle(spark, data_root):
    plan = plan_of(jobs.duplicate_trip_rows(spark, str(data_root / "sf0.01")))
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange ") == 1
