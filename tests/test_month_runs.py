"""From monthly files to the raw layer and the clean table, against plain Python versions."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.operators.contexts import rejoin_raw_tables
from tripstack.plans import clean_layer, jobs
from tripstack.plans.raw_layer import read_raw_layer
from tripstack.sources.published import Published
from tripstack.sources.staging import StagingArea
from tripstack.sources.trip_files import read_trip_table

MONTHS = ["2024-07", "2024-08", "2024-09", "2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-06"]


def value(x):
    return "nan" if isinstance(x, float) and math.isnan(x) else None if x is None else x + 0.0 if isinstance(x, float) else x


def stored_trips(folder):
    """``(month, trip values)`` in storage order, months ascending."""
    rows = pq.read_table(f"{folder}/trip_records.parquet", columns=[*S.TRIP_COLUMNS, S.SOURCE_FILE]).to_pylist()
    return sorted(((r[S.SOURCE_FILE][15:22], tuple(value(r[c]) for c in S.TRIP_COLUMNS)) for r in rows), key=lambda r: r[0])


def found_trips(df):
    return {(r.processed_date, r.trip_id): tuple(value(r[c]) for c in S.TRIP_COLUMNS) for r in df.collect()}


def under_dates(trips, dates):
    """The raw layer that puts each month under its date: ``{(date, trip id): values}``."""
    out, n = {}, {}
    for month, values in trips:
        if month in dates:
            date = dates[month]
            out[date, n.setdefault(date, 0)] = values
            n[date] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logged_runs_land_and_split_each_month_once(spark, data_root, scratch, folder):
    data = str(data_root / folder)
    got = jobs.land_and_split_runs(spark, data, root=scratch)
    assert got.columns == [S.TRIP_KEY, S.PARTITION_COL, *S.TRIP_COLUMNS]
    dates = dict.fromkeys(MONTHS[:6], "20250905") | {"2025-01": "20250908"}
    late = ["2025-02", "2025-03", "2025-06"]
    dates |= dict.fromkeys(late, "20250920") | ({"2025-02": "20250911"} if folder == "sf0.001" else {})
    want = under_dates(stored_trips(data), dates)
    assert found_trips(got) == want and got.count() == len(want)
    state = Published(spark, f"{scratch}/layer").read()
    assert found_trips(jobs.land_and_split_runs(spark, data, root=scratch)) == want
    assert Published(spark, f"{scratch}/layer").read() == state


def test_monthly_files_with_their_own_schemas(spark, data_root, scratch):
    data = data_root / "sf0.001"
    trips = read_trip_table(spark, str(data / "trip_records.parquet"))
    for i, month in enumerate(MONTHS):
        rows = trips.where(F.col(S.SOURCE_FILE) == S.month_file_name(month)).drop(S.SOURCE_FILE)
        rows = rows.drop("cbd_congestion_fee") if month < "2025-01" else rows.withColumn("PULocationID", F.col("PULocationID").cast("long"))
        pq.write_table(rows.coalesce(1).toArrow(), f"{scratch}/{S.month_file_name(month)}")
    for name in ("ingest_requests", "source_files", "staged_files", "context_columns"):
        pq.write_table(pq.read_table(data / f"{name}.parquet"), f"{scratch}/{name}.parquet")
    got = found_trips(jobs.land_and_split_runs(spark, scratch, root=f"{scratch}/out"))
    assert got == found_trips(jobs.land_and_split_runs(spark, str(data)))
    assert jobs.row_count(spark, scratch).first()[0] == trips.count()


def test_runs_side_by_side_land_each_month_once(spark, data_root, scratch):
    data = str(data_root / "sf0.001")
    got = {r.source_month: r for r in jobs.land_months_side_by_side(spark, data, root=scratch).collect()}
    trips = stored_trips(data)
    rows = {m: sum(month == m for month, _ in trips) for m in MONTHS}
    assert {m: r.n_rows for m, r in got.items() if r.status != "failed"} == rows
    assert {m for m, r in got.items() if r.status == "failed"} == {"2024-06", "2025-04", "2025-05"}
    assert {m for m, r in got.items() if r.run_id is None} == {"2024-06", "2024-07", "2024-08", "2025-04", "2025-05"}
    assert got["2025-01"].n_requests == 5 and got["2024-06"].n_requests == 1
    assert StagingArea(spark, scratch).read().count() == len(trips)


def test_two_jobs_that_publish_at_once_keep_both_changes(spark, scratch):
    a, b = Published(spark, scratch), Published(spark, scratch)
    assert a.read() == {}

    def slower(state):
        if not state:
            b.update(lambda s: s | {"b": 1})
        return state | {"a": 1}

    assert a.update(slower) == b.read() == {"a": 1, "b": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_trips_match_a_plain_version(spark, data_root, scratch, folder):
    data = str(data_root / folder)
    got = jobs.clean_trip_layer(spark, data, root=scratch)
    capitals = str.maketrans({chr(c): chr(c - 32) for c in range(97, 123)})
    uniform = lambda v: (v.strip(" ").translate(capitals) or None) if isinstance(v, str) and v != "nan" else v
    first = {}
    for trip_id, (_, values) in enumerate(stored_trips(data)):
        first.setdefault(tuple(map(uniform, values)), trip_id)
    start, end = S.TRIP_COLUMNS.index("pickup_datetime"), S.TRIP_COLUMNS.index("dropoff_datetime")
    back = lambda v: None not in (v[start], v[end]) and v[end] < v[start]
    tables = {False: got, True: clean_layer.read_clean_layer(spark, f"{scratch}/clean", clean_layer.QUARANTINE)}
    for backwards, df in tables.items():
        rows = df.collect()
        assert {r.trip_id: tuple(value(r[c]) for c in S.TRIP_COLUMNS) for r in rows} == {i: v for v, i in first.items() if back(v) == backwards}
        assert all(r.pickup_month == f"{r.pickup_datetime:%Y-%m}" and r.processed_date == "20250905" for r in rows)
        assert len(rows) == sum(back(v) == backwards for v in first)


def test_codes_are_made_uniform(spark):
    rows = spark.createDataFrame([(" b0é1 ",), ("  ",), ("",), (None,), ("\tx",), ("B 1",)], "c string")
    assert [r[0] for r in rows.select(clean_layer.uniform_code(F.col("c"))).collect()] == ["B0é1", None, None, None, "\tX", "B 1"]
