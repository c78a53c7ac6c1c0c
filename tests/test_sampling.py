"""Exact-size, repeatable, uniform samples and their numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.operators.keys import number_sample
from tripstack.plans.exploration import data_check_month, explore_trip_month
from tripstack.sources.trip_files import read_trip_table


def _trips(spark, data_root, folder="sf0.01"):
    return read_trip_table(spark, str(data_root / folder / "trip_records.parquet"), lineage=True)


def _ids(df):
    return sorted((r[S.SOURCE_PATH], r[S.SOURCE_ROW]) for r in df.select(S.SOURCE_PATH, S.SOURCE_ROW).collect())


def test_exploring_a_file(spark, data_root):
    trips = _trips(spark, data_root, "odd")
    out = explore_trip_month(trips, "fhvhv_tripdata_2025-01.parquet", n=50_000, seed=1)
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 26))
    n = trips.filter(F.col(S.SOURCE_FILE) == "fhvhv_tripdata_2025-01.parquet").count()
    assert {r.sample_rows for r in rows} == {n}
    exact = trips.filter(F.col(S.SOURCE_FILE) == "fhvhv_tripdata_2025-01.parquet").filter(F.col("on_scene_datetime").isNull()).count()
    assert [r.null_pct for r in rows if r.column_name == "on_scene_datetime"] == [100.0 * exact / n]
    small = explore_trip_month(trips, "fhvhv_tripdata_2025-01.parquet", n=500, seed=1)
    assert {r.sample_rows for r in small.collect()} == {500}
    check = data_check_month(trips, "fhvhv_tripdata_2025-01.parquet")
    assert check.total_rows == n and check.rows.count() == 10
    with pytest.raises(FileNotFoundError):
        explore_trip_month(trips, "fhvhv_tripdata_2025-04.parquet")
