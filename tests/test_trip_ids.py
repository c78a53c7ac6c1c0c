"""Dense, repeatable trip ids: month order, then file path, then row position."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.operators.keys import assign_trip_id, plan_trip_ids, stamp_processed_date
from tripstack.sources.trip_files import read_trip_files, read_trip_table

MONTH = r"regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1)"


def expected_ids(path: str) -> list[tuple]:
    return duckdb.sql(
        f"""SELECT row_number() OVER (ORDER BY {MONTH}, file_row_number) - 1 AS trip_id, file_row_number
            FROM read_parquet('{path}', file_row_number=true) ORDER BY trip_id"""
    ).fetchall()


def spark_ids(spark, path: str, block_rows: int) -> list[tuple]:
    trips = read_trip_table(spark, path, lineage=True)
    out = assign_trip_id(trips, block_rows=block_rows).select(S.TRIP_KEY, S.SOURCE_ROW).orderBy(S.TRIP_KEY)
    return [(r[0], r[1]) for r in out.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("block_rows", [1 << 22, 100, 7])
def test_ids_follow_month_then_storage_order(spark, data_root, folder, block_rows):
    path = str(data_root / folder / "trip_records.parquet")
    assert spark_ids(spark, path, block_rows) == expected_ids(path)


@pytest.mark.parametrize("block_rows", [1 << 22, 3])
def test_names_of_one_month_are_numbered_together(spark, scratch, block_rows):
    # made-up names: two of them for one month take turns
    names = ["b_2025-01.parquet", "a_2025-01.parquet"] * 4 + ["a_2024-12.parquet"] * 3 + ["b_2025-01.parquet"]
    path = f"{scratch}/trip_records.parquet"
    pq.write_table(pa.table({"source_file": names, "PULocationID": pa.array(range(12), pa.int32())}), path)
    assert spark_ids(spark, path, block_rows) == expected_ids(path)


def test_ids_do_not_depend_on_split_size(spark, data_root):
    path = str(data_root / "sf0.01" / "trip_records.parquet")
    default = spark_ids(spark, path, 1 << 22)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
        assert spark_ids(spark, path, 1000) == default
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ids_over_several_monthly_files(spark, scratch):
    # made-up rows: two monthly files, the later month listed first, with identical repeated rows
    rows = [("HV1", "B1", i) for i in range(5)] + [("HV1", "B1", 0)] * 3
    paths = []
    for month, data in (("2025-02", rows), ("2025-01", rows[:4])):
        table = pa.table(
            {
                "hvfhs_license_num": [r[0] for r in data],
                "dispatching_base_num": [r[1] for r in data],
                "PULocationID": pa.array([r[2] for r in data], pa.int32()),
            }
        )
        path = f"{scratch}/{S.month_file_name(month)}"
        pq.write_table(table, path, row_group_size=2)
        paths.append(path)
    trips = read_trip_files(spark, paths)
    got = assign_trip_id(trips, block_rows=3).orderBy(S.TRIP_KEY).select(S.TRIP_KEY, S.SOURCE_MONTH, "PULocationID")
    got = got.collect()
    assert [r[0] for r in got] == list(range(12))
    assert [r[1] for r in got] == ["2025-01"] * 4 + ["2025-02"] * 8
    assert [r[2] for r in got] == [0, 1, 2, 3, 0, 1, 2, 3, 4, 0, 0, 0]


def test_rows_without_a_file_month_are_an_error(spark, scratch):
    path = f"{scratch}/trips_without_month.parquet"
    pq.write_table(pa.table({"hvfhs_license_num": ["HV1"]}), path)
    with pytest.raises(ValueError):
        assign_trip_id(read_trip_files(spark, [path]))


def test_existing_keys_are_never_overwritten(spark, data_root):
    trips = read_trip_table(spark, str(data_root / "sf0.001" / "trip_records.parquet"), lineage=True)
    with pytest.raises(ValueError):
        assign_trip_id(trips.withColumn(S.TRIP_KEY, F.lit(1)))
    with pytest.raises(ValueError):
        stamp_processed_date(trips.withColumn(S.PARTITION_COL, F.lit("x")), "20250905")


def test_numbering_needs_lineage(spark, data_root):
    trips = read_trip_table(spark, str(data_root / "sf0.001" / "trip_records.parquet"))
    with pytest.raises(ValueError):
        assign_trip_id(trips)


def test_empty_input_gets_no_ids(spark, data_root):
    trips = read_trip_table(spark, str(data_root / "sf0.001" / "trip_records.parquet"), lineage=True)
    assert assign_trip_id(trips.filter(F.lit(False))).count() == 0


def test_stamp_is_one_constant_string(spark, data_root):
    trips = read_trip_table(spark, str(data_root / "sf0.001" / "trip_records.parquet"))
    out = stamp_processed_date(trips, "2025-09-05")
    assert out.columns[0] == S.PARTITION_COL
    assert [r[0] for r in out.select(S.PARTITION_COL).distinct().collect()] == ["20250905"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ids_without_broadcast(spark, data_root, folder):
    path = str(data_root / folder / "trip_records.parquet")
    trips = read_trip_table(spark, path, lineage=True)
    plan = plan_trip_ids(trips, block_rows=50, max_broadcast_bytes=0)
    assert not plan.broadcast and plan.block_rows == 50
    out = assign_trip_id(trips, plan=plan)
    got = [(r[0], r[1]) for r in out.select(S.TRIP_KEY, S.SOURCE_ROW).orderBy(S.TRIP_KEY).collect()]
    assert got == expected_ids(path)


def test_whole_files_need_no_blocks(spark, data_root):
    trips = read_trip_table(spark, str(data_root / "sf0.01" / "trip_records.parquet"), lineage=True)
    plan = plan_trip_ids(trips, block_rows=10)
    assert plan.block_rows is None and plan.n_interleaved == 0 and plan.n_blocks == 10
