"""Context mappings, the split and rejoin, reconciliation and the raw layer on disk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.operators import contexts
from tripstack.operators.contexts import (
    contexts_frame,
    reconcile_raw_tables,
    rejoin_raw_tables,
    split_by_context,
    validate_contexts,
)
from tripstack.plans.raw_layer import (
    build_raw_layer,
    numbered_trips,
    raw_layer_summary,
    read_raw_layer,
    read_raw_table,
    sample_raw_layer,
)
from tripstack.sources.trip_files import read_trip_table


@pytest.fixture()
def trips(spark, data_root):
    return read_trip_table(spark, str(data_root / "odd" / "trip_records.parquet"), lineage=True)


def test_mapping_violations(spark):
    cols = ["a", "b", "c", "PULocationID"]
    mapping = {"t1": ["a", "b", "PULocationId"], "t2": ["b", " c", "b"]}
    got = sorted(tuple(r)[1:] for r in validate_contexts(contexts_frame(spark, mapping), cols).collect())
    assert got == [
        (" c", "missing"),
        ("PULocationID", "unassigned"),
        ("PULocationId", "missing"),
        ("b", "duplicate"),
        ("c", "unassigned"),
    ]
    assert validate_contexts(contexts_frame(spark, S.DEFAULT_CONTEXTS)).count() == 0


def test_copied_mapping_rows_count_once(spark):
    m = contexts_frame(spark, S.DEFAULT_CONTEXTS)
    assert validate_contexts(m.unionByName(m)).count() == 0


def test_split_rejoin_reconcile_round_trip(trips):
    numbered = numbered_trips(trips, "20250905")
    tables = split_by_context(numbered, S.DEFAULT_CONTEXTS)
    assert [t.columns[:2] for t in tables.values()] == [[S.TRIP_KEY, S.PARTITION_COL]] * 4
    rejoined = rejoin_raw_tables(tables)
    assert rejoined.columns == [S.TRIP_KEY, S.PARTITION_COL] + S.TRIP_COLUMNS
    r = reconcile_raw_tables(numbered, rejoined).first()
    n = trips.count()
    assert tuple(r) == (n, n, True, 0, 0)


@pytest.mark.parametrize("block_ids", [7, 1 << 20])
def test_reconcile_finds_one_changed_value(trips, monkeypatch, block_ids):
    monkeypatch.setattr(contexts, "BLOCK_IDS", block_ids)
    numbered = numbered_trips(trips, "20250905")
    n, at = trips.count(), F.col(S.TRIP_KEY) == 21
    moved = {"tolls": F.when(at, None).otherwise(F.col("tolls")), "bcf": F.when(at, F.col("tolls")).otherwise(F.col("bcf"))}
    clear = numbered.withColumn("bcf", F.when(~at, F.col("bcf")))
    for source, changed in ((numbered, {"tips": F.when(at, -3.25).otherwise(F.col("tips"))}), (clear, moved)):
        rejoined = rejoin_raw_tables(split_by_context(source.withColumns(changed), S.DEFAULT_CONTEXTS))
        assert tuple(reconcile_raw_tables(source, rejoined).first()) == (n, n, True, 1, 1)


def test_reconcile_reports_each_fault(trips):
    numbered = numbered_trips(trips, "20250905")
    tables = split_by_context(numbered, S.DEFAULT_CONTEXTS)
    fares = tables["raw_fare_payment"]

    removed = dict(tables, raw_fare_payment=fares.filter(F.col(S.TRIP_KEY) != 5))
    r = reconcile_raw_tables(numbered, rejoin_raw_tables(removed)).first()
    assert (r.missing_rows, r.extra_rows, r.rejoined_rows) == (1, 0, r.source_rows - 1)

    doubled = dict(tables, raw_fare_payment=fares.unionByName(fares.filter(F.col(S.TRIP_KEY) == 7)))
    r = reconcile_raw_tables(numbered, rejoin_raw_tables(doubled)).first()
    assert (r.missing_rows, r.extra_rows) == (0, 1)

    swapped_id = F.when(F.col(S.TRIP_KEY) == 1, 2).when(F.col(S.TRIP_KEY) == 2, 1).otherwise(F.col(S.TRIP_KEY))
    shuffled = dict(tables, raw_fare_payment=fares.withColumn(S.TRIP_KEY, swapped_id.cast("bigint")))
    r = reconcile_raw_tables(numbered, rejoin_raw_tables(shuffled)).first()
    assert r.missing_rows == 2 and r.extra_rows == 2

    r = reconcile_raw_tables(numbered, rejoin_raw_tables(tables).drop("tips")).first()
    assert r.columns_match is False


def test_rejoin_broadcasts_no_table(spark, trips, scratch):
    build_raw_layer(trips, contexts_frame(spark, S.DEFAULT_CONTEXTS), scratch, "20250905")
    plan = rejoin_raw_tables(read_raw_layer(spark, scratch, S.RAW_TABLES))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == len(S.RAW_TABLES) - 1


def test_layer_on_disk_keeps_other_dates(spark, trips, scratch):
    mapping = contexts_frame(spark, S.DEFAULT_CONTEXTS)
    month = F.regexp_extract(S.SOURCE_FILE, r"([0-9]{4}-[0-9]{2})\.parquet$", 1)
    first = trips.filter(month < "2025-01")
    build_raw_layer(first, mapping, scratch, "20250905").collect()
    build_raw_layer(trips, mapping, scratch, "20250921").collect()
    second = trips.filter(month >= "2025-01")
    build_raw_layer(second, mapping, scratch, "20250905").collect()
    summary = {(r.table_name, r.processed_date): (r.n_rows, r.min_trip_id, r.max_trip_id, list(r.columns))
               for r in raw_layer_summary(spark, scratch, S.RAW_TABLES).collect()}
    n, n2 = trips.count(), second.count()
    for name, cols in S.DEFAULT_CONTEXTS.items():
        assert summary[(name, "20250905")][:3] == (n2, 0, n2 - 1)
        assert summary[(name, "20250921")][:3] == (n, 0, n - 1)
        assert summary[(name, "20250905")][3] == [S.TRIP_KEY, S.PARTITION_COL] + cols
    table = read_raw_table(spark, scratch, "raw_dispatch_base", "20250921")
    assert dict(table.dtypes)[S.PARTITION_COL] == "string"
    rejoined = rejoin_raw_tables(read_raw_layer(spark, scratch, S.RAW_TABLES, "20250921"))
    r = reconcile_raw_tables(numbered_trips(trips, "20250921"), rejoined).first()
    assert tuple(r) == (n, n, True, 0, 0)
    with pytest.raises(FileNotFoundError):
        read_raw_table(spark, scratch, "raw_dispatch_base", "20990101")


def test_invalid_mapping_refuses_to_build(spark, trips, scratch):
    bad = contexts_frame(spark, {**S.DEFAULT_CONTEXTS, "raw_request_flags": ["shared_request_flag"]})
    with pytest.raises(ValueError):
        build_raw_layer(trips, bad, scratch, "20250905")


def test_sample_layer_has_its_own_root(spark, trips, scratch):
    mapping = contexts_frame(spark, S.DEFAULT_CONTEXTS)
    build_raw_layer(trips, mapping, scratch, "20250905")
    full = read_raw_table(spark, scratch, "raw_dispatch_base", "20250905").count()
    out = sample_raw_layer(trips, mapping, scratch, 500, 1, "20250905")
    assert read_raw_table(spark, scratch, "raw_dispatch_base", "20250905").count() == full == trips.count()
    ids = sorted(r[0] for r in out.select(S.TRIP_KEY).collect())
    assert ids == list(range(500))
    assert out.columns == [S.TRIP_KEY, S.PARTITION_COL] + S.TRIP_COLUMNS
    assert out.select(*S.TRIP_COLUMNS).exceptAll(trips.select(*S.TRIP_COLUMNS)).count() == 0
    again = sample_raw_layer(trips, mapping, f"{scratch}/again", 500, 1, "20250905")
    assert out.exceptAll(again).count() == 0
