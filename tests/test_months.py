"""Month strings: validation, normalisation and range expansion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripstack.functions.months import expand_months, file_month, month_valid, normalise_month, parse_month
from tripstack.operators.requests import expand_month_requests, month_range_frame, validate_ingest_requests

CASES = [
    ("2025-01", "2025-01"),
    ("2025-1", "2025-01"),
    ("2025-12", "2025-12"),
    ("0001-09", "0001-09"),
    ("2025-13", None),
    ("2025-0", None),
    ("2025-00", None),
    (" 2025-01", None),
    ("2025-01 ", None),
    ("2025-01\n", None),
    ("25-01", None),
    ("2025/01", None),
    ("٢٠٢٥-01", None),
    ("2025-１", None),
    ("", None),
    (None, None),
]


def test_spark_and_python_agree_on_validity(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "m string")
    got = {r.m: (r.ok, r.norm) for r in df.select("m", month_valid("m").alias("ok"), normalise_month("m").alias("norm")).collect()}
    for s, norm in CASES:
        assert got[s] == (norm is not None, norm), s
        if norm is None:
            with pytest.raises(ValueError):
                parse_month(s)
        else:
            parse_month(s)


def test_expansion_rolls_over_the_year():
    assert expand_months("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]
    assert expand_months("2025-3", "2025-03") == ["2025-03"]
    with pytest.raises(ValueError):
        expand_months("2025-03", "2024-11")
    with pytest.raises(ValueError):
        expand_months("2025-13", "2026-01")


def test_month_range_frame_rejects_before_any_job(spark):
    with pytest.raises(ValueError):
        month_range_frame(spark, "2025-02", "2025-01")
    got = [r.source_month for r in month_range_frame(spark, "2024-12", "2025-01").orderBy("month_index").collect()]
    assert got == ["2024-12", "2025-01"]


def test_requests_expand_and_validate(spark):
    # made-up run log: a copy, a reversed range, a missing end and one-digit months
    log = spark.createDataFrame(
        [
            (1, "2024-11", "2025-01"),
            (1, "2024-11", "2025-01"),
            (2, "2025-03", "2024-11"),
            (3, "2025-02", None),
            (4, "2025-1", "2025-2"),
            (5, "x", "2025-01"),
        ],
        "run_id bigint, start_month string, end_month string",
    )
    expanded = sorted((r.run_id, r.source_month, r.month_index, r.is_valid) for r in expand_month_requests(log).collect())
    assert expanded == [
        (1, "2024-11", 0, True),
        (1, "2024-12", 1, True),
        (1, "2025-01", 2, True),
        (2, None, None, False),
        (3, None, None, False),
        (4, "2025-01", 0, True),
        (4, "2025-02", 1, True),
        (5, None, None, False),
    ]
    checked = {r.run_id: (r.start_norm, r.end_norm, r.n_months, r.problem) for r in validate_ingest_requests(log).collect()}
    assert checked == {
        1: ("2024-11", "2025-01", 3, None),
        2: ("2025-03", "2024-11", None, "reversed"),
        3: ("2025-02", None, None, "bad_end"),
        4: ("2025-01", "2025-02", 2, None),
        5: (None, "2025-01", None, "bad_start"),
    }


def test_file_month(spark):
    df = spark.createDataFrame([("fhvhv_tripdata_2025-01.parquet",), ("/a/b/fhvhv_tripdata_2024-12.parquet",), ("README.txt",)], "f string")
    assert [r[0] for r in df.select(file_month("f")).collect()] == ["2025-01", "2024-12", None]
    assert df.select(file_month(F.col("f"))).count() == 3
