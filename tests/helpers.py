"""Comparison helpers: Spark results against DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trip_records", "source_files", "staged_files", "ingest_requests", "file_columns", "context_columns"]


def duckdb_over(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, pd.Timedelta):
        return v.to_timedelta64().astype("timedelta64[us]")
    if isinstance(v, np.timedelta64):
        return v.astype("timedelta64[us]")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a, b = rows_of(spark_pdf), rows_of(duck_pdf)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x)), (ra, rb)
            else:
                assert x == y, (ra, rb)
