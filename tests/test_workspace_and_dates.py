"""Run dates and the folders jobs write to."""

from __future__ import annotations

import datetime as dt

import pytest

from tripstack.operators.keys import resolve_processed_date
from tripstack.workspace import checkpoint_root, fresh_dir, path_exists


def test_processed_date_forms():
    assert resolve_processed_date("20250905") == "20250905"
    assert resolve_processed_date("2025-09-05") == "20250905"
    assert resolve_processed_date(dt.date(2025, 9, 5)) == "20250905"
    assert resolve_processed_date(dt.datetime(2025, 9, 5, 23, 59)) == "20250905"
    assert resolve_processed_date() == dt.date.today().strftime("%Y%m%d")
    for bad in ("2025-13-01", "05/09/2025", "yesterday"):
        with pytest.raises(ValueError):
            resolve_processed_date(bad)


def test_fresh_dirs_are_new_and_under_the_checkpoint_folder(spark, scratch):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)
    assert path_exists(spark, scratch)
