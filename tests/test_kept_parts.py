"""Results kept per month, and joins of bucketed tables."""

from __future__ import annotations

import pytest

from tripstack import schema as S
from tripstack.operators.profile import null_profile
from tripstack.plans import jobs
from tripstack.plans.ingest import month_rows
from tripstack.plans.kept_parts import staged_null_profile, staged_sample


def _rows(df):
    return sorted(map(str, df.collect()))


def _land(staging, trips, months, replace=False):
    staging.write_months(month_rows(trips, [S.month_file_name(m) for m in months]))
    counts = staging.month_counts(months)
    staging.record([(S.month_file_name(m), m, 1, counts[m], None) for m in months], replace)


@pytest.fixture()
def trips(spark, data_root):
    return jobs._trips(spark, str(data_root / "sf0.001"), lineage=True)


def test_profile_and_sample_jobs(spark, data_root, scratch):
    data = str(data_root / "sf0.001")
    assert _rows(jobs.staged_null_profile(spark, data)) == _rows(jobs.null_profile(spark, data).where("column_name <> 'source_file'"))
    first = jobs.staged_sample(spark, data, "2024-09", "2024-10", root=scratch).count()
    assert first < jobs.staged_sample(spark, data, root=scratch).count() == jobs.row_count(spark, data).first()[0]


def test_bucketed_tables_join_without_a_shuffle(spark, data_root):
    data = str(data_root / "odd")
    wide = jobs.rejoin_bucketed_tables(spark, data, buckets=5)
    assert "Exchange" not in wide._jdf.queryExecution().executedPlan().toString()
    assert _rows(wide) == _rows(jobs.rejoin_raw_tables(spark, data))
