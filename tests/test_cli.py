"""The command-line entry point runs a job with parameters and writes its result."""

from __future__ import annotations

import pytest

from tripstack.__main__ import job_names, main


def test_cli_runs_a_job_with_parameters(spark, data_root, scratch):
    assert "build_raw_layer" in job_names() and "month_range" in job_names()
    out = f"{scratch}/pending"
    main(["pending_months", str(data_root / "sf0.001"), "--param", "start=2025-01", "--param", "end=2025-06", "--out", out])
    got = sorted(r.source_month for r in spark.read.parquet(out).collect())
    assert got == ["2025-01", "2025-02", "2025-03", "2025-04", "2025-05", "2025-06"]
    with pytest.raises(SystemExit):
        main(["pending_months", str(data_root / "sf0.001"), "--param", "nope=1"])
