"""Jobs without reference SQL, checked against straightforward Python versions on small tables."""

from __future__ import annotations

import re
import struct

import duckdb
import pytest
import xxhash

from tripstack import schema as S
from tripstack.plans import jobs

VALID = re.compile(r"[0-9]{4}-(0?[1-9]|1[0-2])")


def _ordinal(s):
    if not isinstance(s, str) or not VALID.fullmatch(s):
        return None
    y, m = s.split("-")
    return int(y) * 12 + int(m) - 1


def _month(o):
    return f"{o // 12:04d}-{o % 12 + 1:02d}"


def simulate_replay(folder):
    con = duckdb.connect()

    def q(sql):
        return con.execute(sql).fetchall()

    catalog = {f: (c, b) for f, c, b in q(f"SELECT file_name, content_length, bytes_readable FROM '{folder}/source_files.parquet'")}
    staged = dict(q(f"SELECT file_name, size_bytes FROM '{folder}/staged_files.parquet'"))
    counts = dict(q(f"SELECT source_file, count(*) FROM '{folder}/trip_records.parquet' GROUP BY 1"))
    runs = q(f"SELECT DISTINCT run_id, start_month, end_month, requested_at FROM '{folder}/ingest_requests.parquet'")
    runs.sort(key=lambda r: (r[3], r[0]))
    landed = {f for f, size in staged.items() if f in catalog and catalog[f][0] == size}
    out = []
    for run_id, start, end, _ in runs:
        lo, hi = _ordinal(start), _ordinal(end)
        if lo is None or hi is None or lo > hi:
            out.append((run_id, None, "invalid", None))
            continue
        for o in range(lo, hi + 1):
            name = S.month_file_name(_month(o))
            if name in landed:
                out.append((run_id, _month(o), "skipped", None))
            elif name in catalog and catalog[name][0] == catalog[name][1]:
                landed.add(name)
                out.append((run_id, _month(o), "loaded", counts.get(name, 0)))
            else:
                out.append((run_id, _month(o), "failed", None))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_a_plain_simulation(spark, data_root, folder, scratch):
    got = jobs.replay_ingest_requests(spark, str(data_root / folder), root=scratch)
    rows = sorted(((r.run_id, r.source_month, r.status, r.n_rows) for r in got.collect()), key=str)
    assert rows == simulate_replay(data_root / folder)
    errors = [r.error for r in got.collect() if r.status in ("failed", "invalid")]
    assert all(errors)
    assert all(r.error is None for r in got.collect() if r.status in ("skipped", "loaded"))


def _spark_xxhash64(seed: int, name: str, row: int) -> int:
    h = xxhash.xxh64_intdigest(struct.pack("<i", seed), seed=42)
    h = xxhash.xxh64_intdigest(name.encode("utf-8"), seed=h)
    h = xxhash.xxh64_intdigest(struct.pack("<q", row), seed=h)
    return h - (1 << 64) if h >= 1 << 63 else h
