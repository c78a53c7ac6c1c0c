"""Reference SQL kept beside the jobs it states results for.

Each ``.sql`` file beside a module is DuckDB SQL over the input tables (registered as views named
like the tables) that computes what one job returns. The tests compare each job with its file.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def read_sql(relative_path: str) -> str:
    """Text of a reference SQL file, by its path inside the package (``operators/x.sql``)."""
    return (_ROOT / relative_path).read_text()
