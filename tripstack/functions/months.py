"""Month strings: validation, normalisation to ``yyyy-MM`` and month arithmetic.

A month string is valid when it is exactly four ASCII digits, a dash, and a month 1 to 12 in
one or two digits. Anything else - blanks, other digits, a thirteenth month, null - is invalid.
Months are handled as ordinals (``year * 12 + month - 1``) so that ranges roll over the year
without any date parsing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for a valid month string; \z so that a trailing line break does not match.
MONTH_REGEX = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"
_MONTH_RE = re.compile(r"[0-9]{4}-(0?[1-9]|1[0-2])")

# yyyy-MM inside a monthly file name such as fhvhv_tripdata_2025-01.parquet
FILE_MONTH_REGEX = r"([0-9]{4}-[0-9]{2})\.parquet$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_valid(c: Column | str) -> Column:
    """True when the string is a valid month; false for null or anything else."""
    c = _col(c)
    return F.coalesce(c.rlike(MONTH_REGEX), F.lit(False))


def month_ordinal(c: Column | str) -> Column:
    """``year * 12 + month - 1`` of a valid month string, else null."""
    c = _col(c)
    year = F.substring_index(c, "-", 1).cast("int")
    month = F.substring_index(c, "-", -1).cast("int")
    return F.when(month_valid(c), year * 12 + month - 1)


def ordinal_to_month(o: Column | str) -> Column:
    """Month ordinal back to a ``yyyy-MM`` string."""
    o = _col(o)
    return F.when(o.isNotNull(), F.format_string("%04d-%02d", F.floor(o / 12).cast("int"), (o % 12 + 1).cast("int")))


def normalise_month(c: Column | str) -> Column:
    """Valid month written ``yyyy-MM`` (``2025-1`` becomes ``2025-01``); null when invalid."""
    return ordinal_to_month(month_ordinal(c))


def file_month(c: Column | str) -> Column:
    """The ``yyyy-MM`` in a monthly file name or path; null when it has none."""
    m = F.regexp_extract(_col(c), FILE_MONTH_REGEX, 1)
    return F.when(m != "", m)


def month_of(ts: Column | str) -> Column:
    """Calendar month ``yyyy-MM`` of a zone-less timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def parse_month(s: str) -> int:
    """Ordinal of a month string given as a job parameter; ``ValueError`` when it is invalid."""
    if not isinstance(s, str) or _MONTH_RE.fullmatch(s) is None:
        raise ValueError(f"invalid month {s!r}: expected yyyy-MM with a month from 1 to 12")
    year, month = s.split("-")
    return int(year) * 12 + int(month) - 1


def format_month(ordinal: int) -> str:
    return f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}"


def expand_months(start: str, end: str) -> list[str]:
    """Months from ``start`` to ``end`` inclusive as ``yyyy-MM``; ``ValueError`` if reversed."""
    lo, hi = parse_month(start), parse_month(end)
    if lo > hi:
        raise ValueError(f"start month {start} is after end month {end}")
    return [format_month(o) for o in range(lo, hi + 1)]
