"""Missing values: null anywhere, and NaN in floating columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(field: T.StructField) -> Column:
    """True when the value is null, or NaN in a float/double column.

    ``isnan`` is applied to floating columns only: on other types it would be an error under ANSI
    mode. Empty and blank strings are values, not missing.
    """
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
