"""The source catalog (which monthly files are published, and how much of each is readable) and
the listing of the staging folder.

A month is *landed* when staging holds exactly its file name at the size the catalog announces;
a smaller copy is a stopped download. A catalog file is *readable* when every announced byte can
be fetched. Names compare exactly: case, blanks and suffixes matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landed_files(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """``file_name, source_month`` of staged files that are complete copies of a catalog file."""
    c = catalog.select("file_name", "source_month", "content_length")
    return (
        staged.select("file_name", "size_bytes")
        .join(c, "file_name", "inner")
        .filter(F.col("size_bytes") == F.col("content_length"))
        .select("file_name", "source_month")
        .distinct()
    )


def staged_leftovers(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Staged files that are not complete months, with the reason.

    ``partial``: listed at the source and smaller (a stopped download); ``oversize``: listed and
    larger; ``unknown``: not a catalog file at all (temporary copies, strangers).
    """
    c = catalog.select("file_name", F.col("content_length").alias("expected_bytes"))
    j = staged.select("file_name", "size_bytes").join(c, "file_name", "left")
    reason = (
        F.when(F.col("expected_bytes").isNull(), F.lit("unknown"))
        .when(F.col("size_bytes") < F.col("expected_bytes"), F.lit("partial"))
        .when(F.col("size_bytes") > F.col("expected_bytes"), F.lit("oversize"))
    )
    return (
        j.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "size_bytes", "expected_bytes", "reason")
    )
