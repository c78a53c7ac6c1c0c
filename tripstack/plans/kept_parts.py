"""Results that are kept per landed month, so that a new month costs only its own rows.

Each part remembers the staged folder it came from. When a month is landed, reissued or taken away, only that
part is made anew or dropped; the total over all parts equals one scan of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.operators.profile import missing_counts, profile_from_counts
from tripstack.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, random_sample, rank_by_key
from tripstack.sources.published import Published, new_write
from tripstack.sources.staging import StagingArea


def _renewed(parts: dict[str, dict], folders: dict[str, str | None]) -> tuple[dict[str, dict], list[str]]:
    """The parts that still hold, and the months that need a new one."""
    kept = {month: part for month, part in parts.items() if month in folders and part["staged"] == folders[month]}
    return kept, sorted(set(folders) - set(kept))


def staged_null_profile(staging: StagingArea, root: str) -> DataFrame:
    """The null profile of all staged trips from counts per month kept under ``root``; only changed months are read."""
    store, folders = Published(staging.spark, root), staging.folders()
    kept, months = _renewed(store.read(), folders)
    fields = S.trip_schema().fields
    if months:
        rows = staging.read().where(F.col(S.SOURCE_MONTH).isin(months)).groupBy(S.SOURCE_MONTH)
        counted = {r[0]: list(r[1:]) for r in rows.agg(F.count(F.lit(1)), *missing_counts(fields)).collect()}
        none = [0] * (len(fields) + 1)
        kept |= {m: {"staged": folders[m], "counts": counted.get(m, none)} for m in months}
    store.update(lambda _: kept)
    names = ["_rows", *(f"_m{i}" for i in range(len(fields)))]
    counts = staging.spark.createDataFrame([p["counts"] for p in kept.values()], ", ".join(f"{n} long" for n in names))
    return profile_from_counts(counts.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)), fields)


def staged_sample(staging: StagingArea, root: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """The sample that ``random_sample`` draws from all staged trips, from one per month kept under ``root``.

    A month's ``n`` smallest keys hold all of its rows that can be among the ``n`` smallest of all months, so only
    changed months are drawn from again. ``n`` and ``seed`` belong to the root's parts; other values need another root.
    """
    spark, folders = staging.spark, staging.folders()
    store = Published(spark, f"{root}/{n}-{seed}")
    kept, months = _renewed(store.read(), folders)
    for month in months:
        path = f"{root}/{n}-{seed}/{new_write()}"
        rows = staging.read(lineage=True).where(F.col(S.SOURCE_MONTH) == month)
        random_sample(rows, n, seed).write.parquet(path)
        kept[month] = {"staged": folders[month], "sample": path}
    store.update(lambda _: kept)
    if not kept:
        return random_sample(staging.read(lineage=True), n, seed)
    drawn = spark.read.parquet(*(part["sample"] for part in kept.values()))
    ranked = rank_by_key(drawn, "sample_key", [S.SOURCE_PATH, S.SOURCE_ROW], "_rank")
    return ranked.where(F.col("_rank") < n).drop("_rank")
