"""Landing monthly trip files into staging: range scans, incremental runs and run replays.

A landing run takes an inclusive month range. It validates the range before touching any data,
skips months already landed, loads every month the source can deliver in full, and marks the
rest failed without stopping the others. All loadable months are written in one Spark job;
should that job fail, the months are retried one by one so that a single bad month cannot block
the rest. Rows become visible when their months are recorded in the ledger, all at once. Only
month names and per-month counts ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.functions.months import expand_months, file_month
from tripstack.operators.requests import checked_requests
from tripstack.sources.catalog import landed_files
from tripstack.sources.staging import StagingArea
from tripstack.sources.trip_files import conform_to_trip_schema
from tripstack.workspace import path_exists

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField(S.SOURCE_MONTH, T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass(frozen=True)
class CatalogEntry:
    file_name: str
    content_length: int
    bytes_readable: int


def _catalog_entries(catalog: DataFrame, names: list[str]) -> dict[str, CatalogEntry]:
    rows = (
        catalog.filter(F.col("file_name").isin(names))
        .select("file_name", "content_length", "bytes_readable")
        .collect()
    )
    return {r.file_name: CatalogEntry(r.file_name, int(r.content_length), int(r.bytes_readable)) for r in rows}


def month_rows(trips: DataFrame, names: list[str]) -> DataFrame:
    """``source_month``, the rows' origin if known, and the 25 trip columns of the named monthly files (filter pushed to the scan)."""
    rows = trips.filter(F.col(S.SOURCE_FILE).isin(names))
    origin = [c for c in (S.SOURCE_PATH, S.SOURCE_ROW) if c in trips.columns]
    return conform_to_trip_schema(rows.withColumn(S.SOURCE_MONTH, file_month(S.SOURCE_FILE)), keep=[S.SOURCE_MONTH, *origin])


def month_range_scan(trips: DataFrame, catalog: DataFrame, start: str, end: str) -> DataFrame:
    """Trip rows of the files from ``start`` to ``end`` as one table tagged with each file's month.

    Every month of the range must be readable in full at the source, otherwise ``ValueError``:
    a range scan never silently returns a partial range. Columns come out under the expected trip
    schema; repeated and late rows stay as they are, in their file's month.
    """
    months = expand_months(start, end)
    names = [S.month_file_name(m) for m in months]
    entries = _catalog_entries(catalog, names)
    bad = [n for n in names if n not in entries or entries[n].bytes_readable != entries[n].content_length]
    if bad:
        raise ValueError(f"months not readable at the source: {', '.join(bad)}")
    return month_rows(trips, names).select(S.SOURCE_MONTH, *S.TRIP_COLUMNS)


def adopt_staged_files(
    staging: StagingArea, staged: DataFrame, catalog: DataFrame, staged_rows: DataFrame
) -> list[str]:
    """Take complete files already sitting in a staging folder into the staging table.

    ``staged`` lists the folder (``file_name, size_bytes``); a file counts only if its exact name
    is a catalog file at the announced size. ``staged_rows`` holds the rows of those files (with
    ``source_file``). Months already in the ledger are left alone. Returns the adopted months.
    """
    complete = landed_files(staged, catalog).collect()
    known = staging.landed_months()
    todo = {r.source_month: r.file_name for r in complete if r.source_month not in known}
    if not todo:
        return []
    names = sorted(todo.values())
    staging.write_months(month_rows(staged_rows, names))
    counts = staging.month_counts(sorted(todo))
    entries = _catalog_entries(catalog, names)
    staging.record(
        [(todo[m], m, entries[todo[m]].content_length, counts[m], None) for m in sorted(todo)]
    )
    return sorted(todo)


def land_files(staging: StagingArea, trips: DataFrame, files: dict[str, str]) -> dict[str, str]:
    """Write each month's file to staging; returns why months failed.

    All months go in one job. If that fails, each gets a job of its own, so one bad file does not
    keep the others out.
    """
    if not files:
        return {}
    try:
        staging.write_months(month_rows(trips, list(files.values())))
        return {}
    except Exception:
        errors = {}
        for month, name in files.items():
            try:
                staging.write_months(month_rows(trips, [name]))
            except Exception as exc:
                errors[month] = str(exc) or type(exc).__name__
        return errors


def land_runs(
    staging: StagingArea, trips: DataFrame, catalog: DataFrame, runs: list[tuple[int | None, list[str]]]
) -> list[tuple]:
    """Land the months that a series of runs asks for, all in one write; returns each run's status rows.

    The first run that asks for a month loads it and later ones skip it. A month that the source
    cannot deliver is ``failed`` in every run that asks for it.
    """
    asked_by: dict[str, int | None] = {}
    for run_id, months in runs:
        for m in months:
            asked_by.setdefault(m, run_id)
    names = {m: S.month_file_name(m) for m in asked_by}
    entries = _catalog_entries(catalog, list(names.values()))
    landed = staging.landed_months()

    problems: dict[str, str] = {}
    for m, name in names.items():
        e = entries.get(name)
        if e is None:
            problems[m] = f"{name} is not published at the source"
        elif e.bytes_readable != e.content_length:
            problems[m] = f"{name} is cut short: {e.bytes_readable} of {e.content_length} bytes readable"
    loadable = {m: name for m, name in names.items() if m not in landed and m not in problems}
    errors = land_files(staging, trips, loadable)
    problems.update({m: f"{names[m]} could not be read: {error}" for m, error in errors.items()})
    loaded = [m for m in loadable if m not in errors]
    counts = staging.month_counts(loaded)
    ours = staging.record([(names[m], m, entries[names[m]].content_length, counts[m], asked_by[m]) for m in loaded])
    landed |= set(loaded) - ours  # another run was faster

    rows = []
    for run_id, months in runs:
        for m in months:
            if m in landed:
                rows.append((run_id, m, "skipped", None, None))
            elif m in problems:
                rows.append((run_id, m, "failed", None, problems[m]))
            else:
                rows.append((run_id, m, "loaded", counts[m], None))
                landed.add(m)
    return rows


def ingest_months(
    staging: StagingArea, trips: DataFrame, catalog: DataFrame, start: str, end: str, run_id: int | None = None
) -> DataFrame:
    """One landing run over ``start``..``end``; returns its status table.

    ``status`` is ``skipped`` (landed before this run), ``loaded`` or ``failed``; ``n_rows`` is the
    number of rows landed for a loaded month, read back from staging; ``error`` says why a month
    failed. An invalid or reversed range raises ``ValueError`` before any data is read.
    """
    rows = land_runs(staging, trips, catalog, [(run_id, expand_months(start, end))])
    return trips.sparkSession.createDataFrame(rows, STATUS_SCHEMA)


def replay_ingest_requests(
    staging: StagingArea,
    requests: DataFrame,
    trips: DataFrame,
    catalog: DataFrame,
    status_root: str,
) -> DataFrame:
    """Run every logged request in ``requested_at`` order (ties by ``run_id``) against one staging.

    A run logged twice runs once. Each run sees what earlier runs landed, so a resubmitted range
    skips what is already there. The log and the catalog tell which run lands which month, so the
    months of all runs land in one write. An invalid request gives one ``invalid`` row. The status
    rows are written under ``status_root`` partitioned by run, replacing earlier rows of the same
    runs, and the whole status table is returned read back.
    """
    spark = trips.sparkSession
    log = (
        checked_requests(requests)
        .select("run_id", "requested_at", "start_norm", "end_norm", "problem", "start_month", "end_month")
        .orderBy("requested_at", "run_id")
        .collect()
    )
    rows = [
        (r.run_id, None, "invalid", None, f"{r.problem}: start {r.start_month!r}, end {r.end_month!r}")
        for r in log
        if r.problem is not None
    ]
    valid = [(r.run_id, expand_months(r.start_norm, r.end_norm)) for r in log if r.problem is None]
    rows += land_runs(staging, trips, catalog, valid)
    if rows:
        (
            spark.createDataFrame(rows, STATUS_SCHEMA)
            .repartition("run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(status_root)
        )
    if not path_exists(spark, status_root):
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(STATUS_SCHEMA).parquet(status_root).select(*STATUS_SCHEMA.fieldNames())


def ingest_status_only(status: DataFrame) -> DataFrame:
    """The per-month status columns of one run."""
    return status.select(S.SOURCE_MONTH, "status", "n_rows", "error")


def fresh_staging(spark: SparkSession, root: str) -> StagingArea:
    """A staging area under ``root``; the folder must not hold an earlier staging table."""
    if path_exists(spark, f"{root.rstrip('/')}/trips"):
        raise ValueError(f"{root} already holds a staging table")
    return StagingArea(spark, root)


def staging_consistency(staging: StagingArea, trips: DataFrame) -> DataFrame:
    """Per landed month: rows in the staging table, in the ledger and at the source, and whether they agree.

    A month whose staged rows drifted from what was recorded when it landed, or from its source
    file, shows ``consistent = false``. Source rows are counted per file in one aggregation over
    the file-name column only.
    """
    staged = staging.read().groupBy(S.SOURCE_MONTH).agg(F.count(F.lit(1)).alias("staged_rows"))
    ledger = staging.ledger().select(S.SOURCE_MONTH, "file_name", F.col("n_rows").alias("ledger_rows"))
    source = trips.groupBy(S.SOURCE_FILE).agg(F.count(F.lit(1)).alias("source_rows"))
    joined = (
        ledger.join(staged, S.SOURCE_MONTH, "full_outer")
        .join(source, F.col("file_name") == F.col(S.SOURCE_FILE), "left")
        .select(
            S.SOURCE_MONTH,
            F.coalesce(F.col("staged_rows"), F.lit(0)).alias("staged_rows"),
            "ledger_rows",
            F.coalesce(F.col("source_rows"), F.lit(0)).alias("source_rows"),
        )
    )
    agree = (F.col("staged_rows") == F.col("ledger_rows")) & (F.col("ledger_rows") == F.col("source_rows"))
    return joined.withColumn("consistent", F.coalesce(agree, F.lit(False)))
