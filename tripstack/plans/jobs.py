"""Entry points: each job reads the tables it needs from one data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds the Parquet tables
``trip_records`` (stacked monthly trip files with their ``source_file``; without it, the monthly
files themselves), ``source_files`` (the
source catalog), ``staged_files`` (the staging folder listing), ``ingest_requests`` (the run log)
``file_columns`` (each file's stored schema) and ``context_columns`` (column mappings). Keyword
arguments carry the run parameters; their defaults replay the example runs the tables were logged
with (run date 2025-09-05, ranges 2024-06..2025-06 and 2024-07..2025-03). Jobs that write tables
put them in a fresh folder under ``spark.checkpoint.dir`` unless given a ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.functions.months import expand_months
from tripstack.operators import activity
from tripstack.operators import contexts as ctx_ops
from tripstack.operators import keys as key_ops
from tripstack.operators import profile as profile_ops
from tripstack.operators import requests as request_ops
from tripstack.operators import sampling as sample_ops
from tripstack.operators import trips as trip_ops
from tripstack.operators import zones
from tripstack.plans import bucketed_layer, clean_layer, exploration, kept_parts, month_runs
from tripstack.plans import ingest as ingest_plan
from tripstack.plans import raw_layer as raw_plan
from tripstack.sources import catalog as catalog_src
from tripstack.sources.staging import StagingArea
from tripstack.sources.trip_files import read_table, read_trip_files, read_trip_table
from tripstack.streaming import ingest_stream, profile_stream, raw_layer_stream
from tripstack.workspace import fresh_dir, path_exists

EXAMPLE_RUN_DATE = "20250905"
INGEST_RANGE = ("2024-06", "2025-06")
SCAN_RANGE = ("2024-07", "2025-03")
EXAMPLE_FILE = "fhvhv_tripdata_2025-01.parquet"
SAMPLE_SIZE = 50_000
SAMPLE_SEED = 20250905


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _trips(spark: SparkSession, data_dir: str, lineage: bool = False) -> DataFrame:
    """The trips of a data folder: its ``trip_records`` table or, without one, the monthly files there."""
    path = _path(data_dir, "trip_records")
    if path_exists(spark, path):
        return read_trip_table(spark, path, lineage=lineage)
    return read_trip_files(spark, [f"{data_dir.rstrip('/')}/{S.FILE_PREFIX}*{S.FILE_SUFFIX}"], lineage=lineage)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, _path(data_dir, name))


def _trip_columns(df: DataFrame) -> list[str]:
    """The stored columns of a trip table, without storage lineage or the sample's draw key."""
    return [c for c in df.columns if c not in (S.SOURCE_PATH, S.SOURCE_ROW, "sample_key")]


# -- month ranges and landing ----------------------------------------------------------------


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged request's months, one row per (run, month); invalid requests flagged."""
    return request_ops.expand_month_requests(_table(spark, data_dir, "ingest_requests"))


def validate_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged request checked before any data is read, with its months normalised."""
    return request_ops.validate_ingest_requests(_table(spark, data_dir, "ingest_requests"))


def pending_months(spark: SparkSession, data_dir: str, start: str = INGEST_RANGE[0], end: str = INGEST_RANGE[1]) -> DataFrame:
    """Months of a range not landed in staging yet, and whether the source can deliver each."""
    months = request_ops.month_range_frame(spark, start, end)
    return request_ops.pending_months(
        months, _table(spark, data_dir, "source_files"), _table(spark, data_dir, "staged_files")
    )


def staged_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in staging that are not complete months: stopped downloads, temporary copies, strangers."""
    return catalog_src.staged_leftovers(_table(spark, data_dir, "staged_files"), _table(spark, data_dir, "source_files"))


def _seeded_staging(spark: SparkSession, data_dir: str, root: str | None) -> tuple[StagingArea, DataFrame, DataFrame]:
    """The staging area under ``root``, new or as earlier runs left it, with complete staged files adopted."""
    staging = StagingArea(spark, root or fresh_dir(spark, "staging"))
    trips = _trips(spark, data_dir, lineage=True)
    catalog = _table(spark, data_dir, "source_files")
    ingest_plan.adopt_staged_files(staging, _table(spark, data_dir, "staged_files"), catalog, trips)
    return staging, trips, catalog


def ingest_status(
    spark: SparkSession, data_dir: str, start: str = INGEST_RANGE[0], end: str = INGEST_RANGE[1], root: str | None = None
) -> DataFrame:
    """Outcome per month of one landing run over a range: skipped, loaded or failed."""
    request_ops.month_range_frame(spark, start, end)
    staging, trips, catalog = _seeded_staging(spark, data_dir, root)
    status = ingest_plan.ingest_months(staging, trips, catalog, start, end)
    return ingest_plan.ingest_status_only(status)


def incremental_ingest(
    spark: SparkSession, data_dir: str, start: str = INGEST_RANGE[0], end: str = INGEST_RANGE[1], root: str | None = None
) -> DataFrame:
    """The staging table after one landing run over a range (months landed before included).

    Running it again on the same ``root`` lands only what is missing.
    """
    request_ops.month_range_frame(spark, start, end)
    staging, trips, catalog = _seeded_staging(spark, data_dir, root)
    ingest_plan.ingest_months(staging, trips, catalog, start, end).collect()
    return staging.read()


def staging_consistency(
    spark: SparkSession, data_dir: str, start: str = INGEST_RANGE[0], end: str = INGEST_RANGE[1], root: str | None = None
) -> DataFrame:
    """Rows per landed month in staging, in the ledger and at the source.

    With a ``root``, the staging table there is only read; without one, a landing run fills a new one first.
    """
    if root:
        return ingest_plan.staging_consistency(StagingArea(spark, root), _trips(spark, data_dir))
    request_ops.month_range_frame(spark, start, end)
    staging, trips, catalog = _seeded_staging(spark, data_dir, root)
    ingest_plan.ingest_months(staging, trips, catalog, start, end).collect()
    return ingest_plan.staging_consistency(staging, trips)


def staged_null_profile(
    spark: SparkSession, data_dir: str, start: str = INGEST_RANGE[0], end: str = INGEST_RANGE[1], root: str | None = None
) -> DataFrame:
    """The null profile of all staged trips after one landing run; on the same ``root`` only new months are counted."""
    root = root or fresh_dir(spark, "staged_profile")
    staging, trips, catalog = _seeded_staging(spark, data_dir, f"{root}/staging")
    ingest_plan.ingest_months(staging, trips, catalog, start, end)
    return kept_parts.staged_null_profile(staging, f"{root}/profile")


def staged_sample(
    spark: SparkSession, data_dir: str, start: str = INGEST_RANGE[0], end: str = INGEST_RANGE[1], root: str | None = None
) -> DataFrame:
    """A uniform sample of all staged trips after one landing run; on the same ``root`` only new months are drawn from."""
    root = root or fresh_dir(spark, "staged_sample")
    staging, trips, catalog = _seeded_staging(spark, data_dir, f"{root}/staging")
    ingest_plan.ingest_months(staging, trips, catalog, start, end)
    sample = kept_parts.staged_sample(staging, f"{root}/sample", SAMPLE_SIZE, SAMPLE_SEED)
    return sample.select(S.SOURCE_MONTH, *S.TRIP_COLUMNS)


def rejoin_bucketed_tables(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, buckets: int = 16, database: str | None = None
) -> DataFrame:
    """The wide trip table rebuilt from bucketed context tables, whose join moves no rows."""
    root = fresh_dir(spark, "bucketed")
    database = database or root.rsplit("/", 1)[1].replace("-", "_")
    bucketed_layer.write_bucketed_tables(_numbered(spark, data_dir, processed_date), S.DEFAULT_CONTEXTS, database, buckets, root)
    return bucketed_layer.rejoin_bucketed_tables(spark, S.DEFAULT_CONTEXTS, database)


def replay_ingest_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every logged request run in order against one evolving staging area, with per-month outcomes."""
    root = root or fresh_dir(spark, "replay")
    ingest_plan.fresh_staging(spark, f"{root}/staging")
    staging, trips, catalog = _seeded_staging(spark, data_dir, f"{root}/staging")
    return ingest_plan.replay_ingest_requests(
        staging, _table(spark, data_dir, "ingest_requests"), trips, catalog, f"{root}/status"
    )


def land_and_split_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The raw layer, rejoined, after every logged request has landed its months and split them under its date.

    Running it again on the same ``root`` changes nothing.
    """
    root = root or fresh_dir(spark, "month_runs")
    staging, trips, catalog = _seeded_staging(spark, data_dir, f"{root}/staging")
    contexts = raw_plan.resolve_contexts(_table(spark, data_dir, "context_columns"), spark)
    month_runs.land_and_split_runs(staging, _table(spark, data_dir, "ingest_requests"), trips, catalog, contexts, f"{root}/layer")
    return ctx_ops.rejoin_raw_tables(raw_plan.read_raw_layer(spark, f"{root}/layer", list(contexts)))


def land_months_side_by_side(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What became of each month when all logged requests run at the same time on one staging area."""
    staging, trips, catalog = _seeded_staging(spark, data_dir, root)
    return month_runs.land_side_by_side(staging.root, _table(spark, data_dir, "ingest_requests"), trips, catalog)


def month_range_scan(spark: SparkSession, data_dir: str, start: str = SCAN_RANGE[0], end: str = SCAN_RANGE[1]) -> DataFrame:
    """Trip rows of the monthly files from start to end month, tagged with each file's month."""
    return ingest_plan.month_range_scan(_trips(spark, data_dir), _table(spark, data_dir, "source_files"), start, end)


def scan_trip_file(spark: SparkSession, data_dir: str, file_name: str = "fhvhv_tripdata_2024-10.parquet") -> DataFrame:
    """The rows of one monthly file; a file with no rows is an error."""
    return trip_ops.select_trip_file(_trips(spark, data_dir), file_name).select(*S.TRIP_COLUMNS)


# -- profiles and quality checks -------------------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trip rows."""
    return profile_ops.row_count(_trips(spark, data_dir))


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the trip data with type and declared nullability."""
    return profile_ops.describe_schema(_trips(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the trip data: type, null count and null percentage."""
    return profile_ops.null_profile(_trips(spark, data_dir))


def monthly_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares of every trip column per monthly file."""
    return profile_ops.monthly_null_profile(_trips(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and retyped columns of each monthly file against the expected schema."""
    return profile_ops.schema_drift_report(_table(spark, data_dir, "file_columns"))


def validate_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every column mapping: missing, duplicate and unassigned columns."""
    return ctx_ops.validate_contexts(_table(spark, data_dir, "context_columns"))


def month_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every trip column's values moved from each monthly file to the next."""
    return profile_ops.month_drift(_trips(spark, data_dir))


def misfit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, distances and times unlike those of other trips between the same two zones."""
    return zones.misfit_trips(key_ops.assign_trip_id(_trips(spark, data_dir, lineage=True)))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual ride time between any two zones, chained where nobody rode directly."""
    return zones.zone_travel_times(_trips(spark, data_dir))


def pickup_forecast(spark: SparkSession, data_dir: str, month: str = "2025-06") -> DataFrame:
    """Pickups to expect per zone and hour of a month, from the files of earlier months."""
    return zones.pickup_forecast(_trips(spark, data_dir), month)


def preview_trips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first rows of the trip data."""
    return sample_ops.preview(_trips(spark, data_dir), n)


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's wait and ride beside dispatch, distance and pay."""
    return trip_ops.trip_durations(_trips(spark, data_dir))


def duration_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: missing and negative waits, negative and zero rides."""
    return trip_ops.duration_checks(_trips(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once in the same monthly file, with their copy counts."""
    return trip_ops.duplicate_trip_rows(_trips(spark, data_dir))


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per month pair."""
    return trip_ops.late_trip_rows(_trips(spark, data_dir))


def trip_time_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, rows whose reported trip time strays from dropoff - pickup by over a second."""
    return trip_ops.trip_time_mismatch(_trips(spark, data_dir))


def base_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base codes written in more than one way, with the rows carrying each spelling."""
    return trip_ops.base_spelling_variants(_trips(spark, data_dir))


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and late rows per monthly file."""
    return trip_ops.monthly_row_counts(_trips(spark, data_dir))


def explore_trip_month(spark: SparkSession, data_dir: str, source_file: str = EXAMPLE_FILE) -> DataFrame:
    """One file's schema with declared nullability and null shares from a 50,000-row sample."""
    return exploration.explore_trip_month(_trips(spark, data_dir, lineage=True), source_file, SAMPLE_SIZE, SAMPLE_SEED)


def data_check_month(spark: SparkSession, data_dir: str, source_file: str = EXAMPLE_FILE) -> DataFrame:
    """Ten rows of one file with waiting and travel times (its row count is logged)."""
    return exploration.data_check_month(_trips(spark, data_dir), source_file).rows


# -- keys, samples and the raw layer ---------------------------------------------------------


def trip_id_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, the range of trip ids it receives when all files are numbered in month order."""
    return key_ops.trip_id_offsets(_trips(spark, data_dir))


def assign_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row with its dense, repeatable trip_id and file month."""
    numbered = key_ops.assign_trip_id(_trips(spark, data_dir, lineage=True))
    return numbered.select(S.TRIP_KEY, S.SOURCE_MONTH, *S.TRIP_COLUMNS)


def stamp_processed_date(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Every trip row with the run date as a constant yyyyMMdd string."""
    return key_ops.stamp_processed_date(_trips(spark, data_dir), processed_date)


def _numbered(spark: SparkSession, data_dir: str, processed_date: str) -> DataFrame:
    return raw_plan.numbered_trips(_trips(spark, data_dir, lineage=True), key_ops.resolve_processed_date(processed_date))


def _raw_table(spark: SparkSession, data_dir: str, name: str, processed_date: str) -> DataFrame:
    return ctx_ops.split_by_context(_numbered(spark, data_dir, processed_date), {name: S.DEFAULT_CONTEXTS[name]})[name]


def raw_dispatch_base(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Dispatch context: who dispatched each trip."""
    return _raw_table(spark, data_dir, "raw_dispatch_base", processed_date)


def raw_trip_time_location(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Time and location context: when and where each trip happened."""
    return _raw_table(spark, data_dir, "raw_trip_time_location", processed_date)


def raw_fare_payment(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Fare context: the money components of each trip."""
    return _raw_table(spark, data_dir, "raw_fare_payment", processed_date)


def raw_request_flags(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Request-flags context: shared-ride, Access-a-Ride and wheelchair flags."""
    return _raw_table(spark, data_dir, "raw_request_flags", processed_date)


def rejoin_raw_tables(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """The wide trip table rebuilt from the four context tables."""
    tables = ctx_ops.split_by_context(_numbered(spark, data_dir, processed_date), S.DEFAULT_CONTEXTS)
    return ctx_ops.rejoin_raw_tables(tables)


def reconcile_raw_tables(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Whether splitting the numbered trips and rejoining them loses, adds or changes anything."""
    numbered = _numbered(spark, data_dir, processed_date)
    rejoined = ctx_ops.rejoin_raw_tables(ctx_ops.split_by_context(numbered, S.DEFAULT_CONTEXTS))
    return ctx_ops.reconcile_raw_tables(numbered, rejoined)


def random_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable uniform sample of exactly n trip rows without replacement."""
    trips = _trips(spark, data_dir, lineage=True)
    return sample_ops.random_sample(trips, n, seed).select(*_trip_columns(trips))


def number_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """The sample numbered 0 to m-1 in its draw order."""
    trips = _trips(spark, data_dir, lineage=True)
    numbered = key_ops.number_sample(sample_ops.random_sample(trips, n, seed))
    return numbered.select(S.TRIP_KEY, *_trip_columns(trips))


def table_shapes(spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Row and column counts of the trips, their sample, the four raw tables and their rejoin."""
    trips = _trips(spark, data_dir)
    sample = random_sample(spark, data_dir)
    numbered = _numbered(spark, data_dir, processed_date)
    tables = ctx_ops.split_by_context(numbered, S.DEFAULT_CONTEXTS)
    shapes = {"trip_records": trips, "sample": sample, **tables, "rejoined": ctx_ops.rejoin_raw_tables(tables)}
    return profile_ops.table_shapes(shapes)


def build_raw_layer(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """The full raw layer written for one run date; what landed per table, read back."""
    return raw_plan.build_raw_layer(
        _trips(spark, data_dir, lineage=True),
        _table(spark, data_dir, "context_columns"),
        root or fresh_dir(spark, "raw_layer"),
        processed_date,
    )


def write_raw_tables(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """The four context tables written by name and partitioned by date; rows and columns read back."""
    root = root or fresh_dir(spark, "raw_layer")
    raw_plan.build_raw_layer(
        _trips(spark, data_dir, lineage=True), _table(spark, data_dir, "context_columns"), root, processed_date
    )
    names = list(ctx_ops.contexts_from_table(_table(spark, data_dir, "context_columns"), 1))
    return raw_plan.raw_layer_summary(spark, root, names).select("table_name", S.PARTITION_COL, "n_rows", "columns")


def sample_raw_layer(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """A trial raw layer from a 50,000-row sample, under its own root, rejoined from disk."""
    return raw_plan.sample_raw_layer(
        _trips(spark, data_dir, lineage=True),
        _table(spark, data_dir, "context_columns"),
        root or fresh_dir(spark, "sample_raw_layer"),
        SAMPLE_SIZE,
        SAMPLE_SEED,
        processed_date,
    )


def reconcile_raw_layer(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """Proof that the written raw layer of one date lost nothing, from the tables on disk."""
    return raw_plan.reconcile_raw_layer(
        _trips(spark, data_dir, lineage=True),
        _table(spark, data_dir, "context_columns"),
        root or fresh_dir(spark, "raw_layer"),
        processed_date,
    )


def rerun_raw_layer_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Two run dates written, one rerun on other files; what each date holds afterwards."""
    root = root or fresh_dir(spark, "raw_layer")
    trips = _trips(spark, data_dir, lineage=True)
    mapping = _table(spark, data_dir, "context_columns")
    files = lambda start, end: F.col(S.SOURCE_FILE).isin([S.month_file_name(m) for m in expand_months(start, end)])
    first_half, second_half = trips.where(files("2024-07", "2024-12")), trips.where(files("2025-01", "2025-06"))
    raw_plan.build_raw_layer(first_half, mapping, root, "20250905")
    raw_plan.build_raw_layer(trips, mapping, root, "20250921")
    raw_plan.build_raw_layer(second_half, mapping, root, "20250905")
    names = list(ctx_ops.contexts_from_table(mapping, 1))
    return raw_plan.raw_layer_summary(spark, root, names).select(
        "table_name", S.PARTITION_COL, "n_rows", "min_trip_id", "max_trip_id"
    )


def clean_trip_layer(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """Clean trips of one run date of the raw layer, which is built first; quarantined ones get a table beside them."""
    root = root or fresh_dir(spark, "clean_layer")
    build_raw_layer(spark, data_dir, processed_date, f"{root}/raw")
    tables = raw_plan.read_raw_layer(spark, f"{root}/raw", S.RAW_TABLES, processed_date)
    clean_layer.write_clean_layer(ctx_ops.rejoin_raw_tables(tables), f"{root}/clean")
    return clean_layer.read_clean_layer(spark, f"{root}/clean")


def licensee_month_report(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """Monthly report per licensee from the raw tables of one run date; without a ``root`` they are built first."""
    if not root:
        root = fresh_dir(spark, "raw_layer")
        build_raw_layer(spark, data_dir, processed_date, root)
    tables = raw_plan.read_raw_layer(spark, root, S.RAW_TABLES, processed_date)
    return activity.licensee_month_report(ctx_ops.rejoin_raw_tables(tables))


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when trips start and end, and how long riders waited."""
    return activity.zone_hour_balance(_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest fleet that could have served each licensee's trips, hour by hour."""
    return activity.peak_trips_under_way(_trips(spark, data_dir))


# -- streams ---------------------------------------------------------------------------------


def stream_ingest_months(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly files landed as the source publishes them, read as a stream; the staging table after."""
    root = root or fresh_dir(spark, "stream_ingest")
    staging = StagingArea(spark, f"{root}/staging")
    trips = _trips(spark, data_dir, lineage=True)
    catalog = _table(spark, data_dir, "source_files")
    ingest_plan.adopt_staged_files(staging, _table(spark, data_dir, "staged_files"), catalog, trips)
    ingest_stream.run_until_drained(
        spark, _path(data_dir, "source_files"), catalog.schema, trips, staging, f"{root}/checkpoint"
    )
    return staging.read()


def stream_raw_layer(
    spark: SparkSession, data_dir: str, processed_date: str = EXAMPLE_RUN_DATE, root: str | None = None
) -> DataFrame:
    """The four context tables fed from a stream of trip rows; their rejoin after the stream drains."""
    root = root or fresh_dir(spark, "stream_raw_layer")
    path = _path(data_dir, "trip_records")
    schema = _trips(spark, data_dir).schema
    raw_layer_stream.run_until_drained(spark, path, schema, f"{root}/layer", f"{root}/checkpoint", processed_date)
    return raw_layer_stream.read_rejoined(spark, f"{root}/layer", processed_date)


def stream_monthly_row_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-month row counts kept current while trip rows arrive as a stream."""
    root = root or fresh_dir(spark, "stream_counts")
    path = _path(data_dir, "trip_records")
    schema = _trips(spark, data_dir).schema
    return profile_stream.monthly_row_counts(spark, path, schema, f"{root}/out", f"{root}/checkpoint")


def stream_null_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The null profile of the trip columns kept current while rows arrive as a stream."""
    root = root or fresh_dir(spark, "stream_nulls")
    path = _path(data_dir, "trip_records")
    schema = _trips(spark, data_dir).schema
    return profile_stream.null_profile(spark, path, schema, f"{root}/out", f"{root}/checkpoint")
