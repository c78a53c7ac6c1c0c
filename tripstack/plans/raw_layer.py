"""The raw layer: four context tables keyed by ``trip_id`` and ``processed_date``.

The full build numbers every input row once (one block table shared by all four tables), stamps
the run date, and writes each context as its own Parquet dataset partitioned by
``processed_date`` and the month of the trip's file. Each write reads only its own columns plus the
lineage from the scan and joins the small block table by broadcast, so no trip row is shuffled.

Each build writes to folders of its own and then publishes them for all four tables at once. Readers
see a date as it was or as it is now, at whatever point a build stops; other dates stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.functions.months import file_month
from tripstack.operators.contexts import (
    contexts_frame,
    contexts_from_table,
    reconcile_raw_tables,
    rejoin_raw_tables,
    require_valid_contexts,
)
from tripstack.operators.keys import (
    DEFAULT_BLOCK_ROWS,
    assign_trip_id,
    number_sample,
    plan_trip_ids,
    resolve_processed_date,
    stamp_processed_date,
)
from tripstack.operators.sampling import random_sample
from tripstack.sources.published import Published, new_write, partition_folders, write_partitioned


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def run_together(actions: list[Callable[[], None]]) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure after all end."""
    if len(actions) <= 1:
        for a in actions:
            a()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    for f in futures:
        f.result()


def write_raw_tables(numbered: DataFrame, contexts: Mapping[str, list[str]], root: str) -> dict[str, dict[str, str]]:
    """Write each context's table to a new folder under ``root/<name>``, which readers don't see before it is published.

    ``numbered`` holds ``trip_id``, ``processed_date``, ``source_month`` and the trip columns. The tables are
    independent projections, so their write jobs run concurrently. Returns each date's folder per month.
    """
    write, parts = new_write(), [S.PARTITION_COL, S.SOURCE_MONTH]
    run_together(
        [
            (lambda name=name, columns=columns: write_partitioned(
                numbered.select(S.TRIP_KEY, *columns, *parts), f"{table_path(root, name)}/{write}", parts
            ))
            for name, columns in contexts.items()
        ]
    )
    dates: dict[str, dict[str, str]] = {}
    for folder in partition_folders(numbered.sparkSession, f"{table_path(root, next(iter(contexts)))}/{write}", len(parts)):
        date, month = (part.partition("=")[2] for part in folder.split("/"))
        dates.setdefault(date, {})[month] = f"{write}/{folder}"
    return dates


def publish_dates(
    spark: SparkSession, root: str, contexts: Mapping[str, list[str]], dates: Mapping[str, dict[str, str]], move: bool = False
) -> None:
    """Show readers these dates, as ``write_raw_tables`` wrote them, in place of what they held before.

    With ``move``, a month that lies under another date leaves it at the same moment.
    """
    moved = {month for months in dates.values() for month in months} if move else set()

    def change(state: dict) -> dict:
        kept = {d: {m: f for m, f in months.items() if m not in moved} for d, months in state.get("dates", {}).items()}
        return {"tables": dict(contexts), "dates": kept | dict(dates)}

    Published(spark, root).update(change)


def months_by_date(spark: SparkSession, root: str) -> dict[str, set[str]]:
    """The months that each published date of a raw layer holds."""
    return {date: set(months) for date, months in Published(spark, root).read().get("dates", {}).items()}


def read_stored(spark: SparkSession, path: str, folders: list[str], columns: list[str]) -> DataFrame:
    """Rows of one raw table in the given ``folders`` under its ``path``, with ``processed_date`` as a string and the keys first."""
    types = dict(S.TRIP_COLUMN_TYPES)
    fields = [T.StructField(S.TRIP_KEY, T.LongType()), *(T.StructField(c, S.spark_type(types[c])) for c in columns)]
    schema = T.StructType([*fields, T.StructField(S.PARTITION_COL, T.StringType())])
    reader = spark.read.schema(schema).option("basePath", path)
    rows = reader.parquet(*(f"{path}/{f}" for f in folders)) if folders else spark.createDataFrame([], schema)
    return rows.select(S.TRIP_KEY, S.PARTITION_COL, *columns)


def read_raw_table(spark: SparkSession, root: str, name: str, processed_date: str | None = None) -> DataFrame:
    """One raw table as last published, whole or only one date of it; a date it lacks raises ``FileNotFoundError``."""
    state = Published(spark, root).read()
    dates = state.get("dates", {})
    if name not in state.get("tables", {}) or (processed_date is not None and processed_date not in dates):
        raise FileNotFoundError(f"raw table {name} has no processed_date={processed_date} under {root}")
    wanted = dates.values() if processed_date is None else [dates[processed_date]]
    folders = [folder for months in wanted for folder in months.values()]
    return read_stored(spark, table_path(root, name), folders, state["tables"][name])


def read_raw_layer(
    spark: SparkSession, root: str, names: list[str], processed_date: str | None = None
) -> dict[str, DataFrame]:
    """The raw tables by name; a date that was written only in part isn't there."""
    return {n: read_raw_table(spark, root, n, processed_date) for n in names}


def raw_layer_summary(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Per raw table and processed date on disk: rows, id range and the read-back column list."""
    parts = []
    for name in names:
        df = read_raw_table(spark, root, name)
        parts.append(
            df.groupBy(S.PARTITION_COL)
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.min(S.TRIP_KEY).alias("min_trip_id"),
                F.max(S.TRIP_KEY).alias("max_trip_id"),
            )
            .select(
                F.lit(name).alias("table_name"),
                S.PARTITION_COL,
                "n_rows",
                F.lit(len(df.columns)).alias("n_columns"),
                F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
                "min_trip_id",
                "max_trip_id",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_layer_dates(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Processed dates that each raw table of an existing layer holds rows for, with their row counts."""
    names = names or list(S.DEFAULT_CONTEXTS)
    return raw_layer_summary(spark, root, names).select("table_name", S.PARTITION_COL, "n_rows")


def resolve_contexts(mapping: DataFrame | Mapping[str, list[str]], spark: SparkSession, mapping_id: int = 1):
    """Validate a mapping (table or dict) against the trip columns and return it as a dict."""
    if isinstance(mapping, DataFrame):
        chosen = mapping.filter(F.col("mapping_id") == mapping_id)
    else:
        chosen = contexts_frame(spark, mapping, mapping_id)
    require_valid_contexts(chosen)
    return contexts_from_table(chosen, mapping_id)


def numbered_trips(trips: DataFrame, processed_date: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All trips numbered once and stamped: ``trip_id, processed_date, source_month`` + trip columns + lineage."""
    numbered = assign_trip_id(trips, plan=plan_trip_ids(trips, block_rows))
    return stamp_processed_date(numbered, processed_date).select(
        S.TRIP_KEY, S.PARTITION_COL, *[c for c in numbered.columns if c != S.TRIP_KEY]
    )


def build_raw_layer(
    trips: DataFrame,
    mapping: DataFrame | Mapping[str, list[str]],
    root: str,
    processed_date=None,
    mapping_id: int = 1,
) -> DataFrame:
    """Full-data raw layer for one run date; returns what landed, read back from disk.

    Refuses to run when the mapping is not valid. Output: one row per raw table with
    ``processed_date``, ``n_rows`` and ``n_columns``.
    """
    spark = trips.sparkSession
    date = resolve_processed_date(processed_date)
    contexts = resolve_contexts(mapping, spark, mapping_id)
    return _write_layer(numbered_trips(trips, date), contexts, root, date)


def _write_layer(numbered: DataFrame, contexts: Mapping[str, list[str]], root: str, date: str) -> DataFrame:
    spark = numbered.sparkSession
    publish_dates(spark, root, contexts, {date: {}} | write_raw_tables(numbered, contexts, root))
    written = spark.createDataFrame([(n, date, len(columns) + 2) for n, columns in contexts.items()], _WRITTEN)
    counts = raw_layer_summary(spark, root, list(contexts)).select("table_name", S.PARTITION_COL, "n_rows")
    return written.join(counts, ["table_name", S.PARTITION_COL], "left").select(
        "table_name", S.PARTITION_COL, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_columns"
    )


_WRITTEN = f"table_name string, {S.PARTITION_COL} string, n_columns int"


def reconcile_raw_layer(
    trips: DataFrame,
    mapping: DataFrame | Mapping[str, list[str]],
    root: str,
    processed_date=None,
    mapping_id: int = 1,
) -> DataFrame:
    """Build the layer for a date, read only that date back, rejoin and compare with the source."""
    spark = trips.sparkSession
    date = resolve_processed_date(processed_date)
    contexts = resolve_contexts(mapping, spark, mapping_id)
    numbered = numbered_trips(trips, date)
    _write_layer(numbered, contexts, root, date)
    rejoined = rejoin_raw_tables(read_raw_layer(spark, root, list(contexts), date))
    return reconcile_raw_tables(numbered, rejoined)


def sample_raw_layer(
    trips: DataFrame,
    mapping: DataFrame | Mapping[str, list[str]],
    root: str,
    n: int = 50_000,
    seed: int = 0,
    processed_date=None,
    mapping_id: int = 1,
) -> DataFrame:
    """Try a split on a uniform sample: sample, number once, stamp, write, rejoin.

    The tables go to a ``sample`` folder under ``root``, so a trial never overwrites the full-data
    tables there. Returns the numbered sample as rejoined from the written tables.
    """
    spark = trips.sparkSession
    root = table_path(root, "sample")
    date = resolve_processed_date(processed_date)
    contexts = resolve_contexts(mapping, spark, mapping_id)
    sample = number_sample(random_sample(trips, n, seed)).checkpoint()
    stamped = stamp_processed_date(sample, date).withColumn(S.SOURCE_MONTH, file_month(S.SOURCE_FILE))
    publish_dates(spark, root, contexts, {date: {}} | write_raw_tables(stamped, contexts, root))
    return rejoin_raw_tables(read_raw_layer(spark, root, list(contexts), date))
