"""Trip keys: a dense, repeatable ``trip_id`` and the run's ``processed_date`` stamp.

``assign_trip_id`` numbers rows 0 to n-1 ordered by source month, then stored file path, then
row position in the file, without moving all rows through one partition:

1. One aggregation over the lineage columns only counts the rows of each (month, file) and
   their first and last position. That table has one row per monthly file and is checkpointed.
2. A running sum over it gives each file's first id. Month totals are summed on the tiny month
   table; files are summed within their month, so no window sees every row of the table.
3. When a file's rows of a month fill positions first..last - the usual case, a file holding
   one month - a row's id is ``offset + source_row - first``: a map-side broadcast join, no
   shuffle of trip rows.
4. Only when some file interleaves months is the table rebuilt per *block* of positions
   (``source_row // block_rows``); rows of interleaved blocks are then ranked by a window
   partitioned by block, so no task ranks more than ``block_rows`` rows.

The broadcast is used only while the table's estimated size stays under a limit; past it the
table is also rebuilt per block and the join is left to a shuffle, which is slower but has no
size bound and gives no task more than a block of one file.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.functions.months import file_month
from tripstack.operators.sampling import rank_by_key

DEFAULT_BLOCK_ROWS = 1 << 22
# Largest estimated size of the block table that is joined by broadcast.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_BLOCK = "_block"
_FIRST = "_first_row"
_LAST = "_last_row"
_N = "_block_rows"
_OFFSET = "_block_offset"


def _require_lineage(df: DataFrame, what: str) -> None:
    missing = [c for c in (S.SOURCE_PATH, S.SOURCE_ROW) if c not in df.columns]
    if missing:
        raise ValueError(
            f"{what} needs the storage lineage columns {missing}; read the trips with lineage=True"
        )


def _block_expr(block_rows: int | None):
    if block_rows is None:
        return F.lit(0).cast("bigint")
    return F.expr(f"`{S.SOURCE_ROW}` div {int(block_rows)}")


def _month_source(df: DataFrame) -> str:
    """The column that tells a row's month: the month itself or its file's name."""
    for name in (S.SOURCE_MONTH, S.SOURCE_FILE):
        if name in df.columns:
            return name
    raise ValueError("trip rows need a source_file or source_month column")


def block_offsets(df: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Per block: row count, first/last position, first trip id and whether it is contiguous.

    With ``block_rows=None`` a block is all rows of one month in one file. If the rows carry file names instead of
    months, months are read from the names once they are counted, and a block has a row for each of its names.
    """
    keys = [S.SOURCE_MONTH, S.SOURCE_PATH, _BLOCK]
    source = _month_source(df)
    blocks = (
        df.select(source, S.SOURCE_PATH, S.SOURCE_ROW)
        .withColumn(_BLOCK, _block_expr(block_rows))
        .groupBy(source, S.SOURCE_PATH, _BLOCK)
        .agg(
            F.count(F.lit(1)).alias(_N),
            F.min(S.SOURCE_ROW).alias(_FIRST),
            F.max(S.SOURCE_ROW).alias(_LAST),
        )
    )
    names = []
    if source == S.SOURCE_FILE:
        names = [F.explode_outer(S.SOURCE_FILE).alias(S.SOURCE_FILE)]
        blocks = (
            blocks.withColumn(S.SOURCE_MONTH, file_month(S.SOURCE_FILE))
            .groupBy(*keys)
            .agg(
                F.sum(_N).alias(_N),
                F.min(_FIRST).alias(_FIRST),
                F.max(_LAST).alias(_LAST),
                F.collect_list(S.SOURCE_FILE).alias(S.SOURCE_FILE),
            )
        )
    month_totals = blocks.groupBy(S.SOURCE_MONTH).agg(F.sum(_N).alias("_month_rows"))
    month_start = month_totals.select(
        S.SOURCE_MONTH,
        (
            F.sum("_month_rows").over(Window.orderBy(S.SOURCE_MONTH).rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_month_offset"),
    )
    within = Window.partitionBy(S.SOURCE_MONTH).orderBy(S.SOURCE_PATH, _BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocks.withColumn("_within", F.coalesce(F.sum(_N).over(within), F.lit(0)))
        .join(month_start, S.SOURCE_MONTH, "left")
        .select(
            *keys,
            *names,
            _N,
            _FIRST,
            _LAST,
            (F.coalesce(F.col("_month_offset"), F.lit(0)) + F.col("_within")).alias(_OFFSET),
            (F.col(_N) == F.col(_LAST) - F.col(_FIRST) + 1).alias("_contiguous"),
        )
    )


@dataclass(frozen=True)
class TripIdPlan:
    """The checkpointed block table of one input and how to join it."""

    offsets: DataFrame
    block_rows: int | None
    n_blocks: int
    n_interleaved: int
    broadcast: bool


def plan_trip_ids(
    df: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    reliable: bool = True,
) -> TripIdPlan:
    """Count the input's (month, file) groups - or blocks, if a file interleaves months - once.

    The small table is checkpointed to the shared checkpoint folder; with ``reliable=False`` it is
    only persisted (for callers whose input is itself persisted for a short time, such as a
    micro-batch; call ``release`` when done).
    """
    _require_lineage(df, "assign_trip_id")

    def materialise(t: DataFrame) -> DataFrame:
        return t.checkpoint() if reliable else t.persist()

    chosen: int | None = None
    offsets = materialise(block_offsets(df, None))
    for attempt in (None, block_rows):
        if attempt is not None:
            chosen = attempt
            if not reliable:
                offsets.unpersist()
            offsets = materialise(block_offsets(df, attempt))
        stats = offsets.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(~F.col("_contiguous")).alias("mixed"),
            F.count_if(F.col(S.SOURCE_MONTH).isNull()).alias("no_month"),
            F.coalesce(F.sum(F.length(S.SOURCE_PATH) + F.length(_month_source(df)) + F.lit(64)), F.lit(0)).alias("bytes"),
        ).first()
        if stats.no_month:
            raise ValueError("some rows come from a file whose name carries no yyyy-MM month")
        if stats.mixed == 0 and int(stats.bytes) <= max_broadcast_bytes:
            break
    return TripIdPlan(offsets, chosen, int(stats.n), int(stats.mixed), int(stats.bytes) <= max_broadcast_bytes)


def first_trip_ids(plan: TripIdPlan) -> dict[str, int]:
    """The smallest trip id of each month."""
    return {r[0]: r[1] for r in plan.offsets.groupBy(S.SOURCE_MONTH).agg(F.min(_OFFSET)).collect()}


def release(plan: TripIdPlan) -> None:
    """Drop a plan's persisted block table."""
    plan.offsets.unpersist()


def assign_trip_id(
    df: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    plan: TripIdPlan | None = None,
) -> DataFrame:
    """Add ``trip_id`` (0 to n-1, dense) and ``source_month`` in front of the input columns.

    The input must carry the lineage columns of the scan (see ``read_trip_table``) and must not
    already have a ``trip_id``. Ids depend only on the stored files, never on split size or
    parallelism. Pass a ``plan`` (from ``plan_trip_ids``) to number several projections of the
    same input with one block table.
    """
    if S.TRIP_KEY in df.columns:
        raise ValueError("input already has a trip_id column; refusing to overwrite it")
    _require_lineage(df, "assign_trip_id")
    plan = plan or plan_trip_ids(df, block_rows)
    side = F.broadcast(plan.offsets) if plan.broadcast else plan.offsets

    keyed = df.withColumn(_BLOCK, _block_expr(plan.block_rows))
    joined = keyed.join(side, [_month_source(df), S.SOURCE_PATH, _BLOCK], "inner")
    out_cols = [S.TRIP_KEY, S.SOURCE_MONTH] + [c for c in df.columns if c != S.SOURCE_MONTH]

    parts = []
    if plan.n_interleaved < plan.n_blocks:
        parts.append(
            joined.filter(F.col("_contiguous")).withColumn(
                S.TRIP_KEY, F.col(_OFFSET) + F.col(S.SOURCE_ROW) - F.col(_FIRST)
            )
        )
    if plan.n_interleaved > 0:
        w = Window.partitionBy(S.SOURCE_MONTH, S.SOURCE_PATH, _BLOCK).orderBy(S.SOURCE_ROW)
        parts.append(
            joined.filter(~F.col("_contiguous")).withColumn(
                S.TRIP_KEY, F.col(_OFFSET) + F.row_number().over(w) - 1
            )
        )
    if not parts:
        return joined.withColumn(S.TRIP_KEY, F.lit(None).cast("bigint")).select(*out_cols)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(S.TRIP_KEY, F.col(S.TRIP_KEY).cast("bigint")).select(*out_cols)


def trip_id_offsets(df: DataFrame) -> DataFrame:
    """Per monthly file, its row count and the range of trip ids it receives (months ascending)."""
    counts = df.groupBy(S.SOURCE_FILE).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        S.SOURCE_MONTH, file_month(S.SOURCE_FILE)
    )
    before = Window.orderBy(S.SOURCE_MONTH, S.SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_rows").over(before), F.lit(0)).cast("bigint")
    return (
        counts.withColumn("first_trip_id", first)
        .withColumn("last_trip_id", F.col("first_trip_id") + F.col("n_rows") - 1)
        .select(S.SOURCE_MONTH, "n_rows", "first_trip_id", "last_trip_id")
        .orderBy(S.SOURCE_MONTH)
    )


def resolve_processed_date(date: dt.date | dt.datetime | str | None = None) -> str:
    """The run date as ``yyyyMMdd``; today when not given. Resolve once per run and reuse it."""
    if date is None:
        date = dt.date.today()
    if isinstance(date, (dt.date, dt.datetime)):
        return date.strftime("%Y%m%d")
    s = str(date).strip()
    for fmt in ("%Y%m%d", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt).strftime("%Y%m%d")
        except ValueError:
            pass
    raise ValueError(f"processed date {date!r} is neither yyyyMMdd nor yyyy-MM-dd")


def stamp_processed_date(df: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """Add ``processed_date`` (constant ``yyyyMMdd`` string) in front of the input columns."""
    if S.PARTITION_COL in df.columns:
        raise ValueError("input already has a processed_date column; refusing to overwrite it")
    d = resolve_processed_date(date)
    return df.select(F.lit(d).alias(S.PARTITION_COL), *df.columns)


def number_sample(sample: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Number a drawn sample 0 to m-1 in its draw order (``trip_id`` in front).

    The default order is the sample's draw key, then its storage position, which makes ids
    depend only on seed and input; it is ranked bucket by bucket (see ``rank_by_key``), so no
    task orders the whole sample. A custom ``order_by`` is ranked in one ordered window.
    """
    if S.TRIP_KEY in sample.columns:
        raise ValueError("sample already has a trip_id column; refusing to overwrite it")
    if order_by is None:
        ranked = rank_by_key(sample, "sample_key", [S.SOURCE_PATH, S.SOURCE_ROW], S.TRIP_KEY)
        return ranked.select(S.TRIP_KEY, *sample.columns)
    w = Window.orderBy(*order_by)
    return sample.select((F.row_number().over(w) - 1).cast("bigint").alias(S.TRIP_KEY), *sample.columns)
