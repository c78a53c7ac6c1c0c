"""Raw-layer contexts: validate a column mapping, split a wide table by it, rejoin and reconcile.

A mapping assigns each trip column to one context (one raw table) at a position. It is a small
control table ``mapping_id, context_name, column_name, position``; identical repeated rows of it
are copies and count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack import schema as S

#: Trip ids whose rows are summed up together when two tables are compared: a thousandth of a billion rows.
BLOCK_IDS = 1 << 20
MAPPING_DDL = "mapping_id bigint, context_name string, column_name string, position int"


def contexts_frame(
    spark: SparkSession, contexts: Mapping[str, list[str]], mapping_id: int = 1
) -> DataFrame:
    """A Python ``{context: [columns]}`` mapping as a mapping table."""
    rows = [
        (mapping_id, ctx, col, i + 1) for ctx, cols in contexts.items() for i, col in enumerate(cols)
    ]
    return spark.createDataFrame(rows, MAPPING_DDL)


def _dedup(mapping: DataFrame) -> DataFrame:
    return mapping.dropDuplicates(["mapping_id", "context_name", "position"])


def validate_contexts(mapping: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per violation and mapping: ``missing``, ``duplicate`` or ``unassigned``.

    * ``missing``: a listed name that is not a column of the schema;
    * ``duplicate``: a name listed more than once anywhere in the mapping (one row per name);
    * ``unassigned``: a schema column the mapping never lists.

    Names compare exactly (case and blanks count). Reads no trip rows. A valid mapping gives none.
    """
    columns = list(columns if columns is not None else S.TRIP_COLUMNS)
    spark = mapping.sparkSession
    m = _dedup(mapping).select("mapping_id", "context_name", "column_name", "position")
    schema_cols = F.broadcast(spark.createDataFrame([(c,) for c in columns], "column_name string"))

    missing = (
        m.select("mapping_id", "column_name")
        .distinct()
        .join(schema_cols, "column_name", "left_anti")
        .select("mapping_id", "column_name", F.lit("missing").alias("problem"))
    )
    duplicate = (
        m.groupBy("mapping_id", "column_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("mapping_id", "column_name", F.lit("duplicate").alias("problem"))
    )
    names = F.array(*[F.lit(c) for c in columns])
    unassigned = (
        m.groupBy("mapping_id")
        .agg(F.collect_set("column_name").alias("_listed"))
        .select("mapping_id", F.explode(F.array_except(names, F.col("_listed"))).alias("column_name"))
        .select("mapping_id", "column_name", F.lit("unassigned").alias("problem"))
    )
    return missing.unionByName(duplicate).unionByName(unassigned)


def require_valid_contexts(mapping: DataFrame, columns: list[str] | None = None) -> None:
    """Raise ``ValueError`` listing the violations when the mapping is not valid."""
    bad = validate_contexts(mapping, columns).orderBy("mapping_id", "problem", "column_name").collect()
    if bad:
        found = ", ".join(f"{r.column_name!r} {r.problem}" for r in bad)
        raise ValueError(f"context mapping is not valid: {found}")


def contexts_from_table(mapping: DataFrame, mapping_id: int = 1) -> dict[str, list[str]]:
    """The ``{context: [columns in position order]}`` of one mapping (a schema-sized control table)."""
    rows = (
        _dedup(mapping.filter(F.col("mapping_id") == mapping_id))
        .select("context_name", "column_name", "position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no context mapping with mapping_id {mapping_id}")
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r.context_name, []).append((r.position, r.column_name))
    order = {c: i for i, c in enumerate(S.TRIP_COLUMNS)}

    def first_col(item):
        return min(order.get(c, len(order)) for _, c in item[1])

    return {ctx: [c for _, c in sorted(cols)] for ctx, cols in sorted(out.items(), key=first_col)}


def split_by_context(df: DataFrame, contexts: Mapping[str, list[str]]) -> dict[str, DataFrame]:
    """One projection per context: ``trip_id``, ``processed_date``, then the context's columns.

    Every row is kept in every table. Each projection reads only its own columns from the scan.
    """
    for key in (S.TRIP_KEY, S.PARTITION_COL):
        if key not in df.columns:
            raise ValueError(f"split_by_context needs a {key} column")
    return {name: df.select(S.TRIP_KEY, S.PARTITION_COL, *cols) for name, cols in contexts.items()}


def rejoin_raw_tables(tables: Mapping[str, DataFrame], column_order: list[str] | None = None) -> DataFrame:
    """Rebuild the wide table by inner joins on both keys (``trip_id``, ``processed_date``).

    Joining on both keys keeps each key once and never pairs rows of different processed dates. The tables are
    merged by their keys and never broadcast: stored, they can be a hundredth of their size in memory.
    Columns: the two keys, then the context columns in trip-schema order.
    """
    keys = [S.TRIP_KEY, S.PARTITION_COL]
    frames = list(tables.values())
    out = frames[0]
    for t in frames[1:]:
        out = out.join(t.hint("merge"), keys, "inner")
    order = {c: i for i, c in enumerate(column_order or S.TRIP_COLUMNS)}
    rest = sorted((c for c in out.columns if c not in keys), key=lambda c: order.get(c, len(order)))
    return out.select(*keys, *rest)


def reconcile_raw_tables(source: DataFrame, rejoined: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row comparing the numbered source with its rejoin.

    ``columns_match`` compares the column-name sets (case-sensitive, order ignored) of the two
    sides over the compared columns. ``missing_rows`` / ``extra_rows`` count row occurrences on
    one side and not the other, comparing all columns with nulls equal to nulls and NaN to NaN.

    Row hashes are added up per block of trip ids, which needs no order and shuffles only one row
    per task and block. Where the sums of both sides agree, so do their rows; only the rows of
    other blocks are compared column by column.
    """
    expected = columns or [S.TRIP_KEY, S.PARTITION_COL] + S.TRIP_COLUMNS
    src_cols = [c for c in expected if c in source.columns]
    columns_match = set(rejoined.columns) == set(src_cols) == set(expected)
    common = [c for c in src_cols if c in rejoined.columns]
    block = F.coalesce(F.expr(f"{S.TRIP_KEY} div {BLOCK_IDS}"), F.lit(-1)) if S.TRIP_KEY in common else F.lit(0)
    row_hash = F.xxhash64(*common, *(F.col(c).isNull() for c in common))
    both = source.select(*common, F.lit(1).alias("_side")).unionByName(rejoined.select(*common, F.lit(-1).alias("_side")))
    halves = (row_hash.bitwiseAND(0xFFFFFFFF), F.shiftright(row_hash, 32))
    blocks = (
        both.groupBy(block.alias("_block"))
        .agg(
            F.count_if(F.col("_side") == 1).alias("source_rows"),
            F.count_if(F.col("_side") == -1).alias("rejoined_rows"),
            *(F.sum(half * F.col("_side")).alias(f"_sum{i}") for i, half in enumerate(halves)),
        )
        .checkpoint()
    )
    differing = blocks.where("source_rows <> rejoined_rows or _sum0 <> 0 or _sum1 <> 0").select("_block")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    counts = blocks.agg(total("source_rows"), total("rejoined_rows"), F.lit(columns_match).alias("columns_match"))
    if differing.isEmpty():
        return counts.withColumns({c: F.lit(0).cast("bigint") for c in ("missing_rows", "extra_rows")})
    rows = both.withColumn("_block", block).join(F.broadcast(differing), "_block", "left_semi")
    more = rows.groupBy(*common).agg(F.sum("_side").alias("_more"))
    faults = more.select(F.greatest("_more", F.lit(0)).alias("missing_rows"), F.greatest(-F.col("_more"), F.lit(0)).alias("extra_rows"))
    return counts.crossJoin(faults.agg(total("missing_rows"), total("extra_rows")))
