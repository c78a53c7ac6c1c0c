"""The staging area: landed trip rows as a Parquet table partitioned by ``source_month``, with a ledger.

Rows are first written to a folder of their own. Recording a month in the ledger makes its rows visible, all
at once, so a run that stops between the two leaves readers what they had. Each row keeps the file and position
it came from, from which the raw layer numbers the trips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack import schema as S
from tripstack.sources.published import Published, new_write, partition_folders, write_partitioned

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField(S.SOURCE_MONTH, T.StringType()),
    ]
)
_ORIGIN = [T.StructField(S.SOURCE_PATH, T.StringType()), T.StructField(S.SOURCE_ROW, T.LongType())]


def staging_schema() -> T.StructType:
    """Stored layout of the staging table: the trip columns, each row's origin, then the partition column."""
    return T.StructType(S.trip_schema().fields + _ORIGIN + [T.StructField(S.SOURCE_MONTH, T.StringType())])


class StagingArea:
    """A staging table and its ledger under one root folder, which several runs may use at the same time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trips_path = f"{self.root}/trips"
        self._published = Published(spark, self.root)
        self._written: dict[str, str] = {}

    # -- reading -------------------------------------------------------------------------------

    def read(self, lineage: bool = False) -> DataFrame:
        """Rows of the months in the ledger: ``source_month``, the 25 trip columns and, if asked for, their origin."""
        rows = self._rows([entry["folder"] for entry in self._published.read().values()])
        return rows if lineage else rows.drop(S.SOURCE_PATH, S.SOURCE_ROW)

    def _rows(self, folders: Iterable[str | None]) -> DataFrame:
        paths = [f"{self.trips_path}/{folder}" for folder in folders if folder]
        columns = [S.SOURCE_MONTH, *S.TRIP_COLUMNS, S.SOURCE_PATH, S.SOURCE_ROW]
        if not paths:
            return self.spark.createDataFrame([], staging_schema()).select(*columns)
        return self.spark.read.schema(staging_schema()).option("basePath", self.trips_path).parquet(*paths).select(*columns)

    def ledger(self) -> DataFrame:
        """One row per landed file."""
        rows = [
            (e["file_name"], e["size_bytes"], e["n_rows"], e["run_id"], month) for month, e in sorted(self._published.read().items())
        ]
        return self.spark.createDataFrame(rows, LEDGER_SCHEMA)

    def landed_by(self) -> dict[str, int | None]:
        """The run that landed each month; none for a month that was there before any run."""
        return {month: entry["run_id"] for month, entry in self._published.read().items()}

    def landed_months(self) -> set[str]:
        """Months in the ledger."""
        return set(self._published.read())

    def folders(self) -> dict[str, str | None]:
        """The folder of each landed month, which changes when the month is replaced; none for a month without rows."""
        return {month: entry["folder"] for month, entry in self._published.read().items()}

    def month_folder(self, month: str) -> str:
        """Where the rows of a landed month are stored."""
        return f"{self.trips_path}/{self._published.read()[month]['folder']}"

    def month_counts(self, months: Iterable[str]) -> dict[str, int]:
        """Rows per month as written last through this object, or else as in the ledger."""
        months = list(months)
        landed = self._published.read()
        folders = [self._written[m] if m in self._written else landed.get(m, {}).get("folder") for m in months]
        got = {r[0]: int(r[1]) for r in self._rows(folders).groupBy(S.SOURCE_MONTH).count().collect()} if any(folders) else {}
        return {m: got.get(m, 0) for m in months}

    # -- writing -------------------------------------------------------------------------------

    def write_months(self, rows: DataFrame) -> None:
        """Write ``source_month``, the trip columns and their origin, if known; ``record`` makes them visible."""
        for field in _ORIGIN:
            if field.name not in rows.columns:
                rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        write = new_write()
        write_partitioned(rows.select(*staging_schema().fieldNames()), f"{self.trips_path}/{write}", [S.SOURCE_MONTH])
        for folder in partition_folders(self.spark, f"{self.trips_path}/{write}", 1):
            self._written[folder.partition("=")[2]] = f"{write}/{folder}"

    def record(self, entries: list[tuple[str, str, int, int, int | None]], replace: bool = False) -> set[str]:
        """Make written months visible, from rows ``(file_name, source_month, size_bytes, n_rows, run_id)``.

        A month that another run has landed in the meantime stays as it is, unless it is to be replaced. Returns
        the months that are now as written here.
        """
        new = {
            month: {"file_name": name, "size_bytes": size, "n_rows": n, "run_id": run, "folder": self._written.pop(month, None)}
            for name, month, size, n, run in entries
        }
        if not new:
            return set()
        state = self._published.update(lambda landed: landed | new if replace else new | landed)
        return {month for month, entry in new.items() if state[month] == entry}
