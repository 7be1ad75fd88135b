"""Stored Parquet tables that are changed partition by partition.

Each table lies in ``<root>/<table>/`` and is cut by year, by a bucket of the ticker, or both. A keyed change
merges new rows with the partitions they touch and lets Spark replace just those (dynamic partition
overwrite). The merged partitions are written aside first, judged in the same pass, and stay there until they
are in place; then the store that wrote them removes them. If a job stops between the two steps, the next read or change repeats the second one, which
does no harm however far it had come. One writer at a time may change a table.
"""

from __future__ import annotations

import math
import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART, FILLED, FRESH = "_part", "_filled", "_fresh"
BUCKET_ROWS = 2_000_000


class Cut(NamedTuple):
    """How a table is cut into partitions; their names tell it, as in ``2024-3of16``."""

    yearly: bool = False
    buckets: int = 0

    def column(self) -> Column:
        year = F.coalesce(F.year("date").cast("string"), F.lit("none"))
        bucket = F.concat(F.pmod(F.xxhash64("ticker"), F.lit(max(self.buckets, 1))).cast("string"), F.lit(f"of{self.buckets}"))
        return F.concat_ws("-", *[year] * self.yearly, *[bucket] * (self.buckets > 0)) if any(self) else F.lit("all")

    @classmethod
    def of(cls, partition: str) -> Cut:
        return cls(partition.partition("-")[0].isdigit() or partition.startswith("none"),
                   int(partition.rpartition("of")[2]) if "of" in partition else 0)

    @classmethod
    def fitting(cls, rows: DataFrame, yearly: bool = False) -> Cut:
        """As many ticker buckets as keep a partition near ``BUCKET_ROWS`` rows."""
        counts = rows.groupBy(*[F.year("date")] * yearly).count()
        return cls(yearly, max(1, math.ceil((counts.agg(F.max("count")).first()[0] or 0) / BUCKET_ROWS)))


WHOLE = Cut()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _folder(self, *names: str) -> str:
        return posixpath.join(self.root, *names)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._files.listStatus(path)) if self._files.exists(path) else []

    # -- reads --
    def exists(self, table: str) -> bool:
        return "_SUCCESS" in self._names(self._folder(table)) or bool(self._unfinished(table))

    def partitions(self, table: str) -> list[str]:
        return [name.partition("=")[2] for name in self._names(self._folder(table)) if name.startswith(f"{PART}=")]

    def read(self, table: str, schema: T.StructType, partitions: list[str] | None = None) -> DataFrame:
        """The table, or only its rows in ``partitions``."""
        if not self.exists(table):
            raise FileNotFoundError(f"there is no table {table} under {self.root}")
        for change in self._unfinished(table):
            self._put_in_place(table, change)
        stored = T.StructType([*schema, T.StructField(FILLED, T.BooleanType()), T.StructField(PART, T.StringType())])
        rows = self.spark.read.schema(stored).parquet(self._folder(table)).where(FILLED)
        return (rows if partitions is None else rows.where(F.col(PART).isin(partitions))).select(*[f"`{c}`" for c in schema.names])

    def read_if_any(self, table: str, schema: T.StructType, partitions: list[str] | None = None) -> DataFrame:
        """Like ``read``; a table that does not exist yet has no rows."""
        return self.read(table, schema, partitions) if self.exists(table) else self.spark.createDataFrame([], schema)

    def partitions_of(self, table: str, rows: DataFrame) -> list[str]:
        """Partitions of ``table`` that the keys of ``rows`` belong to; there are never more than the table has years and buckets."""
        cut = Cut.of(next(iter(self.partitions(table)), "all"))
        return [r[0] for r in rows.select(cut.column()).distinct().collect()]

    # -- writes --
    def overwrite(self, table: str, rows: DataFrame, cut: Cut = WHOLE) -> None:
        """Replace the whole table. It keeps the partitions that it was created with; a new one gets those of ``cut``."""
        if self.exists(table):
            existing = self.partitions(table)
            self._replace(table, rows, Cut.of(existing[0]) if existing else cut, existing)
        else:
            self._write(rows, cut, self._folder(table), "overwrite")  # what a stopped first write left is no table

    def copy(self, source: str, target: str) -> None:
        """Make the table ``source``, partitions and all, the whole of ``target``, which must not exist yet."""
        rows = self.spark.read.parquet(self._folder(source)).withColumn(PART, F.col(PART).cast("string"))
        rows.write.mode("overwrite").partitionBy(PART).parquet(self._folder(target))

    def upsert(self, table: str, new_rows: DataFrame, schema: T.StructType, keys: list[str], cut: Cut = WHOLE,
               refuse: Column | None = None) -> bool:
        """Replace rows by key; see ``replace_where``."""
        return self.replace_where(table, new_rows, schema, new_rows, keys, cut, refuse)

    def replace_where(self, table: str, rows: DataFrame, schema: T.StructType, scope: DataFrame, scope_keys: list[str],
                      cut: Cut = WHOLE, refuse: Column | None = None) -> bool:
        """Replace every stored row whose ``scope_keys`` appear in ``scope`` by ``rows``.

        Only the partitions of ``scope`` are read and written. If any of ``rows`` meets ``refuse``, which is counted
        while they are written, the table stays as it was and the result is False. A table that does not exist yet
        is created with ``cut``.
        """
        if not self.exists(table):
            self.overwrite(table, rows.select(*schema.names) if refuse is None else self.spark.createDataFrame([], schema), cut)
            if refuse is None:
                return True
        existing = self.partitions(table)
        cut = Cut.of(existing[0]) if existing else cut
        touched = [r[0] for r in scope.select(cut.column()).distinct().collect()]
        if not touched:
            return True
        kept = self.read(table, schema, touched).join(scope.select(*scope_keys).distinct(), scope_keys, "left_anti")
        merged = kept.select(*schema.names, F.lit(False).alias(FRESH)).unionByName(rows.select(*schema.names, F.lit(True).alias(FRESH)))
        return self._replace(table, merged, cut, touched, None if refuse is None else F.col(FRESH) & refuse)

    def _write(self, rows: DataFrame, cut: Cut, folder: str, mode: str) -> None:
        out = rows if PART in rows.columns else rows.withColumns({FILLED: F.lit(True), PART: cut.column()})
        if any(cut):
            out = out.hint("rebalance", PART)  # few files per partition, and none too large
        out.write.mode(mode).partitionBy(PART).parquet(folder)

    # -- changes: written aside, accepted, put in place --
    def _replace(self, table: str, rows: DataFrame, cut: Cut, touched: list[str], refuse: Column | None = None) -> bool:
        """Replace the partitions ``touched`` by ``rows``, unless one of these meets ``refuse``.

        Every partition also gets a row that counts as none, so that one that lost all rows is replaced as well.
        """
        blank = self.spark.createDataFrame([(False, part) for part in touched], f"{FILLED} boolean, {PART} string")
        rows = rows.withColumns({FILLED: F.lit(True), PART: cut.column()}).unionByName(blank, allowMissingColumns=True)
        judged = Observation()
        if refuse is not None:
            rows = rows.observe(judged, F.count_if(refuse).alias("refused"))
        change = f"{len(self._names(self._folder('_changes', table))):09d}"
        aside = self._folder("_changes", table, change)
        self._write(rows.drop(FRESH), cut, aside, "errorifexists")
        if refuse is not None and judged.get["refused"]:
            return False
        self._mark(table, change, "accepted")
        if self._put_in_place(table, change):
            self._files.delete(self._path(aside), True)  # written above, and no longer read
        return True

    def _mark(self, table: str, change: str, state: str) -> None:
        self._files.createNewFile(self._path(self._folder("_changes", table, f"{change}.{state}")))

    def _unfinished(self, table: str) -> list[str]:
        names = self._names(self._folder("_changes", table))
        return [n.partition(".")[0] for n in names if n.endswith(".accepted") and n.replace(".accepted", ".done") not in names]

    def _put_in_place(self, table: str, change: str) -> bool:
        folder = self._folder("_changes", table, change)
        if any(name.startswith(PART) for name in self._names(folder)):
            rows = self.spark.read.parquet(folder).withColumn(PART, F.col(PART).cast("string"))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self._folder(table))
        self._mark(table, change, "done")
        return True
