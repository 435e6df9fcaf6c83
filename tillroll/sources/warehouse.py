"""Publishing tables so that readers see whole runs only.

Each run writes its tables under a fresh snapshot folder, then writes one small commit record.
Readers resolve a table through the newest commit record, so a run that stops part-way (before
its commit) is invisible, a rerun simply commits again, and a table is never overwritten while
a reader or the run itself is reading it. Appends work the same way: a batch becomes visible
when its commit record is written.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("max_key", T.LongType()),
    T.StructField("bucket_column", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("load_name", T.StringType()),
])


def new_snapshot_id() -> str:
    """Sortable by creation time, unique across concurrent writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """A folder of published tables, versioned by snapshot.

    Earlier versions stay readable; removing them is left to whoever owns the folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[str] = set()
        self._buckets: dict[tuple[str, str], tuple[str, int]] = {}

    def _data(self, snapshot: str, name: str) -> str:
        return f"{self.root}/snapshots/{snapshot}/{name}"

    def stage(self, tables: dict[str, DataFrame], divide_by: tuple[str, ...] = (),
              buckets: dict[str, str] | None = None, snapshot: str | None = None) -> str:
        """Write ``tables`` under a new snapshot without making them visible, in folders by the
        values of the columns ``divide_by``. ``snapshot`` names one staged here to add them to.

        ``buckets`` names tables and the column by which each is dealt into sorted files. Tables dealt
        by a common key join on it without a shuffle.
        """
        snapshot = snapshot or new_snapshot_id()
        self._own.add(snapshot)
        for name, df in tables.items():
            if name in (buckets or {}):
                self._write_buckets(snapshot, name, df, buckets[name])
                continue
            if divide_by:
                df = df.hint("rebalance", *divide_by)
            df.write.mode("errorifexists").partitionBy(*divide_by).parquet(self._data(snapshot, name))
        return snapshot

    def _write_buckets(self, snapshot: str, name: str, df: DataFrame, column: str) -> None:
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.repartition(n, column).write.bucketBy(n, column).sortBy(column).option(
            "path", self._data(snapshot, name)).saveAsTable(self._catalog_name(snapshot, name))
        self._buckets[snapshot, name] = column, n

    def _catalog_name(self, snapshot: str, name: str) -> str:
        return f"{name}_{snapshot.replace('-', '_')}"

    def _bucketed(self, snapshot: str, name: str, column: str, n: int) -> DataFrame:
        """Only tables of the session's catalog know their buckets, so the files are entered there."""
        table = self._catalog_name(snapshot, name)
        if not self.spark.catalog.tableExists(table):
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.staged(snapshot, name).schema)
            place = self._data(snapshot, name).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet CLUSTERED BY (`{column}`) "
                           f"SORTED BY (`{column}`) INTO {n} BUCKETS LOCATION '{place}'")
        return self.spark.table(table)

    def staged(self, snapshot: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self._data(snapshot, name))

    def discard(self, snapshot: str) -> None:
        """Delete a snapshot that this object staged and that nobody should read any more."""
        if snapshot not in self._own:
            raise ValueError(f"{snapshot} was not staged here")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshots/{snapshot}")
        folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        for own, name in [key for key in self._buckets if key[0] == snapshot]:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(own, name)}")
            del self._buckets[own, name]
        self._own.remove(snapshot)

    def commit(self, snapshot: str, names: list[str], max_keys: dict | None = None,
               load_name: str | None = None) -> DataFrame:
        """Make a staged snapshot current; returns rows written per table. ``load_name`` is what
        ``holds_load`` recognises the load by."""
        rows = [(snapshot, n, self.staged(snapshot, n).count(), (max_keys or {}).get(n),
                 *self._buckets.get((snapshot, n), (None, None)), load_name) for n in names]
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{snapshot}")
        return record

    def publish(self, tables: dict[str, DataFrame], buckets: dict[str, str] | None = None) -> DataFrame:
        """Stage and commit in one go: each table replaces its earlier version whole."""
        snapshot = self.stage(tables, buckets=buckets)
        return self.commit(snapshot, list(tables))

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")
        except AnalysisException:
            return None

    def holds_load(self, load_name: str) -> bool:
        log = self.commits()
        return log is not None and not log.where(F.col("load_name") == load_name).isEmpty()

    def batches(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed versions of a table together, for tables that grow by one batch a load.
        ``_snapshot`` tells them apart and sorts by time."""
        log = self.commits()
        found = [] if log is None else log.where(F.col("table_name") == name).select("snapshot").distinct().collect()
        if not found:
            return self.spark.createDataFrame([], schema).withColumn("_snapshot", F.lit(None).cast("string"))
        rows = self.spark.read.schema(schema).parquet(*[self._data(r.snapshot, name) for r in found])
        return rows.withColumn("_snapshot", F.regexp_extract("_metadata.file_path", "/snapshots/([^/]+)/", 1))

    def table(self, name: str) -> DataFrame | None:
        """The current version of a table, or None before its first commit."""
        log = self.commits()
        if log is None:
            return None
        row = log.where(F.col("table_name") == name).agg(F.max(F.struct("snapshot", "bucket_column", "buckets"))).first()[0]
        if row is None:
            return None
        df = self._bucketed(row.snapshot, name, row.bucket_column, row.buckets) if row.buckets else self.staged(row.snapshot, name)
        return df.select(*[c for c in df.columns if not c.startswith("_failed_")])


class AppendLog:
    """An append-only table made of committed batches, with the highest key loaded so far."""

    def __init__(self, spark: SparkSession, root: str, name: str = "table"):
        self.warehouse = Warehouse(spark, root)
        self.name = name
        self.spark = spark

    def max_key(self):
        log = self.warehouse.commits()
        if log is None:
            return None
        return log.where(F.col("table_name") == self.name).agg(F.max("max_key")).first()[0]

    def append(self, df: DataFrame, key: str) -> int:
        """Append ``df`` as one batch; visible all at once when its commit record lands."""
        snapshot = self.warehouse.stage({self.name: df})
        staged = self.warehouse.staged(snapshot, self.name)
        top = staged.agg(F.max(key)).first()[0]
        if top is None:
            return 0
        record = self.warehouse.commit(snapshot, [self.name], {self.name: top})
        return record.first()["rows_written"]

    def read(self, schema: T.StructType) -> DataFrame:
        log = self.warehouse.commits()
        if log is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.warehouse._data("*", self.name)).select(
            "*", F.col("_metadata.file_path").alias("_file"))
        # A batch that stopped before its commit has files but no record.
        committed = log.where(F.col("table_name") == self.name).select("snapshot").distinct()
        snapshot = F.element_at(F.split("_file", "/"), -3)
        return rows.withColumn("_snapshot", snapshot).join(
            committed, F.col("_snapshot") == F.col("snapshot"), "left_semi").drop("_file", "_snapshot")
