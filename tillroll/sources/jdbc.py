"""Database tables over JDBC: parallel range reads and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def custom_schema(schema: T.StructType) -> str:
    """JDBC ``customSchema`` text that pins every column's Spark type (identifiers stay text)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
               partition_column: str, num_partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of ``partition_column``.

    The range bounds come from one small ``min``/``max`` query. An unknown table fails with the
    database's error instead of returning nothing. Column types are pinned by ``schema``.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    reader = (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
              .option("customSchema", custom_schema(schema)))
    if bounds is not None and bounds[0] is not None:
        lo, hi = int(bounds[0]), int(bounds[1])
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lo),
                                upperBound=str(hi + 1), numPartitions=str(num_partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def replace_table(df: DataFrame, url: str, table: str, batch_size: int = 10000,
                  properties: dict | None = None) -> None:
    """Replace a database table with ``df``: drop and recreate, then insert in batches."""
    (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size),
                                      **(properties or {}))
     .mode("overwrite").save())
