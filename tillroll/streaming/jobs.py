"""Structured Streaming versions of the load and reporting jobs.

Each job reads new rows as they land, keeps its progress and state in a checkpoint folder and
writes to a sink that makes every row count exactly once across restarts: the file sink for
appends (its commit log hides files of unfinished batches), and a whole-result overwrite for
running aggregates in complete mode (replaying a batch publishes the same result again).

``run_*`` functions start a query and return it; the ``stream_*`` functions run one to the end
of the available input and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import instant_as_ntz, ntz_as_instant
from tillroll.functions import line_revenue, money_total, sale_timestamp
from tillroll.plans import load
from tillroll.plans.tables import Retail, as_retail
from tillroll.schemas import ORDERS, RAW_SCHEMAS
from tillroll.plans.reports import with_sale_time
from tillroll.plans.star import source_root
from tillroll.sources.paged import parse_card_pages
from tillroll.sources.warehouse import Warehouse


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``folder``.

    A table stored as a directory (``<name>.parquet/part-*``) is streamed as that directory,
    picking up new part files as they land; a table stored as one file is picked out of
    ``folder`` by name. A batch takes all waiting files, or ``files_per_batch`` of them.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.getFileStatus(place).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _replace(spark: SparkSession, output: str):
    """Publishes each batch's whole result as the new version of a table.

    Of the versions a run makes, it keeps the last two: readers may still be on the one before.
    """
    results, made = Warehouse(spark, output), []

    def write(batch: DataFrame, _epoch: int) -> None:
        made.append(results.stage({"result": batch}))
        results.commit(made[-1], ["result"])
        if len(made) > 2:
            results.discard(made.pop(0))
    return write


def _latest(spark: SparkSession, output: str, columns: DataFrame) -> DataFrame:
    """The last published result, empty if nothing ever arrived."""
    found = Warehouse(spark, output).table("result")
    return spark.createDataFrame([], columns.schema) if found is None else found


def _appended(spark: SparkSession, output: str, columns: DataFrame) -> DataFrame:
    return spark.read.schema(columns.schema).parquet(output)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _places(spark: SparkSession, t: Retail, job: str, checkpoint: str | None, output: str | None):
    """Where a stream keeps its progress and results: by default in a folder of the source's own, so
    that the next call goes on where this one stopped."""
    base = source_root(spark, f"streams/{job}", t)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


# -- running revenue per store -----------------------------------------------------------------

def revenue_by_store_stream(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Running sales, units and revenue per store code of a stream of raw sale rows."""
    cleaned = load.load_orders(orders)
    priced = cleaned.join(products.select("product_code", "product_price"), "product_code", "left")
    q = F.col("product_quantity")
    return priced.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        F.sum(q).cast("bigint").alias("units"),
        money_total(F.sum(line_revenue(q, F.col("product_price")))).alias("revenue"))


def run_revenue_by_store(spark: SparkSession, t: Retail, checkpoint: str, output: str,
                         available_now: bool = True) -> StreamingQuery:
    agg = revenue_by_store_stream(read_table_stream(spark, t.source_dir, "order_rows"),
                                  t.products)
    w = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace(spark, output)))
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_revenue_by_store(spark: SparkSession, source, checkpoint: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Keep sales, units and revenue per store code up to date as sales arrive."""
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "revenue_by_store", checkpoint, output)
    _finish(run_revenue_by_store(spark, t, checkpoint, output))
    return _latest(spark, output, revenue_by_store_stream(t.raw("order_rows"), t.products))


# -- de-duplicated sale-time records --------------------------------------------------------------

def run_dedup_date_records(spark: SparkSession, t: Retail, checkpoint: str, output: str,
                           available_now: bool = True) -> StreamingQuery:
    records = read_table_stream(spark, t.source_dir, "date_records").dropDuplicates()
    w = (records.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output))
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_dedup_date_records(spark: SparkSession, source, checkpoint: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Pass sale-time records through once each, dropping copies however late they arrive.

    Seen records live in the checkpointed state store (RocksDB when configured), so a restart
    never emits a record twice.
    """
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "dedup_date_records", checkpoint, output)
    _finish(run_dedup_date_records(spark, t, checkpoint, output))
    return _appended(spark, output, t.raw("date_records"))


# -- hourly sales --------------------------------------------------------------------------------

def cleaned_sale_times(records: DataFrame) -> DataFrame:
    """Sale-time records cleaned as the date-times load does, with their zone-free sale time."""
    kept = (records.where(F.col("month").rlike(r"\A[0-9]+\z")).dropna(how="any")
            .dropDuplicates())
    return kept.withColumn("sale_time", sale_timestamp(F.col("year"), F.col("month"), F.col("day"),
                                                     F.col("timestamp"))).where(
        F.col("sale_time").isNotNull())


def hourly_counts(times: DataFrame) -> DataFrame:
    return times.groupBy(F.window("sale_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("sales")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "sales")


def stream_hourly_sales(spark: SparkSession, source, checkpoint: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Sales per clock hour of sale time; late records still count in their hour."""
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "hourly_sales", checkpoint, output)
    counts = hourly_counts(cleaned_sale_times(read_table_stream(spark, t.source_dir,
                                                                "date_records")))
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace(spark, output)).trigger(availableNow=True).start())
    _finish(q)
    return _latest(spark, output, counts)


def stream_late_watermark(spark: SparkSession, source, lateness: str = "2 hours",
                          checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Hourly sale counts closed once the watermark (latest sale time minus ``lateness``)
    passes the hour; records arriving after that are dropped. State stays bounded."""
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "late_watermark", checkpoint, output)
    raw = read_table_stream(spark, t.source_dir, "date_records")
    kept = raw.where(F.col("month").rlike(r"\A[0-9]+\z")).dropna(how="any")
    timed = kept.withColumn("event_time", ntz_as_instant(sale_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")))).where(
        F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    deduped = timed.dropDuplicatesWithinWatermark()
    counts = deduped.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("sales")).select(
        instant_as_ntz(F.col("window.start")).alias("window_start"),
        instant_as_ntz(F.col("window.end")).alias("window_end"), "sales")
    q = (counts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output)
         .trigger(availableNow=True).start())
    _finish(q)
    return _appended(spark, output, counts)


# -- enriched sales --------------------------------------------------------------------------------

def enrich_sales(orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Raw sale rows cleaned and enriched with store type, country, price and line revenue.

    ``stores`` and ``products`` must hold one row per key, so each sale yields one row.
    """
    cleaned = load.load_orders(orders)
    j = (cleaned.join(stores.select("store_code", "store_type", "country_code"), "store_code",
                      "left")
         .join(products.select("product_code", "product_price"), "product_code", "left"))
    return j.select("date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                    "product_quantity", "store_type", "country_code", "product_price",
                    line_revenue(F.col("product_quantity"), F.col("product_price"))
                    .alias("line_revenue"))


def stream_enriched_sales(spark: SparkSession, source, checkpoint: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Append each arriving sale, enriched, to an output table exactly once."""
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "enriched_sales", checkpoint, output)
    stores = t.stores.groupBy("store_code").agg(
        F.min_by(F.struct("store_type", "country_code"), "store_number").alias("s")).select(
        "store_code", "s.*")
    products = t.products.groupBy("product_code").agg(
        F.min_by("product_price", "index").alias("product_price"))
    out = enrich_sales(read_table_stream(spark, t.source_dir, "order_rows"),
                       stores, products)
    q = (out.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output)
         .trigger(availableNow=True).start())
    _finish(q)
    return _appended(spark, output, out)


# -- sales with their time ---------------------------------------------------------------------------

def stream_timed_sales(spark: SparkSession, source, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Append each sale with its sale time, whichever of the two arrives first.

    Both sides wait in the state store for as long as it takes, so nothing is dropped for lateness.
    """
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "timed_sales", checkpoint, output)
    times = with_sale_time(load.load_date_times(read_table_stream(spark, t.source_dir, "date_records")))
    sales = load.load_orders(read_table_stream(spark, t.source_dir, "order_rows"))
    out = sales.join(times.select("date_uuid", F.col("sale_time").alias("sold_at")), "date_uuid").select(
        *ORDERS.names, "sold_at")
    q = (out.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output)
         .trigger(availableNow=True).start())
    _finish(q)
    return _appended(spark, output, out)


# -- card pages --------------------------------------------------------------------------------------

def stream_card_page_ingest(spark: SparkSession, source, checkpoint: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Parse card-detail pages as documents arrive; a page delivered again adds nothing."""
    t = as_retail(spark, source)
    checkpoint, output = _places(spark, t, "card_page_ingest", checkpoint, output)
    pages = read_table_stream(spark, t.source_dir, "card_pages").dropDuplicates(
        ["doc_name", "page_number"])
    q = (parse_card_pages(pages).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output)
         .trigger(availableNow=True).start())
    _finish(q)
    return _appended(spark, output, parse_card_pages(pages))
