"""Streams end equal to their batch jobs, and restarts neither lose nor repeat rows."""

import shutil
from collections import Counter

from pyspark.sql import functions as F

from tillroll.plans import reports, star
from tillroll.plans.tables import Retail
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_revenue_by_store_stream_equals_batch(spark, sf001, tmp_path):
    got = jobs.stream_revenue_by_store(spark, sf001, str(tmp_path / "ck"), str(tmp_path / "out"))
    cols = ["store_code", "number_of_sales", "units", "revenue"]
    assert rows(got, cols) == rows(reports.revenue_by_store(spark, sf001), cols)


def test_restart_with_new_files_counts_each_row_once(spark, sf001, tmp_path):
    # Sales arrive as two files; the second lands after the first run has finished.
    landing = tmp_path / "landing"
    landing.mkdir()
    raw = Retail(spark, sf001).raw("order_rows")
    raw.where(F.col("level_0") % 2 == 0).coalesce(1).write.parquet(str(tmp_path / "part1"))
    raw.where(F.col("level_0") % 2 == 1).coalesce(1).write.parquet(str(tmp_path / "part2"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    stream = (spark.readStream.schema(raw.schema).option("pathGlobFilter", "order_rows.parquet")
              .option("recursiveFileLookup", "true").parquet(str(landing)))
    agg = jobs.revenue_by_store_stream(stream, Retail(spark, sf001).products)

    def run():
        q = (agg.writeStream.outputMode("complete").option("checkpointLocation", ck)
             .foreachBatch(jobs._replace(spark, out)).trigger(availableNow=True).start())
        q.awaitTermination()

    for src, name in ((tmp_path / "part1", "a"), (tmp_path / "part2", "b")):
        f = next(p for p in src.iterdir() if p.suffix == ".parquet")
        (landing / name).mkdir()
        shutil.copy(f, landing / name / "order_rows.parquet")
        run()
    run()
    cols = ["store_code", "number_of_sales", "units", "revenue"]
    assert rows(Warehouse(spark, out).table("result"), cols) == rows(reports.revenue_by_store(spark, sf001), cols)


def test_dedup_stream(spark, odd_dir, tmp_path):
    got = jobs.stream_dedup_date_records(spark, odd_dir, str(tmp_path / "ck"), str(tmp_path / "o"))
    raw = Retail(spark, odd_dir).raw("date_records")
    assert rows(got) == rows(raw.distinct())
    again = jobs.stream_dedup_date_records(spark, odd_dir, str(tmp_path / "ck"), str(tmp_path / "o"))
    assert again.count() == got.count()


def test_hourly_sales_stream(spark, odd_dir, tmp_path):
    got = jobs.stream_hourly_sales(spark, odd_dir, str(tmp_path / "ck"), str(tmp_path / "o"))
    dt = reports.with_sale_time(Retail(spark, odd_dir).date_times).where(
        F.col("sale_time").isNotNull())
    ts = F.col("sale_time")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0),
                                F.lit(0))
    want = dt.groupBy(hour.alias("h")).count()
    assert Counter((r.window_start, r.sales) for r in got.collect()) == Counter(
        (r.h, r["count"]) for r in want.collect())
    assert got.where(F.hour("window_end") != (F.hour("window_start") + 1) % 24).count() == 0


def test_enriched_sales_stream(spark, sf001, tmp_path):
    got = jobs.stream_enriched_sales(spark, sf001, str(tmp_path / "ck"), str(tmp_path / "o"))
    assert got.count() == Retail(spark, sf001).raw("order_rows").count()
    bad = got.where(F.col("line_revenue").isNotNull()
                    & (F.col("line_revenue") != F.col("product_quantity") * F.col("product_price")))
    assert bad.count() == 0


def test_card_page_stream_equals_batch(spark, sf001, tmp_path):
    got = jobs.stream_card_page_ingest(spark, sf001, str(tmp_path / "ck"), str(tmp_path / "o"))
    assert rows(got) == rows(star.parse_card_pages(spark, sf001))


def test_late_watermark_stream_runs(spark, sf001, tmp_path):
    got = jobs.stream_late_watermark(spark, sf001, "2 hours", str(tmp_path / "ck"),
                                     str(tmp_path / "o"))
    assert got.where(F.col("sales") <= 0).count() == 0


def test_stream_reads_directory_tables(spark, sf001, tmp_path):
    # The same pages stored the way Spark writes tables: a directory of part files.
    folder = tmp_path / "landing"
    Retail(spark, sf001).raw("card_pages").repartition(3).write.parquet(
        str(folder / "card_pages.parquet"))
    got = jobs.stream_card_page_ingest(spark, str(folder), str(tmp_path / "ck"),
                                       str(tmp_path / "o"))
    assert rows(got) == rows(star.parse_card_pages(spark, sf001))
