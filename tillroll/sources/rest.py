"""Store records fetched one id at a time from a REST API.

``fetch_store_pages`` spreads the calls over executors; ``fetch_store_records`` turns the log of
calls (with failures, retries and restarted runs) into one record per store id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import RAW_STORE_RESPONSES, STORE_BODY, STORE_BODY_TEXT_FIELDS
from tillroll.sources.warehouse import Warehouse


def fetch_store_pages(spark: SparkSession, store_count: int,
                      fetch: Callable[[int], tuple | list[tuple]],
                      partitions: int = 16) -> DataFrame:
    """Call ``fetch(store_number)`` for ids ``0..store_count-1`` in parallel.

    ``fetch`` returns ``(http_status, body)``, or a list of ``(http_status, body, fetched_at)`` when
    it retries or knows earlier calls; it holds its own endpoint and API key, so neither
    appears in plans or logs. Calls run on executors in ``partitions`` groups. The result has the
    layout of the call log, so persist it before reusing it: recomputing would call again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for n in batch["id"].tolist():
                calls = fetch(int(n))
                if isinstance(calls, tuple):
                    calls = [(*calls, pd.Timestamp.now())]
                rows += [(int(n), int(status), at, body) for status, body, at in calls]
            yield pd.DataFrame(rows, columns=["store_number", "http_status", "fetched_at", "body"])

    ids = spark.range(0, store_count, numPartitions=max(1, min(partitions, store_count or 1)))
    return ids.mapInPandas(run, RAW_STORE_RESPONSES)


def ask_each(fetch: Callable[[int, int], tuple | None], partitions: int = 16) -> Callable[[DataFrame], DataFrame]:
    """A source of answers for ``fetch_missing_stores`` that calls ``fetch(store_number, calls)`` on
    the executors. ``calls`` counts the answers already stored; ``fetch`` returns ``(http_status,
    body)``, or None when there is nothing more to ask for, and holds its own endpoint and API key.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, calls in zip(batch["store_number"].tolist(), batch["calls"].tolist()):
                answer = fetch(number, calls)
                if answer is not None:
                    yield pd.DataFrame([(number, answer[0], pd.Timestamp.now(), answer[1])],
                                       columns=RAW_STORE_RESPONSES.names)

    return lambda stores: stores.repartition(partitions).mapInPandas(run, RAW_STORE_RESPONSES)


def fetch_missing_stores(spark: SparkSession, store_numbers: DataFrame, ask: Callable[[DataFrame], DataFrame],
                         root: str, max_calls: int | None = None) -> DataFrame:
    """Ask for every store until it gives a usable answer, storing all answers under ``root``.

    ``ask`` gets the stores still missing (``store_number``, and ``calls`` answered so far) and
    returns their next answers as rows of the call log, none for a store without a further one.
    Each round of answers is committed whole. A run that stops loses at most the round it was in,
    and the next run asks only for stores that have no usable answer yet, up to ``max_calls`` each.

    Returns one row per store id: its stored answers (``calls``), and time and body of the usable
    one, NULL if there was none. NULL ids are left out.
    """
    wh = Warehouse(spark, root)
    ids = store_numbers.select("store_number").where("store_number IS NOT NULL").distinct()

    def progress() -> DataFrame:
        stored = with_usable(wh.batches("answers", RAW_STORE_RESPONSES))
        answer = F.when(F.col("usable"), F.struct("fetched_at", "body"))
        known = stored.groupBy("store_number").agg(F.count(F.lit(1)).alias("calls"), F.max(answer).alias("_answer"))
        return ids.join(known, "store_number", "left").withColumn("calls", F.coalesce("calls", F.lit(0).cast("bigint")))

    while True:
        missing = progress().where("_answer IS NULL").select("store_number", "calls")
        if max_calls is not None:
            missing = missing.where(F.col("calls") < max_calls)
        answers = wh.stage({"answers": ask(missing)})
        if wh.staged(answers, "answers").isEmpty():
            wh.discard(answers)
            return progress().select("store_number", "calls", "_answer.fetched_at", "_answer.body")
        wh.commit(answers, ["answers"])


def with_usable(responses: DataFrame) -> DataFrame:
    """Adds ``usable``, and the fields of the body's one JSON object as ``_b``, to each call."""
    # Inside brackets, a body is a list of just one object or it isn't one JSON object.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(STORE_BODY))
    r = responses.withColumn("_l", listed).withColumn("_b", F.get("_l", F.lit(0)))
    usable = (F.col("http_status") == 200) & (F.size("_l") == 1) & F.col("_b").isNotNull()
    return r.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("_l")


def latest_usable_calls(responses: DataFrame) -> DataFrame:
    """The newest usable call of each store id, in the layout of the call log."""
    call = F.struct("http_status", "fetched_at", "body")
    return (with_usable(responses).where("usable").groupBy("store_number")
            .agg(F.max_by(call, "fetched_at").alias("_c")).where("_c IS NOT NULL")
            .select("store_number", "_c.*"))


def parse_store_body(responses: DataFrame) -> DataFrame:
    """Adds ``usable`` and the body fields as text (``index`` as bigint) to each call."""
    return with_usable(responses).select(
        "store_number", "fetched_at", "http_status", "usable",
        F.col("_b.index").try_cast("bigint").alias("index"),
        *[F.col(f"_b.{n}").alias(n) for n in STORE_BODY_TEXT_FIELDS],
    )


def fetch_store_records(responses: DataFrame) -> DataFrame:
    """One record per store id from its latest usable call.

    A call is usable when its status is 200 and its body is one JSON object. ``attempts`` counts
    every call for the id. Built as one aggregation, so a store called very often is combined
    map-side instead of landing whole in one task.
    """
    calls = parse_store_body(responses)
    record = F.struct("fetched_at", "index", *STORE_BODY_TEXT_FIELDS)
    agg = calls.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.when(F.col("usable"), record),
                 F.when(F.col("usable"), F.col("fetched_at"))).alias("_r"),
    )
    return agg.where(F.col("_r").isNotNull()).select(
        "store_number", F.col("_r.fetched_at").alias("fetched_at"), "attempts",
        F.col("_r.index").alias("index"),
        *[F.col(f"_r.{n}").alias(n) for n in STORE_BODY_TEXT_FIELDS],
    )


def stores_without_usable_response(responses: DataFrame) -> DataFrame:
    """Store ids that were called but never answered with a usable record, with their calls."""
    calls = parse_store_body(responses)
    return (calls.groupBy("store_number")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.col("usable").cast("int")).alias("_ok"))
            .where(F.col("_ok") == 0).drop("_ok"))
