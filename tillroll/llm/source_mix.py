"""A training mix in which every source gets its share of words.

Documents may belong to several sources. They are summed by the set of sources they belong to, and
a flow network carries words from those sets to the quotas of their sources. Using a document once
more always costs more than using another one for the first time, so nothing is repeated before
everything that helps has been used. Which documents a set gives up is then drawn by a seeded hash
of their ids: the same rows and seed give the same mix.

The driver holds one row per distinct set of sources, never documents.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

DOCUMENTS_PER_BLOCK = 5000
WORDS = r"[^\x20\x09-\x0D]+"


def fair_targets(sizes: Sequence[int], weights: Sequence[float], max_copies: int = 3) -> list[float]:
    """Shares of the total size by weight; none above ``max_copies`` times its own size.

    What a small source can't take is shared among the others by weight, until all fit.
    """
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = rest * weights[i] / weight
        over = {i for i in open_ if targets[i] > max_copies * sizes[i]}
        if not over:
            break
        for i in over:
            targets[i] = float(max_copies * sizes[i])
        rest -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def route(sizes: Mapping[Hashable, int], members: Mapping[Hashable, Sequence[Hashable]],
          quotas: Mapping[Hashable, int], max_copies: int = 3) -> dict[tuple[Hashable, Hashable], int]:
    """Words that each set of documents gives to each source it belongs to, at least cost.

    ``sizes`` are the words of each set, ``members`` its sources. The cost of a set's words rises
    with each use, so flows are augmented with one further use of all sets at a time.
    """
    flow: dict[tuple[Hashable, Hashable], int] = {}
    givers: dict[Hashable, set[Hashable]] = {s: set() for s in quotas}
    need, spare = dict(quotas), dict.fromkeys(sizes, 0)
    for _ in range(max_copies):
        for p in sizes:
            spare[p] += sizes[p]
        while path := _open_path(spare, members, need, givers):
            steps = list(zip(path[::2], path[1::2]))  # set -> source, and back along used arcs
            back = list(zip(path[2::2], path[1::2]))
            amount = min(spare[path[0]], need[path[-1]], *(flow[arc] for arc in back))
            for arc in steps:
                flow[arc] = flow.get(arc, 0) + amount
                givers[arc[1]].add(arc[0])
            for arc in back:
                flow[arc] -= amount
                if not flow[arc]:
                    givers[arc[1]].discard(arc[0])
            spare[path[0]] -= amount
            need[path[-1]] -= amount
    return {arc: n for arc, n in flow.items() if n}


def _open_path(spare, members, need, givers) -> list | None:
    """Shortest way from a set with words left to a source in need: set, source, set, source..."""
    came = {("set", p): None for p, n in spare.items() if n}
    queue = deque(came)
    while queue:
        kind, at = node = queue.popleft()
        if kind == "source" and need[at]:
            path = []
            while node:
                path.append(node[1])
                node = came[node]
            return path[::-1]
        onward = (("source", s) for s in members[at]) if kind == "set" else (
            ("set", p) for p in givers[at])
        for after in onward:
            if after not in came:
                came[after] = node
                queue.append(after)
    return None


def measured(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 0) -> DataFrame:
    """``id``, ``size`` (words), ``sources`` (JSON list) and ``draw`` for each row of ``docs``.

    ``sources`` is an array; NULL in it is a source of its own. A row in no source has ``[]``.
    """
    members = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.regexp_count(
        F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"),
        F.to_json(members).alias("sources"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"))


def mix(items: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]],
        max_copies: int = 3) -> tuple[DataFrame, dict[str | None, tuple[int, float]]]:
    """How often the mix uses each of the ``measured`` items, and each source's size and target.

    ``weigh`` gets all sources by code point, NULL last, and returns their weights. The rows are
    ``id``, ``size``, ``sources`` and ``copies`` (0 to ``max_copies``).
    """
    items = saved(items, "mix-items")
    sets = items.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes, members = {r.sources: r.size for r in sets}, {r.sources: json.loads(r.sources) for r in sets}
    names = sorted({s for m in members.values() for s in m}, key=lambda s: (s is None, s or ""))
    held = [sum(sizes[p] for p in sizes if s in members[p]) for s in names]
    # Documents in several sources count once in what there is to share.
    targets = fair_targets(held, weigh(names), max_copies) if names else []
    flow = route(sizes, members, {s: round(t) for s, t in zip(names, targets)}, max_copies)
    wanted = dict.fromkeys(sizes, 0)
    for (p, _), n in flow.items():
        wanted[p] += n
    plan = items.sparkSession.createDataFrame(
        [(r.sources, r.size, wanted[r.sources], -(-r.n // DOCUMENTS_PER_BLOCK)) for r in sets],
        "sources string, held long, wanted long, blocks long")
    return _chosen(items, plan), dict(zip(names, zip(held, targets)))


def _chosen(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Lays the documents of a set end to end in drawn order, as often as the wanted words ask.

    Documents that end within the wanted words are in; the gap before the one that doesn't is
    filled with smaller ones from behind it, until none of them fits any more.
    """
    rank = F.shiftrightunsigned("draw", 33)
    block = F.floor(rank * F.col("blocks") / F.lit(2**31))
    rows = items.join(F.broadcast(plan), "sources").withColumn("block", block)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = before.partitionBy("sources", "block").orderBy(rank, "draw", "id", "size")
    blocks = rows.groupBy("sources", "block").agg(F.sum("size").alias("words"))
    offsets = blocks.select("sources", "block", F.coalesce(F.sum("words").over(
        before.partitionBy("sources").orderBy("block")), F.lit(0)).alias("offset"))
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, ["sources", "block"]).withColumn("start", F.col("start") + F.col("offset"))
    whole = F.floor(F.col("wanted") / F.greatest("held", F.lit(1)))
    rest = F.col("wanted") - whole * F.col("held")
    placed = saved(placed.select(
        "id", "size", "sources", "start", whole.alias("whole"), rest.alias("rest"),
        (F.col("start") + F.col("size") <= rest).alias("once_more")), "mix-order")

    gaps = placed.groupBy("sources").agg((F.max("rest") - F.coalesce(F.sum(F.when(
        F.col("once_more"), F.col("size"))), F.lit(0))).alias("gap"))
    # Sections hold a bounded number of documents of one size.
    behind = placed.where(~F.col("once_more") & (F.col("size") > 0)).join(F.broadcast(gaps), "sources").where(
        "size <= gap").withColumn("section", F.floor(F.col("start") / (DOCUMENTS_PER_BLOCK * F.col("size"))))
    counts = saved(behind.groupBy("sources", "size", "section").agg(
        F.count(F.lit(1)).alias("n"), F.max("gap").alias("gap")), "mix-gaps")
    fillers = _fillers(counts.groupBy("sources", "size").agg(F.sum("n").alias("n"), F.max("gap").alias("gap")))
    # Of each size the nearest ones are taken: all up to the start of the last.
    earlier = F.coalesce(F.sum("n").over(before.partitionBy("sources", "size").orderBy("section")), F.lit(0))
    sections = counts.join(F.broadcast(fillers), ["sources", "size"]).withColumn("take", F.col("take") - earlier).where(
        "take > 0").select("sources", "size", "section", "take")
    nearest = Window.partitionBy("sources", "size", "section").orderBy("start")
    last = behind.join(F.broadcast(sections), ["sources", "size", "section"]).withColumn(
        "n", F.row_number().over(nearest)).where("n <= take").groupBy("sources", "size").agg(F.max("start").alias("last"))
    return placed.join(F.broadcast(last), ["sources", "size"], "left").select(
        "id", "size", "sources", (F.col("whole") + F.when(
            F.col("once_more") | (F.col("start") <= F.col("last")), 1).otherwise(0)).cast("int").alias("copies"))


def _fillers(sizes: DataFrame) -> DataFrame:
    """How many documents of each size (``take``) fill the ``gap`` of their set, largest first.

    ``sizes`` has the number ``n`` of documents of each set and size. What isn't taken is larger
    than what remains of the gap.
    """
    largest = F.reverse(F.array_sort(F.collect_list(F.struct("size", "n"))))
    none = F.array().cast("array<struct<size: bigint, take: bigint>>")

    def add(got: Column, docs: Column) -> Column:
        take = F.least(docs["n"], F.floor(got["left"] / docs["size"]))
        return F.when(docs["size"] <= got["left"], F.struct(
            (got["left"] - take * docs["size"]).alias("left"), F.array_append(got["takes"], F.struct(
                docs["size"].alias("size"), take.alias("take"))).alias("takes"))).otherwise(got)

    fill = F.aggregate(largest, F.struct(F.max("gap").alias("left"), none.alias("takes")), add)
    return sizes.groupBy("sources").agg(fill["takes"].alias("takes")).select("sources", F.inline("takes"))


def mixed_documents(docs: DataFrame, sources: Column, weigh, id_col: str = "doc_id", text_col: str = "text",
                    seed: int = 0, max_copies: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix uses, each as often as it does, with all their columns.

    Rows that share an id are used equally often.
    """
    chosen, _ = mix(measured(docs, sources, id_col, text_col, seed), weigh, max_copies)
    copies = chosen.groupBy(F.col("id").alias("used_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"))
    found = rows.join(copies, F.col("row_id").eqNullSafe(F.col("used_id")))
    return found.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
