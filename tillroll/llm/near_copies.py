"""Texts that share at least four fifths of their runs of five words.

The similarity of two texts is the Jaccard similarity of their sets of five-word runs. Texts with
the same set are one node. MinHash signatures bring nodes together in buckets; inside a bucket,
pairs compare their signatures a few values at a time and are dropped as soon as it is improbable
that they reach the threshold. What is left joins nodes into clusters, and within those every
remaining pair is verified on the full sets.

A group of similar texts of any size costs one row per text and bucket: pairs are compared inside
tasks, in blocks of bounded size, and only their sums leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.portions import portions
from tillroll.llm.storage import saved
from tillroll.llm.words import hashed_letter_words
from tillroll.operators.graph import bipartite_components

RUN = 5  # words
THRESHOLD = 0.8
BANDS, BAND_SIZE = 30, 6  # two texts at the threshold share no bucket once in 9,000 times
STEP = 30  # signature values compared at a time
TOLERANCE = 1e-5
BLOCK = 512  # most nodes of a bucket or cluster that meet each other in one piece
PAIRS_AT_ONCE, LETTERS_AT_ONCE = 30_000, 2_000_000
SIGNATURES_PER_TASK, TEXTS_PER_TASK = 20_000, 2_000

_made = np.random.default_rng(20240229)
FACTORS, SHIFTS = (_made.integers(1, 2**63, (BANDS * BAND_SIZE, 1), np.uint64) * np.uint64(2) + np.uint64(1)
                   for _ in range(2))


def run_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of words; shorter texts are one run."""
    words, sizes = hashed_letter_words(texts)
    joined = np.zeros(len(words), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(RUN):
            to = max(0, len(words) - i)
            joined[:to] = (joined[:to] ^ words[i:]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(29)
    at = 0
    for n in sizes:
        if n > RUN:
            yield np.unique(joined[at:at + n - RUN])
        elif n > 1:
            yield np.array([xxhash.xxh64_intdigest(words[at:at + n - 1].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
        at += n


def signature(runs: np.ndarray) -> np.ndarray:
    """For each of many orders of all possible runs, a piece of the first one in the set."""
    least = np.full(len(FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(runs), 4096):
        least = np.minimum(least, (runs[at:at + 4096] * FACTORS ^ SHIFTS).min(axis=1))
    return (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.uint16)


@lru_cache(maxsize=None)
def least_matches(compared: int, threshold: float = THRESHOLD) -> int:
    """Matching values a pair needs, of those ``compared``, to stay probable enough.

    With every similarity equally likely beforehand, the chance that it reaches the threshold given
    m matches is that of at most m successes in ``compared + 1`` trials.
    """
    chance, n = 0.0, compared + 1
    for m in range(n):
        chance += comb(n, m) * threshold**m * (1 - threshold)**(n - m)
        if chance >= TOLERANCE:
            return m
    return compared


def probable_pairs(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (``left``, ``right``) of rows whose signatures still allow the threshold."""
    parts = [_probable(signatures, left[i:i + PAIRS_AT_ONCE], right[i:i + PAIRS_AT_ONCE])
             for i in range(0, max(1, len(left)), PAIRS_AT_ONCE)]
    return tuple(map(np.concatenate, zip(*parts)))


def _probable(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    matches = np.zeros(len(left), np.int64)
    for to in range(STEP, signatures.shape[1] + 1, STEP):
        part = signatures[:, to - STEP:to]
        matches += (part[left] == part[right]).sum(axis=1)
        keep = matches >= least_matches(to)
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row it is linked to, directly or through others."""
    first = np.arange(n)
    while len(left):
        before = first.copy()
        low = np.minimum(first[left], first[right])
        np.minimum.at(first, left, low)
        np.minimum.at(first, right, low)
        first = first[first]
        if (first == before).all():
            break
    return first


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs reach the threshold, by the exact sizes of their intersections."""
    sizes = np.array([len(s) for s in sets])
    shared = np.zeros(len(left), np.int64)
    if len(left) <= 4 * len(sets):
        for i, (a, b) in enumerate(zip(left, right)):
            shared[i] = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
    else:
        # Many pairs of few texts: count all intersections at once, some thousand runs at a time.
        runs, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(0, len(runs) + 4096, 4096))
        total = np.zeros((len(sets), len(sets)), np.float32)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[order[a:b]], place[order[a:b]] - 4096 * k] = 1
            total += held @ held.T
        shared = np.rint(total[left, right]).astype(np.int64)
    return shared / (sizes[left] + sizes[right] - shared) >= THRESHOLD


def _pieces(rows: DataFrame, group: str, size: str, per_task: int) -> DataFrame:
    """Deals the rows of each group out so that any two meet in exactly one ``piece``.

    Groups of up to BLOCK rows are one piece. Larger ones fall into parts, and there is a piece for
    every pair of parts. ``task`` bundles pieces into tasks of bounded size.
    """
    parts = F.ceil(F.col(size) / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("node"), parts)
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumn("piece", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
    # A piece of two parts only compares across them.
    rows = rows.withColumn("side", F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")))
    tasks = max(1, rows.count() // per_task)
    return rows.withColumn("task", F.pmod("piece", F.lit(tasks))).drop("other", "part")


def _each_piece(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Pieces of a task, with the pairs of their rows that meet there."""
    table = table.sort_by([("piece", "ascending"), ("node", "ascending")])
    piece, node = table["piece"].to_numpy(), table["node"].to_numpy()
    once = (np.diff(piece, prepend=piece[0] - 1) != 0) | (np.diff(node, prepend=node[0] - 1) != 0)
    table, piece = table.filter(pa.array(once)), piece[once]  # rows that repeat
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(piece)]):
        rows = table.slice(a, b - a)
        side = rows["side"].to_numpy()
        left, right = np.triu_indices(b - a, 1)
        meet = (side[left] == -1) | (side[left] != side[right])
        yield rows, left[meet], right[meet]


def _signatures(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(rows), -1)


def _candidate_links(table: pa.Table) -> pa.Table:
    nodes, roots = [], []
    for rows, left, right in _each_piece(table):
        first = smallest_linked(len(rows), *probable_pairs(_signatures(rows), left, right))
        node = rows["node"].to_numpy()
        linked = np.isin(first, first[first != np.arange(len(first))])
        nodes.append(node[linked])
        roots.append(node[first[linked]])
    return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in (nodes, roots)], names=["node", "root"])


def _verified_links(table: pa.Table) -> pa.Table:
    out: tuple[list, list, list] = ([], [], [])
    for rows, left, right in _each_piece(table):
        left, right = probable_pairs(_signatures(rows), left, right)
        alike = similar_pairs(list(run_sets(rows["text"].combine_chunks())), left, right)
        left, right = left[alike], right[alike]
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links = (np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows)))
        for column, values in zip(out, (node, node[smallest_linked(len(rows), left, right)], links)):
            column.append(values.astype(np.int64))
    return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in out], names=["node", "root", "links"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:  # id, text_key, text
        digests, signatures = [], []
        for runs in (runs for texts in portions(batch.column(2), LETTERS_AT_ONCE) for runs in run_sets(texts)):
            digests.append(xxhash.xxh128_digest(runs.tobytes()) if len(runs) else None)
            signatures.append(signature(runs).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(
            signatures, pa.binary())], ["id", "text_key", "digest", "signature"])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = _signatures(batch).reshape(len(batch), BANDS, BAND_SIZE)
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(batch), 1))
        for i in range(BAND_SIZE):
            keys = (keys ^ bands[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(
            np.repeat(batch.column("node").to_numpy(), BANDS))], ["bucket", "node"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` that has an id, with its group of similar texts.

    Columns: ``id_col``, ``copy_id`` (smallest id with the same runs of words), ``group_id``
    (smallest id that links of similar texts lead to) and ``links`` (other rows with a similar
    text, copies included). Words are runs of letters and digits; case and punctuation don't matter.
    Texts of fewer than five words are alike only if equal, and texts without words are like no
    other. Rows that repeat an id with different texts are told apart.
    """
    return _grouped(docs, id_col, text_col).select(
        F.col("row.id").alias(id_col), F.col("copy.id").alias("copy_id"), F.col("head.id").alias("group_id"), "links")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose text is similar to that of a smaller id.

    Of different similar texts with the same id, one stays. Rows without an id stay.
    """
    later = _grouped(docs, id_col, text_col).where("row != head").select("row.*").distinct()
    same = (docs[id_col] == later["id"]) & (_text_key(docs[text_col]) == later["text_key"])
    return docs.join(later, same, "left_anti")


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, the first ``copy`` of its text and the ``head`` of its group, each as ``id`` and
    ``text_key``, and ``links``."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), _text_key(F.col(text_col)).alias("text_key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = saved(texts.mapInArrow(
        _described, "id long, text_key long, digest binary, signature binary"), "text-signatures")
    row = F.struct("id", "text_key")
    nodes = saved(described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(row).alias("copy"), F.count(F.lit(1)).alias("copies"), F.min_by("signature", "id").alias("signature")
    ).withColumn("node", F.xxhash64("digest")), "text-nodes")

    keys = nodes.select("node", "signature").mapInArrow(_band_keys, "bucket long, node long")
    buckets = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
    # Very similar texts share many buckets; of buckets with the same nodes one is enough.
    buckets = buckets.where("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    met = keys.join(buckets, "bucket").select("node", "bucket", "size")
    pieces = _pieces(saved(met, "text-buckets"), "bucket", "size", SIGNATURES_PER_TASK).join(nodes.select("node", "signature"), "node")
    candidates = pieces.groupBy("task").applyInArrow(_candidate_links, "node long, root long")
    clusters = saved(bipartite_components(candidates, "node", "root"), "text-clusters")

    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = clusters.join(sizes, "component").join(
        nodes.select("node", "copy.*", "copies", "signature"), "node")
    pieces = _pieces(saved(members, "cluster-members"), "component", "size", TEXTS_PER_TASK).join(
        texts, ["id", "text_key"]).drop("id", "text_key")
    links = saved(pieces.groupBy("task").applyInArrow(_verified_links, "node long, root long, links long"), "text-links")
    groups = bipartite_components(links.select("node", "root"), "node", "root")
    found = saved(groups.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node").join(
        nodes.select("node", "copy"), "node"), "text-groups")
    heads = found.groupBy("component").agg(F.min("copy").alias("head"))
    by_digest = nodes.select("digest", "node", "copy", "copies").join(
        found.drop("copy").join(heads, "component"), "node", "left")
    return described.select(row.alias("row"), "digest").join(by_digest, "digest", "left").select(
        "row", F.coalesce("copy", "row").alias("copy"), F.coalesce("head", "copy", "row").alias("head"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"))
