"""Stretches of texts that repeat themselves: a word, a line or a whole passage said over and over.

A run is a stretch of words in which every word equals the one ``period`` words before it, at least
twice as long as its smallest period, and that no word beside it continues.

Periods below SHORT are found by comparing the words with themselves, shifted. Longer ones are found
scale by scale, with blocks of 8, 16, 32... words. At each scale a hash selects positions by the
words that follow them alone (a string synchronising set), about two per block length. If a passage
repeats, the selected positions repeat with it, so positions with equal following words propose the
distance between them as a period. Inside stretches with a much shorter period, already known by
then, equal positions abound and say nothing: there the ends of these stretches propose the periods.
Every proposal is extended to both sides and kept if it holds for two periods.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.portions import portions

FIRST_SCALE = 3  # blocks of 8 words
SHORT = 3 << FIRST_SCALE
LEAST_WORDS = 12
LETTERS_AT_ONCE = 1_500_000

Runs = np.ndarray  # rows of start, end and period


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring blocks as one hash, spread evenly over 64 bits."""
    both = (left * np.uint64(0x9E3779B97F4A7C15)) ^ right
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    return both ^ (both >> np.uint64(29))


def _block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For every k the hashes of the 2**k words from each position on."""
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        half = 1 << (len(levels) - 1)
        levels.append(_joined(levels[-1][:-half], levels[-1][half:]))
    return levels


def _short_periods(words: np.ndarray, least: int) -> Iterator[Runs]:
    for period in range(1, min(SHORT, len(words))):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        starts = np.concatenate([[0], breaks + 1])
        ends = np.append(breaks, len(words) - period) + period
        long = np.flatnonzero(ends - starts >= max(least, 2 * period))
        yield np.column_stack([starts[long], ends[long], np.full(len(long), period)])


def _distances(places: np.ndarray, classes: np.ndarray, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and their distances to later places of the same class, from ``least`` to below ``most``.

    Both arrays are in the order of class and place.
    """
    for step in range(1, len(places)):
        distance = places[step:] - places[:-step]
        near = (classes[step:] == classes[:-step]) & (distance < most)
        if not near.any():
            return
        near &= distance >= least
        yield places[:-step][near], distance[near]


def _touching(levels: list[np.ndarray], known: Runs, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Periods that join two stretches with the same short period, out of step with each other."""
    pairs = np.flatnonzero((known[1:, 2] == known[:-1, 2]) & (known[:-1, 1] >= known[1:, 0]))
    for (l1, r1, p), (l2, r2, _) in zip(known[pairs], known[pairs + 1]):
        k = int(p).bit_length() - 1
        at, tail = np.arange(l2, l2 + p), p - (1 << k)
        level, last = levels[k], r1 - p
        in_step = at[(level[at] == level[last]) & (level[at + tail] == level[last + tail])]
        for first in in_step - last:
            periods = np.arange(first + max(0, -(-(least - first) // p)) * p, min(most, r1 - l1 + 1, r2 - l2 + 1), p)
            yield np.maximum(l1, l2 - periods), periods


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> Runs:
    """The longest stretches around ``at`` in which words ``period`` apart are equal."""
    after, before = np.zeros_like(at), np.zeros_like(at)
    for level, size in ((levels[k], 1 << k) for k in reversed(range(len(levels)))):
        last = len(level) - 1
        for reached, first in ((after, at + after), (before, at - before - size)):
            fits = (first >= 0) & (first + period <= last)
            first = np.where(fits, first, 0)
            reached += (fits & (level[first] == level[np.minimum(first + period, last)])) * size
    return np.column_stack([at - before, at + after + period, period])


def _smallest(runs: list[Runs]) -> Runs:
    """Each stretch once, with its smallest period, in the order of the starts."""
    every = np.concatenate(runs)
    every = every[np.lexsort(every.T[::-1])]
    first = np.ones(len(every), bool)
    first[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    return every[first]


def find_runs(words: np.ndarray, longest: int, least: int = LEAST_WORDS) -> Runs:
    """All runs of at least ``least`` words (at most 16), by start and period.

    ``words`` are hashes; no stretch of more than ``longest`` of them may repeat.
    """
    found = _smallest([np.zeros((0, 3), np.int64), *_short_periods(words, least)])
    levels = _block_hashes(words, longest)
    for k in range(FIRST_SCALE, len(levels) - 2):
        block = 1 << k
        hashes, following = levels[k], levels[k + 1]
        lowest = hashes
        for j in range(k):
            lowest = np.minimum(lowest[:-(1 << j)], lowest[1 << j:])
        here, there = hashes[:len(following)], hashes[block:block + len(following)]
        lowest = np.minimum(lowest[:len(following)], there)
        places = np.flatnonzero((lowest == here) | (lowest == there))

        known = found[(3 * found[:, 2] <= block) & (found[:, 1] - found[:, 0] >= 2 * block)]
        if len(known):
            inside = np.searchsorted(known[:, 0], places, "right") - 1
            places = places[(inside < 0) | (places + 2 * block > known[inside, 1])]
        classes = following[places]
        order = np.argsort(classes, kind="stable")
        span = 3 * block, 6 * block
        proposals = [*_distances(places[order], classes[order], *span), *_touching(levels, known, *span)]
        for ends in (known[:, 0], known[:, 1] - 1):
            proposals += _distances(ends, np.zeros(len(ends)), *span)
        if proposals:
            at, period = (np.concatenate(x) for x in zip(*proposals))
            runs = _extended(levels, at, period)
            found = _smallest([found, runs[runs[:, 1] - runs[:, 0] >= np.maximum(least, 2 * runs[:, 2])]])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(texts: pa.Array, least: int) -> pa.StructArray:
    """The runs of each text, and its words without those that only repeat a run's first period."""
    words = [(text or "").encode().split() for text in texts.to_pylist()]
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    hashes = np.empty(int((sizes + 1).sum()), np.uint64)
    for i, (at, own) in enumerate(zip(starts, words)):
        hashes[at:at + len(own)] = np.fromiter(map(hash, own), np.int64, len(own)).view(np.uint64)
        hashes[at + len(own)] = hash(("end of text", i)) % 2**64
    runs = find_runs(hashes, int(sizes.max(initial=0)), least)
    text_of = np.searchsorted(starts, runs[:, 0], "right") - 1

    changes = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 1], -1)
    keeps = np.cumsum(changes) == 0
    kept = [b" ".join(compress(own, keeps[at:at + len(own)].tolist())) for at, own in zip(starts, words)]
    spans = pa.StructArray.from_arrays(
        [pa.array(x) for x in (runs[:, 0] - starts[text_of], runs[:, 1] - runs[:, 0], runs[:, 2])],
        ["start", "length", "period"])
    cuts = np.searchsorted(text_of, np.arange(len(words) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(cuts), spans), pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_repeats(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` as the struct ``row``, with the runs of each text and the text without its repeats.

    ``runs`` holds ``start`` (word number from 0), ``length`` and ``period`` in words, by start and
    period, for all runs of at least ``least`` words (16 at most). ``collapsed`` joins with single
    blanks the words that no run contains after its first period. Words are runs of non-blank
    characters, case and punctuation included. NULL and blank texts have no runs and collapse to the
    empty text. Each row is treated on its own, so repeated rows and ids don't matter. A text is
    searched whole; that takes about 30 times its size in memory.
    """
    if not 1 <= least <= 2 << FIRST_SCALE:
        raise ValueError(f"least must be from 1 to {2 << FIRST_SCALE}")

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def searched(texts: pa.Array) -> pa.Array:
        parts = [_without_repeats(part, least) for part in portions(texts, LETTERS_AT_ONCE)]
        return pa.concat_arrays(parts)

    found = docs.select(F.struct("*").alias("row"), searched(F.col(text_col)).alias("found"))
    return found.select("row", "found.runs", "found.collapsed")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Columns: ``id_col``, ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (length
    in thousandths of the period) of the longest run, the first of equally long ones, NULL without
    runs; ``runs_sha256`` of every run's start, length and period as a line; ``collapsed_sha256``.
    """
    found = collapse_repeats(docs.select(id_col, text_col), text_col)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("rank"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    start, length, period = longest["start"], -longest["rank"], longest["period"]
    return found.select(
        f"row.{id_col}", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
