"""Spelling variants: words one edit away from a far more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other. That is so
exactly if their common prefix and common suffix together are as long as the longer word less one
letter. Dense blocks of words, as padded matrices of letters, are compared pair by pair for that.

To bring near words together, every word is cut into segments of two letters. An edit touches one
segment and leaves the rest equal, so words meet by their length and all but one segment. A bucket
thus holds only words that differ in two letters, some thousands at most however large the corpus,
and a pair counts in the bucket of the segment where its edit lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

LETTER = "[A-Za-zÀ-ÿ]"
MOST_SEGMENTS = 32  # longer words have longer segments
ROWS_PER_TASK = 400_000
WORDS_AT_ONCE = 300_000
BLOCK = 512  # words compared with each other at once
CELLS = 2_000_000  # pairs compared at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7) -> DataFrame:
    """``word`` and ``n`` for all words of at least ``least_letters`` letters in whole texts.

    Words are maximal runs of Latin-1 letters, with A-Z in lower case. NULL texts have none.
    """
    pattern = re.compile(f"{LETTER}{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > WORDS_AT_ONCE:
                    yield taken()
        yield taken()

    return docs.select(text_col).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _segments(length: int) -> np.ndarray:
    """Where the segments of a word begin, and its end."""
    return np.linspace(0, length, min(-(-length // 2), MOST_SEGMENTS) + 1).astype(np.int64)


def _letters(words: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters one after the other, the first place of each word, and its length."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.cumsum(lengths) - lengths, lengths


def _meeting_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in every bucket that a word one edit away can share with it."""
    for batch in batches:
        letters, starts, lengths = _letters(batch.column(0))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            own = letters[starts[rows][:, None] + np.arange(length)].astype(np.uint64)
            before, after = np.zeros((2, len(rows), length + 1), np.uint64)
            for i in range(length):
                for hashes, to, at, letter in ((before, i + 1, i, i), (after, length - i - 1, length - i, length - i - 1)):
                    mixed = (hashes[:, at] ^ (own[:, letter] + np.uint64(1))) * MIX
                    hashes[:, to] = mixed ^ (mixed >> np.uint64(31))
            # A word meets those of its length or one less, and those one letter longer.
            for longest in (int(length), int(length) + 1):
                cuts = _segments(longest)
                keys = before[:, cuts[:-1]] * MIX ^ after[:, cuts[1:] - (longest - length)]
                keys = (keys ^ (keys >> np.uint64(32))) * MIX
                shapes = longest * MOST_SEGMENTS + np.arange(len(cuts) - 1)
                copies = pa.array(np.repeat(rows, len(shapes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(shapes, len(rows)).astype(np.int32)),
                     batch.column(0).take(copies), batch.column(1).take(copies)], ["bucket", "shape", "word", "n"])


def _in_common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every word on the left and every word on the right of a bucket."""
    equal = np.ones((len(left), left.shape[1], right.shape[1]), np.uint8)
    length = np.zeros(equal.shape, np.uint8 if left.shape[2] < 256 else np.int32)
    for i in range(left.shape[2]):
        equal &= left[:, :, None, i] == right[:, None, :, i]
        length += equal
    return length


def near_in_buckets(rows: pa.Table) -> pa.Table:
    """For the words of some buckets: how many near words they meet there, and the most frequent one."""
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])  # the first near word is the one wanted
    bucket, shape = rows["bucket"].to_numpy(), rows["shape"].to_numpy()
    order = np.lexsort((shape, bucket))
    starts = np.flatnonzero((np.diff(bucket[order], prepend=bucket[order[0]] - 1) != 0) | (np.diff(shape[order], prepend=-1) != 0))
    sizes = np.diff(np.append(starts, len(order)))
    letters, first, lengths = _letters(rows["word"])
    near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))

    longest = shape[order[starts]] // MOST_SEGMENTS
    kinds = np.column_stack([longest, np.ceil(np.log2(sizes)).astype(np.int64)])[sizes > 1]
    for length, power in np.unique(kinds, axis=0):
        cuts, room = _segments(length), 1 << power
        chosen = np.flatnonzero((longest == length) & (sizes > room // 2) & (sizes <= room))
        at_once = max(1, CELLS // min(room, BLOCK)**2)
        for some in (chosen[i:i + at_once] for i in range(0, len(chosen), at_once)):
            place = starts[some][:, None] + np.arange(room)
            used = np.arange(room) < sizes[some][:, None]
            row = order[np.where(used, place, starts[some][:, None])]
            size = np.where(used, lengths[row], 0)[:, :, None]
            at = np.arange(length)
            padded = [np.where(at < size, letters[np.minimum(first[row][:, :, None] + way, len(letters) - 1)], 0)
                      for way in (at, np.maximum(size - 1 - at, 0))]
            segment = (shape[order[starts[some]]] % MOST_SEGMENTS)[:, None, None]
            for a in range(0, room, BLOCK):
                for b in range(0, room, BLOCK):
                    left, right = slice(a, a + BLOCK), slice(b, b + BLOCK)
                    prefix, suffix = (_in_common(words[:, left], words[:, right]) for words in padded)
                    edit = np.minimum(prefix, length - 1)
                    longer = np.maximum(size[:, left], size[:, right].transpose(0, 2, 1))
                    found = ((prefix + suffix.astype(np.int64) >= length - 1) & (prefix < length) & (longer == length)
                             & used[:, left, None] & used[:, None, right]
                             & (cuts[segment] <= edit) & (edit < cuts[segment + 1]))
                    mine = row[:, left]
                    np.add.at(near, mine, found.sum(axis=2))
                    np.minimum.at(best, mine, np.where(found, row[:, None, right], len(rows)).min(axis=2))
    met = np.flatnonzero(near)
    return pa.table({"word": rows["word"].take(pa.array(met)), "n_near": near[met],
                     "form": rows["word"].take(pa.array(best[met])), "form_n": rows["n"].take(pa.array(best[met]))})


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has near ones: their number ``n_near``, and
    the most frequent of them as ``form`` with its ``form_n``; of equally frequent ones the first by letters."""
    rows = words.agg(F.sum(F.length("word") + 2)).head()[0] or 0  # about as many buckets as letters
    task = F.pmod("bucket", F.lit(max(1, -(-rows // ROWS_PER_TASK))))
    met = words.select("word", "n").mapInArrow(_meeting_places, "bucket long, shape int, word string, n long").groupBy(task).applyInArrow(
        near_in_buckets, "word string, n_near long, form string, form_n long")
    first = F.struct((-F.col("form_n")).alias("rank"), "form")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(first).alias("first")).select(
        "word", "n_near", "first.form", (-F.col("first.rank")).alias("form_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """All words that occur ``least_count`` times or more, with the word each is probably a slip of.

    Columns: ``word``, ``form`` (its most frequent near word, if that is at least ``ratio`` times as
    frequent, else NULL), ``root`` (where the chain of forms ends; the word itself without a form),
    ``n``, ``n_near`` and ``form_n``. Words are as in ``count_words``; repeated rows count each, ids
    and other columns are not read, and texts without words add none.
    """
    words = saved(count_words(docs, text_col, least_letters).where(F.col("n") >= least_count), "word-counts")
    found = saved(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n"))), "near-words")
    # Each form is ``ratio`` times as frequent as the one before, so chains are short; every step
    # doubles the part of them that is known.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    rarest, most = words.agg(F.min("n"), F.max("n")).head()
    forms = 0
    while rarest and rarest * ratio**(forms + 1) <= most:
        forms += 1
    for _ in range((max(forms, 1) - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
