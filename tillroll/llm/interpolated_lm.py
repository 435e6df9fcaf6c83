"""Word-pair language model with deleted interpolation, trained and applied on the whole corpus.

The probability of a word mixes its relative frequency after the word before, its overall relative
frequency, and a uniform share. The mixture depends on how often the word before was seen: its
weights are learned by expectation-maximisation on a part of the training texts that is deleted
from the counts for that purpose.

Counts of all words and word pairs are far too large for any one machine, so texts never look them
up one by one. Tasks turn documents into blocks and send each distinct word and pair of a block,
once, to the task that counts it; the totals return to the block, and the block scores its
documents. A word that fills a third of the corpus is thus still one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved
from tillroll.llm.words import END, hashed_words

BLOCK_TOKENS = 1_000_000
ENTRIES_AT_ONCE = 250_000
TEXTS_AT_ONCE = 500
BUCKETS_PER_PARTITION = 3  # a task holds one bucket at a time
DELETED_SHARE = 10  # one in so many training texts only serves to learn the weights
COUNTED, DELETED, OTHER = 0, 1, 2  # what a text is used for
WORD, PAIR = 1, 2
ROUNDS = 60


def to_bytes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second bytes...; this compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with the same use, from batches of id, text and use."""
    open_ = {use: [] for use in (COUNTED, DELETED, OTHER)}
    held, number = dict.fromkeys(open_, 0), TaskContext.get().partitionId() << 33

    def close(use: int) -> pa.RecordBatch:
        nonlocal number
        number += 1
        tokens, sizes, ids = (np.concatenate(x) for x in zip(*open_[use]))
        open_[use], held[use] = [], 0
        words, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[by_count] = np.arange(len(words), dtype=np.uint32)
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), pa.array([use], pa.int32()),
            pa.array([ids.tolist()], pa.list_(pa.int64())), pa.array([sizes.tolist()], pa.list_(pa.int64())),
            pa.array([to_bytes(words[by_count])], pa.binary()), pa.array([to_bytes(rank[codes])], pa.binary()),
        ], ["block", "use", "ids", "sizes", "words", "codes"])

    parts = (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE))
    for batch in parts:
        uses = batch.column(2).to_numpy()
        for use in open_:
            mine = batch.filter(pa.array(uses == use))
            if len(mine):
                ids = np.array(mine.column(0).to_pylist(), object)
                open_[use].append((*hashed_words(mine.column(1)), ids))
                held[use] += len(open_[use][-1][0])
                if held[use] >= BLOCK_TOKENS:
                    yield close(use)
    for use in open_:
        if open_[use]:
            yield close(use)


class Block:
    """The words of a block and the word pairs that its tokens end."""

    def __init__(self, words: bytes, codes: bytes):
        self.words, self.codes = from_bytes(words, np.uint64), from_bytes(codes, np.uint32)

    def pairs(self) -> np.ndarray:
        """For every token the number of its pair: the word before times the number of words, plus its own."""
        pairs = np.empty(len(self.codes), np.uint64)
        pairs[0] = np.flatnonzero(self.words == END)[0]
        pairs[1:] = self.codes[:-1]
        pairs *= np.uint64(len(self.words))
        pairs += self.codes
        return pairs

    def pair_keys(self, pairs: np.ndarray) -> np.ndarray:
        first, second = np.divmod(pairs, np.uint64(len(self.words)))
        return _mixed(self.words[first] * np.uint64(0x9E3779B97F4A7C15) + self.words[second])

    def entries(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Kind, sorted keys and counts: first of the words, then of the pairs."""
        order = np.argsort(self.words)
        yield WORD, self.words[order], np.bincount(self.codes, minlength=len(order)).astype(np.uint32)[order]
        pairs = self.pairs()
        pairs.sort()
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        counts = np.diff(starts, append=len(pairs)).astype(np.uint32)
        keys = self.pair_keys(pairs[starts])
        del pairs, starts
        order = np.argsort(keys)
        yield PAIR, keys[order], counts[order]


class CountedBlock(Block):
    """A block whose distinct pairs can be given their corpus counts."""

    def __init__(self, block: pa.Table):
        super().__init__(block["words"][0].as_py(), block["codes"][0].as_py())
        pairs, self.pair_of, self.pair_counts = np.unique(self.pairs(), return_inverse=True, return_counts=True)
        self.first, self.second = (x.astype(np.uint32) for x in np.divmod(pairs, np.uint64(len(self.words))))
        self.order = {WORD: np.argsort(self.words), PAIR: np.argsort(self.pair_keys(pairs))}

    def totals(self, answers: pa.Table) -> dict[tuple[int, int], np.ndarray]:
        """Corpus counts for (kind, use), in the order of this block's words or pairs."""
        out, kinds, by_bucket = {}, answers["kind"].to_numpy(), np.argsort(answers["bucket"].to_numpy())
        for kind, order in self.order.items():
            mine = by_bucket[kinds[by_bucket] == kind].tolist()
            for use, name in ((COUNTED, "counted"), (DELETED, "deleted")):
                found, at = np.empty(len(order), np.int64), 0
                for i in mine:
                    part = from_bytes(answers[name][i].as_buffer(), np.int64)
                    found[order[at:at + len(part)]] = part
                    at += len(part)
                out[kind, use] = found
        return out


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads keys evenly over 64 bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(33))


def _requests(buckets: int):
    """Sends the distinct keys of each block, with their counts, to the buckets that add them up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = Block(row["words"][0].as_py(), row["codes"][0].as_py())
            for kind, keys, counts in block.entries():
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**63)))
                bucket = bucket[cuts].astype(np.int64)
                parts = list(zip(cuts, [*cuts[1:], len(keys)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([kind] * len(parts), pa.int32()), pa.array(bucket),
                    pa.array([row["block"][0].as_py()] * len(parts), pa.int64()),
                    pa.array([row["use"][0].as_py()] * len(parts), pa.int32()),
                    pa.array([to_bytes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                    pa.array([to_bytes(counts[a:b]) for a, b in parts], pa.binary()),
                ], ["kind", "bucket", "block", "use", "keys", "counts"])
    return run


def _added_up(requests: pa.Table) -> pa.Table:
    """Totals of every key of a bucket, for each block that asked, in the order it asked.

    The bucket's range of keys is worked through in slices of about ENTRIES_AT_ONCE entries.
    """
    keys = [np.cumsum(from_bytes(k.as_py(), np.uint64), dtype=np.uint64) for k in requests["keys"]]
    counts = [from_bytes(c.as_py(), np.uint32) for c in requests["counts"]]
    uses = requests["use"].to_numpy()
    answers = {use: [np.empty(len(k), np.int64) for k in keys] for use in (COUNTED, DELETED)}
    low, high = min(k[0] for k in keys), max(k[-1] for k in keys)
    slices = 1 + sum(map(len, keys)) // ENTRIES_AT_ONCE
    bounds = low + (high - low) // np.uint64(slices) * np.arange(1, slices, dtype=np.uint64)
    cuts = np.array([[0, *np.searchsorted(k, bounds), len(k)] for k in keys])
    n_known = tokens = 0
    for a, b in zip(cuts.T, cuts.T[1:]):
        distinct, place = np.unique(np.concatenate([k[i:j] for k, i, j in zip(keys, a, b)]), return_inverse=True)
        times, use = np.concatenate([c[i:j] for c, i, j in zip(counts, a, b)]), np.repeat(uses, b - a)
        totals = {u: np.bincount(place, times * (use == u), len(distinct)).astype(np.int64) for u in answers}
        known = totals[COUNTED] + totals[DELETED]
        n_known, tokens = n_known + int((known > 0).sum()), tokens + int(known.sum())
        ends = np.cumsum(b - a)
        for u, total in totals.items():
            found = total[place]
            for answer, i, j, end in zip(answers[u], a, b, ends):
                answer[i:j] = found[end - (j - i):end]
    once = np.arange(len(keys)) == 0
    del keys, counts  # answers take as much again while they are packed
    packed = {u: pa.array(map(to_bytes, answers.pop(u)), pa.binary()) for u in (COUNTED, DELETED)}
    return pa.table({
        "kind": requests["kind"], "bucket": requests["bucket"], "block": requests["block"],
        "counted": packed[COUNTED], "deleted": packed[DELETED],
        "known": pa.array(once * n_known), "tokens": pa.array(once * tokens)})


def _level(seen: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share their weights: 0, 1, 2-3, 4-7..."""
    return np.frexp(seen.astype(np.float64))[1]


def learned_weights(cells: list[tuple[int, float, float, float]], uniform: float) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per level of the context, by expectation-maximisation.

    ``cells`` hold the level, both relative frequencies and how many deleted tokens had them.
    Levels with little data lean on the weights of the level below.
    """
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    if not cells:
        return weights
    data = np.array(cells, np.float64)
    before = np.array([0.0, 0.9, 0.1])
    for level in range(65):
        mine = data[data[:, 0] == level]
        chances = np.column_stack([mine[:, 1], mine[:, 2], np.full(len(mine), uniform)])
        prior = 10 * before
        now = np.array([0.0, 0.9, 0.1]) if not level else np.array([0.4, 0.5, 0.1])
        for _ in range(ROUNDS if len(mine) else 0):
            parts = chances * now
            got = (parts / parts.sum(axis=1, keepdims=True) * mine[:, 3:]).sum(axis=0) + prior
            now = got / got.sum()
        weights[level] = before = now if len(mine) else before
    return weights


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probability of every text under a model of the texts for which ``learns`` is true.

    Words are runs of non-blank characters with A-Z lower-cased; each text ends with one token more.
    Columns: ``id_col``, ``n_tokens``, ``n_known`` (tokens that the training texts contain),
    ``train_tokens``, ``base_score`` (each word on its own, with half a count added to every known
    word and to one unknown word) and ``score``, both log10. A NULL text is empty. Rows that repeat
    an id are scored each. Without training texts all words are unknown.
    """
    use = F.when(~F.coalesce(learns, F.lit(False)), OTHER).when(
        F.pmod(F.xxhash64(id_col), F.lit(DELETED_SHARE)) == 0, DELETED).otherwise(COUNTED)
    blocks = saved(docs.select(id_col, text_col, use.alias("use")).mapInArrow(
        _blocks, "block long, use int, ids array<long>, sizes array<long>, words binary, "
                 "codes binary"), "text-blocks")
    # In step with the partitions of other shuffles: rows sent then grow with the text, not its square.
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = saved(
        blocks.select("block", "use", "words", "codes").mapInArrow(
            _requests(buckets), "kind int, bucket long, block long, use int, keys binary, counts binary")
        .groupBy("kind", "bucket").applyInArrow(
            _added_up, "kind int, bucket long, block long, counted binary, deleted binary, known long, "
                       "tokens long"), "word-totals")
    known, tokens = answers.where(F.col("kind") == WORD).agg(F.sum("known"), F.sum("tokens")).head()
    known, tokens = known or 0, tokens or 0
    uniform = 1 / (known + 1)

    def deleted_cells(block: pa.Table, totals: pa.Table) -> pa.Table:
        here = CountedBlock(block)
        found = here.totals(totals)
        seen, both = found[WORD, COUNTED][here.first], found[PAIR, COUNTED]
        word = found[WORD, COUNTED][here.second]
        # Chances are rounded to an eighth of a power of two, so that few cells remain.
        rounded = [np.where(n > 0, np.rint(8 * np.log2(np.maximum(n, 1) / np.maximum(of, 1))), -9999)
                   for n, of in ((both, seen), (word, tokens))]
        # The three numbers of a cell share one, as sorting rows would take several times the memory.
        coded = _level(seen).astype(np.int64)
        for number in rounded:
            coded = (coded << 16) + number.astype(np.int64) + 2**15
        cells, of = np.unique(coded, return_inverse=True)
        numbers = cells >> 32, (cells >> 16) % 2**16 - 2**15, cells % 2**16 - 2**15
        return pa.table([*map(pa.array, numbers), pa.array(np.bincount(of, here.pair_counts))],
                        names=["level", "pair", "word", "n"])

    deleted = blocks.where(F.col("use") == DELETED).select("block", "words", "codes")
    mine = answers.join(deleted.select("block"), "block", "left_semi")
    cells = deleted.groupBy("block").cogroup(mine.groupBy("block")).applyInArrow(
        deleted_cells, "level long, pair long, word long, n double").groupBy("level", "pair", "word").agg(F.sum("n"))
    chance = lambda power: 0.0 if power == -9999 else 2 ** (power / 8)
    weights = learned_weights([(c, chance(p), chance(w), n) for c, p, w, n in cells.collect()], uniform)

    def scored(block: pa.Table, totals: pa.Table) -> pa.Table:
        here = CountedBlock(block)
        found = here.totals(totals)
        word, both = (found[kind, COUNTED] + found[kind, DELETED] for kind in (WORD, PAIR))
        seen = word[here.first]
        mixture = weights[_level(seen)]
        chances = (mixture[:, 0] * both / np.maximum(seen, 1)
                   + mixture[:, 1] * word[here.second] / max(tokens, 1) + mixture[:, 2] * uniform)
        base = np.log10((word + 0.5) / (tokens + 0.5 * (known + 1)))
        sizes = np.array(block["sizes"][0].as_py())
        starts = np.cumsum(sizes) - sizes
        per_text = lambda values: np.add.reduceat(values, starts)
        return pa.table([
            pa.array(block["ids"][0].as_py(), pa.int64()), pa.array(sizes),
            pa.array(per_text((word > 0)[here.codes].astype(np.int64))), pa.array([tokens] * len(sizes), pa.int64()),
            pa.array(per_text(base[here.codes])), pa.array(per_text(np.log10(chances)[here.pair_of]))],
            names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.drop("use").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, f"`{id_col}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
