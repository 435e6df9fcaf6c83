"""Language of texts by cross-parsing them with labelled samples.

A text is cut into phrases, each the longest stretch that also occurs in a language's sample. The
closer the languages, the fewer phrases the text needs. A suffix automaton of the sample follows a
text letter by letter as long as such a stretch goes on. A longer sample holds longer stretches of
any text, so numbers of phrases are weighed by the logarithm of the sample's size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.portions import portions

SAMPLE_LETTERS = 60_000
EXCERPTS = 120  # texts drawn for a language's sample
COMMON_LETTERS = 60  # letters of a sample that have their own column; all others share one
PIECE = 512  # letters of a text that are parsed in one go
LETTERS_AT_ONCE = 2_000_000
BLANK = ord(" ")
NO_LANGUAGE = "und"


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint32)


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of all texts and, per text, how many there are.

    What lies between letters becomes one blank, also at the end of a text.
    """
    texts = pc.fill_null(texts, "")
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    found = _lower_letters()[points]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    keeps = found > 0
    keeps[1:] |= found[:-1] > 0
    inner = ends[ends < len(found)]
    keeps[inner] = found[inner] > 0  # texts don't start with a blank
    sums = np.concatenate([[0], np.cumsum(keeps)])
    found = found[keeps]
    return np.where(found > 0, found, BLANK).astype(np.uint32), np.diff(sums[ends], prepend=0)


@dataclass
class Sample:
    """The suffix automaton of a language's sample as a table: state and letter give the next state.

    State 0 has read nothing, and no letter leads to it; 0 thus also means that the stretch ends.
    """
    language: str
    size: int
    alphabet: np.ndarray
    places: np.ndarray
    targets: np.ndarray

    @property
    def width(self) -> int:
        return min(len(self.alphabet), COMMON_LETTERS) + 2

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Columns of letters: the common ones, one for the sample's others, the last for unknown ones."""
        column = np.full(0x110000, self.width - 1, np.uint8)
        column[self.alphabet] = np.minimum(np.arange(len(self.alphabet)), self.width - 2)
        return column[points]

    def table(self) -> np.ndarray:
        table = np.zeros((int(self.targets.max(initial=0)) + 1) * self.width, np.int32)
        table[self.places] = self.targets
        return table


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the stretches of ``codes``."""
    edges, link, length, last = [{}], [-1], [0], 0
    for i, code in enumerate(codes):
        state, new = last, len(edges)
        edges.append({}), link.append(0), length.append(i + 1)
        while state >= 0 and code not in edges[state]:
            edges[state][code] = new
            state = link[state]
        if state >= 0:
            target = edges[state][code]
            if length[target] != length[state] + 1:
                copy = len(edges)
                edges.append(dict(edges[target])), link.append(link[target]), length.append(length[state] + 1)
                link[target] = copy
                while state >= 0 and edges[state].get(code) == target:
                    edges[state][code] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return edges


def learn_sample(language: str, texts: pa.Array, most: int = SAMPLE_LETTERS) -> Sample:
    """Learns from the first ``most`` letters of ``texts``."""
    points = letters(texts)[0][:most]
    alphabet, counts = np.unique(points, return_counts=True)
    sample = Sample(language, len(points), alphabet[np.argsort(-counts, kind="stable")], *np.zeros((2, 0), np.int32))
    edges = suffix_automaton(sample.codes(points).tolist())
    sample.places = np.array([s * sample.width + c for s, out in enumerate(edges) for c in out], np.int32)
    sample.targets = np.array([t for out in edges for t in out.values()], np.int32)
    return sample


def phrases(sample: Sample, points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Phrases that each text needs; pieces of PIECE letters are parsed side by side."""
    table, codes = sample.table(), sample.codes(points)
    pieces = -(-sizes // PIECE)
    text_of = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * PIECE
    length = np.minimum(PIECE, sizes[text_of] - number * PIECE)
    order = np.argsort(-length, kind="stable")
    starts, running = starts[order], np.searchsorted(-length[order], -np.arange(PIECE))
    state, count = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    for i, n in enumerate(running):
        if not n:
            break
        code, before = codes[starts[:n] + i], state[:n]
        after = table[before * sample.width + code]
        count[:n] += (after == 0) | (before == 0)
        state[:n] = np.where(after == 0, table[code], after)
    return np.bincount(text_of[order], count, len(sizes))


@dataclass
class LanguageModel:
    samples: list[Sample]

    def languages(self, texts: pa.Array) -> pa.StructArray:
        points, sizes = letters(texts)
        # One more phrase than another language needs makes a language e times less likely.
        unit = np.log(max([s.size for s in self.samples], default=1) + 1)
        needed = np.array([phrases(s, points, sizes) * (np.log(s.size + 1) / unit) for s in self.samples])
        if not len(needed):
            needed = np.zeros((1, len(sizes)))
        best = needed.argmin(axis=0)
        known = (sizes > 0) & bool(self.samples)
        score = known / np.exp(needed.min(axis=0) - needed).sum(axis=0)
        names = np.array([s.language for s in self.samples] or [NO_LANGUAGE], object)
        return pa.StructArray.from_arrays(
            [pa.array(np.where(known, names[best], NO_LANGUAGE), pa.string()), pa.array(score)], ["language", "score"])

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` as the struct ``row``, with ``language`` and its ``score`` from 0 to 1.

        Whole texts are parsed. Texts that are NULL or have no letter are ``und`` with score 0, and
        so is every text if nothing was learned. Of languages that need equally few phrases, the
        first by name wins.
        """
        @F.arrow_udf("struct<language: string, score: double>")
        def found(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([self.languages(part) for part in portions(texts, LETTERS_AT_ONCE)])

        rows = docs.select(F.struct("*").alias("row"), found(F.col(text_col)).alias("found"))
        return rows.select("row", "found.language", "found.score")


def fit(docs: DataFrame, language_col: str = "lang", text_col: str = "text", sample_letters: int = SAMPLE_LETTERS) -> LanguageModel:
    """Learns each language from at most ``sample_letters`` letters of its texts.

    They are excerpts from texts drawn by a hash of the text, so copies count once. Rows without a
    language or text are ignored. The samples are small enough for the driver; their number is that
    of the languages.
    """
    known = docs.select(F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text"))
    known = known.where("language IS NOT NULL AND text != ''").withColumn("draw", F.xxhash64("text"))
    sizes = {r.language: r.n for r in known.groupBy("language").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    if not sizes:
        return LanguageModel([])
    # Twice the letters needed, as some texts are short.
    plan = docs.sparkSession.createDataFrame(
        [(k, min(1.0, EXCERPTS / n), 2 * sample_letters // min(n, EXCERPTS) + 1) for k, n in sizes.items()],
        "language string, share double, letters int")
    drawn = known.join(F.broadcast(plan), "language").where(F.pmod("draw", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    start = 1 + F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.length("text") - F.col("letters") + 1))
    excerpts = drawn.select("language", "draw", F.substring("text", start.cast("int"), F.col("letters")).alias("text"))

    def learned(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        sample = learn_sample(key[0].as_py(), rows.sort_by("draw")["text"].combine_chunks(), sample_letters)
        return pa.table({"language": [sample.language], "size": [sample.size], **{
            k: pa.array([getattr(sample, k).astype(np.int32).tobytes()], pa.binary()) for k in ("alphabet", "places", "targets")}})

    tables = excerpts.dropDuplicates(["language", "draw"]).groupBy("language").applyInArrow(
        learned, "language string, size long, alphabet binary, places binary, targets binary").orderBy("language").collect()
    return LanguageModel([Sample(t.language, t.size, *(np.frombuffer(b, np.int32) for b in t[2:])) for t in tables if t.size])
