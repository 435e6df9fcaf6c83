"""Length tables and packed sequences against encoding and counting one text at a time."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.encoding import default_tokenizer, encoder
from tillroll.llm.token_lengths import (length_histogram, length_quantiles, limit_table,
                                        tokens_kept)

# Made up for the test: NULL, blanks of all kinds, special-token strings, ties and a long text.
TEXTS = [None, "", " ", "a  b\n c", "it's  I'm 12 3!! ?", "é  ü \U0001f600", "same text", "same text",
         "a\n \nb ", "one<|endoftext|> two <|endoftext|>", "word " * 3000, "tail", *(f"number {i} " * i for i in range(60))]
SCHEMA = "doc_id long, text string, length string, start int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1)],
                                 SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ids():
    reference = Tokenizer.from_file(default_tokenizer())
    return [reference.encode(t or "", add_special_tokens=False).ids for t in [*TEXTS, "no id"]]


def test_every_tokenizer_file_gives_its_own_ids(ids):
    assert [encoder(default_tokenizer())(t or "") for t in [*TEXTS, "no id"]] == ids
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encoder(other)("Some text") == Tokenizer.from_file(other).encode(
        "Some text", add_special_tokens=False).ids


def test_limits_match_counting(docs, ids):
    lengths = [len(i) for i in ids]
    table = limit_table(length_histogram(docs, default_tokenizer())).cache()
    rows = {r.context_limit: r for r in table.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.tokens_whole == sum(n for n in lengths if n <= limit)
        assert r.tokens == sum(lengths)
    assert tokens_kept(table, [1, 7, 100, 10**6]) == {
        m: sum(min(n, m) for n in lengths) for m in (1, 7, 100, 10**6)}
    assert length_quantiles(table, [0.5, 1.0]) == [sorted(lengths)[-(-len(lengths) // 2) - 1], max(lengths)]
    assert limit_table(length_histogram(docs.limit(0), default_tokenizer())).count() == 0


@pytest.mark.parametrize("window", [500, 10**6])
def test_pieces_rebuild_every_document(docs, ids, window, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", window)
    rows = packing.pack(docs.coalesce(1), default_tokenizer(), room=256, with_ids=True).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        texts[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, want in zip([*range(len(TEXTS)), None], ids):
        pieces = sorted(texts.pop(doc_id), key=lambda r: r.start)
        assert [i for p in pieces for i in p.ids] == [*want, 0]
        assert {p.doc_tokens for p in pieces} == {len(want) + 1}
    assert not texts
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
    used = sorted(sum(p.length for p in s) for s in sequences.values())
    assert used[1] == used[-1] == 256
    assert packing.pack(docs.limit(0), default_tokenizer()).count() == 0


def test_costs_are_even():
    sizes = np.random.default_rng(1).integers(1, 1024, 2000)
    pieces = [packing.Piece(i, n, 0, np.zeros(n, "<u4")) for i, n in enumerate(sizes)]
    full, left = packing.fill_sequences(pieces, 1024)
    assert sum(len(p.ids) for p in left) < 1024
    assert all(sum(len(p.ids) for p in s) == 1024 for s in full)
    cut = sum(len(s) for s in full) + len(left) - len(pieces)
    assert cut < len(full)
