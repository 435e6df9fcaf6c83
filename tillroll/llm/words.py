"""Words of texts as 64-bit hashes, a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

END = np.uint64(xxhash.xxh64_intdigest(b""))  # no word has it


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by END, and their numbers.

    Words are runs of non-blank characters; A-Z count as a-z and NULL as an empty text.
    """
    return _hashed(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))


def hashed_letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for runs of letters, digits and underscores in lower case, without punctuation."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return _hashed(pc.replace_substring_regex(lower, r"[^\p{L}\p{N}_]+", " "))


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # blanks at either end leave ""
    distinct = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.dictionary.to_pylist()), np.uint64,
                         len(distinct.dictionary))
    sizes = np.bincount(text_of[full], minlength=len(texts))
    tokens = np.insert(hashes[distinct.indices.to_numpy()][full], np.cumsum(sizes), END)
    return tokens, sizes + 1
