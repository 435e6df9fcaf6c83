"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

# How byte-level BPE files cut a text into words before merging bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves, the others as letters from
    U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str):
    """A function from a text to its list of ids, for a file of the ``tokenizers`` library.

    No ids are added before or after the text. Strings of added tokens, such as special ones, get
    the ids of these tokens.
    Byte-level BPE files whose ids follow the order of their merges are read into ``tiktoken``,
    which gives the same ids several times faster. The file must be on every machine.
    """
    with open(path, encoding="utf-8") as f:
        layout = json.load(f)
    before, model = layout.get("pre_tokenizer") or {}, layout["model"]
    vocabulary = model.get("vocab", {})
    added = {t["content"]: t["id"] for t in layout.get("added_tokens") or []}
    # Tokens that take blanks with them, need whole words or start like another one.
    peculiar = any(t.get(k) for t in layout.get("added_tokens") or [] for k in ("single_word", "lstrip", "rstrip")
                   ) or any(a != b and a.startswith(b) for a in added for b in added)
    if (model.get("type") == "BPE" and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space") and before.get("use_regex", True)
            and not layout.get("normalizer") and not peculiar):
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))]
                  for m in model["merges"]]
        if merged == list(range(256, 256 + len(merged))):
            import tiktoken

            byte_of = _bytes_by_letter()
            ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in added}
            encode = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                       special_tokens=added).encode
            return lambda text: encode(text, allowed_special="all", disallowed_special=())
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
