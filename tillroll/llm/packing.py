"""Documents packed into training sequences of one length, with even attention cost.

A document of n tokens costs a model work in proportion to n, and attention within the document in
proportion to n squared. Pieces are placed in descending order, each into the cheapest sequence
that still has room; a piece that fits nowhere is cut. A task fills whole sequences from a bounded
window of documents and takes what is left over into the next window, so only its last sequence
can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.encoding import encoder

WINDOW_TOKENS = 1_000_000
PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of a document."""
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def fill_sequences(pieces: list[Piece], room: int, linear: float = 1.0,
                   quadratic: float = 1 / 4096) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``room`` tokens made from ``pieces``, and the pieces left over, which hold
    fewer than ``room`` tokens."""
    sequences, parts = [], []
    for p in pieces:
        whole = len(p.ids) // room * room
        sequences += [[Piece(p.doc_id, p.doc_tokens, p.start + i, p.ids[i:i + room])]
                      for i in range(0, whole, room)]
        if whole < len(p.ids):
            parts.append(Piece(p.doc_id, p.doc_tokens, p.start + whole, p.ids[whole:]))
    n = sum(len(p.ids) for p in parts) // room
    open_, cost = [[] for _ in range(n)], np.zeros(n)
    free, left = np.full(n, room), []
    for p in sorted(parts, key=lambda p: -len(p.ids)):
        while len(p.ids):
            fits = np.where(free >= len(p.ids), cost, np.inf)
            to = int(fits.argmin()) if n else 0
            if not n or fits[to] == np.inf:
                to = int(free.argmax()) if n else 0
                if not n or not free[to]:
                    left.append(p)
                    break
            size = min(len(p.ids), int(free[to]))
            open_[to].append(Piece(p.doc_id, p.doc_tokens, p.start, p.ids[:size]))
            free[to] -= size
            cost[to] += linear * size + quadratic * size * size
            p = Piece(p.doc_id, p.doc_tokens, p.start + size, p.ids[size:])
    return sequences + open_, left


def pack(docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with the sequence that holds it.

    Every text is encoded whole and closed by ``end_id``; NULL counts as empty. Columns: ``id_col``,
    ``start`` and ``length`` (in the document's ``doc_tokens`` tokens), ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``sequence_id``, ``offset`` (there) and, on request,
    ``ids``. All sequences hold ``room`` tokens, except one per input partition. Rows that repeat
    an id are packed each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting, tokens = encoder(tokenizer), [], 0
        sequence = TaskContext.get().partitionId() << 40

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal waiting, tokens, sequence
            made, waiting = fill_sequences(waiting, room)
            if last and waiting:
                made.append(waiting)
            tokens = sum(len(p.ids) for p in waiting)
            out = []
            for pieces in made:
                offset = 0
                for p in pieces:
                    out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens,
                                sequence, offset, *([p.ids] if with_ids else [])))
                    offset += len(p.ids)
                sequence += 1
            columns = zip(*out) if out else [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                              schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                waiting.append(Piece(doc_id.as_py(), len(ids), 0, ids))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    yield rows(last=False)
        yield rows(last=True)

    fields = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(id_col, pa.int64()), *((f, pa.int64()) for f in fields),
                        *([("ids", pa.list_(pa.int64()))] if with_ids else [])])
    kinds = f"`{id_col}` long, {PIECE}" + ", ids array<long>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(run, kinds)
