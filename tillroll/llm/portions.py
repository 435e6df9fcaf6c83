"""Batches of texts cut into portions of bounded size, so that memory follows the longest text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``size`` bytes; an empty array is one slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts) or at == 0:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(at, to - at)
        at = to
