"""Arrow string columns as one run of UTF-8 bytes with offsets, and back, without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, so the arrays of a task stay small.
BLOCK_BYTES = 4_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, start of each text and the end of the last).  Null counts as ''."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[starts[0]:starts[-1]], starts - starts[0]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of texts of about ``limit`` bytes; a longer text is its own block."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        after = max(int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1, first + 1)
        low, high = offsets[first], offsets[after]
        yield slice(first, after), data[low:high], offsets[first:after + 1] - low
        first = after
