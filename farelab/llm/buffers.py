"""Text columns as numpy byte buffers, for functions that work on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of ``texts`` and where each text starts (one entry more than texts).

    Null texts count as empty.
    """
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    starts = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[starts[0] : starts[-1]], starts - starts[0]


def spans(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts (first, one past the last) of about ``size`` bytes; a longer text is a run alone."""
    first, count = 0, len(starts) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, min(last, count)
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (in place), so that any part of a value can serve as its hash."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
