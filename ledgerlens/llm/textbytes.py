"""Numpy views of Arrow text columns: words and rolling hashes without Python strings.

A string column arrives as one byte buffer with row offsets. Words are found
on the bytes, and the hash of any stretch of bytes or words comes from two
entries of a running sum, so the cost per byte does not depend on the number
or length of the stretches asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; numpy temporaries take some 30 times as much.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string array into (bytes, row offsets) of about ``max_bytes`` each.

    Rows are never split, so one longer text makes a larger slice. NULL texts
    are empty rows.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, rows: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of word bytes, and each row's first word index.

    ``is_word`` has one entry per byte value. The last result has one entry
    more than there are rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = rows[(rows > 0) & (rows < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, rows)


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span, equal for equal stretches."""
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(inverse, len(values) + 1)[starts])


def byte_codes(lower_ascii: bool) -> np.ndarray:
    """One well-spread 64-bit code per byte value; A-Z share those of a-z if asked."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower_ascii:
        codes[65:91] = codes[97:123]
    return codes
