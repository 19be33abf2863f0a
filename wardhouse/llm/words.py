"""Texts as arrays of word hashes, for work on all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, which separates words.
SPACES = b" \t\n\x0b\x0c\r"
#: Text handled at once inside a task; a single longer text is handled whole.
SLICE_BYTES = 2 << 20
#: Odd multipliers that spread hashes over 64 bits.
SPREAD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs whose ``column`` holds about ``limit`` bytes, one row at least."""
    values = batch.column(column)
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = pc.multiply(pc.fill_null(pc.list_value_length(values), 0), 4)
    else:
        sizes = pc.fill_null(pc.binary_length(values), 0)
    run = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h ^= h >> np.uint64(29)
    h *= SPREAD
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array, separators: bytes = SPACES, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin (one entry more than texts).

    Null texts have no words.  ``fold_case`` treats ASCII capitals as small letters.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.zeros(size + 8, np.uint8)
    data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letter = np.ones(256, bool)
    letter[list(separators)] = False
    inside = letter[data[:size]]
    if fold_case:
        small = np.arange(256, dtype=np.uint8)
        small[65:91] += 32
        data = small[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, length = np.flatnonzero(first), np.flatnonzero(last) + 1
    length -= start
    rows = np.searchsorted(start, offsets)

    eights = np.ndarray((size + 1,), "<u8", data, strides=(1,))  # the 8 bytes from each position on
    keep = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
    h = mixed((eights[start] & keep[np.minimum(length, 8)]) + length.astype(np.uint64) * SPREAD)
    longer = np.flatnonzero(length > 8)
    done = 8
    while len(longer):
        h[longer] = mixed(h[longer] ^ (eights[start[longer] + done] & keep[np.minimum(length[longer] - done, 8)]))
        done += 8
        longer = longer[length[longer] > done]
    return h, rows
