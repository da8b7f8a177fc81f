"""Vectorised word hashing over Arrow string batches.

Texts of a batch are handled as one byte array; words are runs of bytes that a
256-entry table does not mark as separators. Each word gets a 64-bit hash, so a
batch costs a few numpy passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that nearby inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``max_bytes``; one longer text stays whole."""
    for batch in batches:
        start, held = 0, 0
        lengths = np.diff(byte_array(batch.column(text))[1])
        for i, n in enumerate(lengths.tolist()):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def byte_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and each text's start in them (one more entry for the end)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(starts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.empty(0, np.uint8)
    return flat, starts - starts[0]


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Value of each byte in a word hash: 0 for separators, equal for A-Z and a-z if ``lower``."""
    table = _BYTE_VALUES.copy()
    if lower:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                cuts: np.ndarray | None = None,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of each word, and for each text the number of words before it.

    ``cuts`` marks bytes where a new word starts even without a separator before
    them. With ``prefixes``, the hashes become a table with further columns: one
    for the first so many bytes of the word each.
    """
    values = table[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if cuts is not None:
        first |= cuts & inside
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    before = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.empty((0, len(prefixes) + 1) if prefixes else 0, np.uint64), starts, before
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = _powers(int(spans.max()))
    terms = values[starts[0]:] * powers[place]
    whole = mix(np.add.reduceat(terms, starts - starts[0]))
    if not prefixes:
        return whole, starts, before
    heads = [mix(np.add.reduceat(np.where(place < n, terms, np.uint64(0)), starts - starts[0]) + np.uint64(n))
             for n in prefixes]
    return np.column_stack([whole, *heads]), starts, before
