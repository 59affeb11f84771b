"""Words and word shingles of whole text columns, hashed with NumPy over Arrow buffers.

A word is a run of letters and digits in lower case; every character outside ASCII counts as a
letter. Hashes are 64-bit and depend on the text alone, so they agree between executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # text hashed at a time; bounds the memory of a task, whatever a text's length
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # any odd number: it has an inverse modulo 2**64
_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _tables:
        _tables["up"] = _powers(_BASE, BLOCK_BYTES + 1)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)
    return _tables["up"], _tables["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a string column.

    Returns the hashes of all words in order, and for each row the index of its first word, with
    the total at the end. Nulls and texts without words have none.
    """
    raw, rows = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    up, down = _power_tables()
    hashes, begins = [], []
    at = 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        inside = _IS_WORD[raw[at:end]]
        if end < len(raw):  # end the block where a word ends, unless it is one endless word
            breaks = np.flatnonzero(~inside[-4096:])
            if len(breaks):
                end -= min(4096, len(inside)) - 1 - int(breaks[-1])
                inside = inside[: end - at]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        new_row = rows[np.searchsorted(rows, at) : np.searchsorted(rows, end)] - at
        first[new_row] |= inside[new_row]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(end - at + 1, dtype=np.uint64)
        np.cumsum(raw[at:end] * up[: end - at], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[start]) * down[start]))
        begins.append(start + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words inside a row; a shorter row is one shingle of all its words.

    Takes and returns hashes with row offsets, as `word_hashes` gives them.
    """
    factors = _powers(_BASE, size + 1)[1:]
    counts = np.diff(rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    # The i-th shingle overall starts at its row's first word plus its place in the row.
    start = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    short = np.repeat(counts, n) < size
    for i in range(size):
        part = padded[start + i] * factors[i]
        if short.any():
            part[short & (i >= np.repeat(counts, n))] = 0
        total += part
    return mix(total), offsets


def row_blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string column into runs of rows of about `most_bytes` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = np.cumsum(sizes) // most_bytes
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(sizes)]]) if len(sizes) else [0]
    yield from zip(cuts[:-1], cuts[1:], strict=True)
