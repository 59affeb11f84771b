"""Pack tokenised documents into training sequences by harmonic classes.

A document is cut into pieces whose lengths are the capacity over a power of two: as many full
sequences as it fills, then at most one piece of each smaller class. A class of pieces of
capacity / 2**k closes a sequence after exactly 2**k pieces, so closed sequences hold no padding and
no worker needs to know what the others pack. What remains open at the end of a partition (fewer than
2**k pieces per class) is laid out in descending order, which fills whole sequences again and leaves
at most one sequence of each power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillbook.llm.tokens import word_tokenizer

CAPACITY = 4096
END_OF_TEXT = 2
SCHEMA = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"
_ROWS = 20_000  # pieces handed back to Spark at a time


class _Bins:
    """Sequences of one partition: gives each piece a sequence and an offset as soon as its bin closes."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.open: dict[int, list] = {}

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        pieces = self.open.setdefault(length, [])
        pieces.append(piece)
        if len(pieces) * length == self.capacity:
            yield from self._close([(length, p) for p in self.open.pop(length)])

    def rest(self) -> Iterator[tuple]:
        """Lay out the pieces of open bins, longest first; every sequence is full or a power of two."""
        left = [(length, p) for length in sorted(self.open, reverse=True) for p in self.open[length]]
        remaining = sum(length for length, _ in left)
        while left:
            room, taken = min(self.capacity, 1 << remaining.bit_length() - 1), 0
            count = 0
            while taken < room:
                taken += left[count][0]
                count += 1
            yield from self._close(left[:count])
            left, remaining = left[count:], remaining - taken

    def _close(self, pieces: list[tuple[int, tuple]]) -> Iterator[tuple]:
        offset = 0
        for length, piece in pieces:
            yield (*piece, self.next, offset)
            offset += length
        self.next += 1


def cut(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: full sequences first, then the powers of two of the rest."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most `capacity` tokens.

    Returns a row per piece: the document, where the piece starts in it, its token ids, the
    document's number of tokens, and its sequence and offset there. `end` closes every document, so
    null and empty texts give one piece of one token. Repeated rows are packed as often as they
    occur. `capacity` is a power of two. There is no shuffle: each partition fills its own sequences,
    numbered from the partition's number times 2**33.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")

    def batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        held: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*held, strict=True))
            flat = np.concatenate(columns[2]).astype(np.int32)
            ends = np.cumsum([0, *map(len, columns[2])], dtype=np.int32)
            columns[2] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for row in rows:
            held.append(row)
            size += len(row[2])
            if len(held) >= _ROWS or size >= 1 << 21:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = word_tokenizer(tokenizer)
        bins = _Bins(capacity, TaskContext.get().partitionId() << 33)
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end))
                start = 0
                for length in cut(len(ids), capacity):
                    # A copy: a view would keep the whole document in memory while its bin is open.
                    yield from bins.add(length, (doc_id, start, ids[start : start + length].copy(), len(ids)))
                    start += length
        yield from bins.rest()

    return documents.select("doc_id", "text").mapInArrow(lambda parts: batches(pieces(parts)), SCHEMA)
