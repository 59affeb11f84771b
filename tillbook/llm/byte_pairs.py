"""Byte-level BPE of whole texts by a tree reduction, and back to bytes.

A text is cut into halves until the parts are short. Each part is encoded by itself, and neighbours are joined on the
way up: only a window around the cut is encoded again. It grows to both sides until it ends where the tokens outside
can't depend on the tokens inside, so the ids are those of the text encoded in one go, at a cost that hardly grows with
its length, even where it has no spaces.
"""

from __future__ import annotations

import base64
import unicodedata
from collections import deque
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabularies split a text before they merge bytes: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_BYTES = 1 << 11  # parts of at most this size are encoded in one go
LEAF_IDS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte sequences of a rank file, a base64 text and a rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _kind(char: str) -> str:
    """The class that the split pattern puts a character into: L, N, space or other."""
    if char.isspace() and not "\x1c" <= char <= "\x1f":  # these four are white space for Python only
        return "space"
    kind = unicodedata.category(char)[0]
    return kind if kind in "LN" else "other"


def _start(data: bytes, at: int) -> int:
    """The start of the character that holds the byte `at`."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


class BytePairs:
    """Encodes and decodes texts with a vocabulary of ranked byte sequences."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, leaf_bytes: int = LEAF_BYTES):
        import tiktoken

        self.whole = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self.ranks, self.leaf_bytes = ranks, max(leaf_bytes, 8)
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text.encode(), 0, len(text.encode()))

    def _encode(self, data: bytes, begin: int, end: int) -> np.ndarray:
        if end - begin <= self.leaf_bytes:
            return np.array(self.whole.encode_ordinary(data[begin:end].decode()), np.uint32)
        cut = _start(data, (begin + end) // 2)
        return self._join(data, begin, cut, end, self._encode(data, begin, cut), self._encode(data, cut, end))

    def _join(self, data: bytes, begin: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of data[begin:end] from those of its two parts."""
        lefts, rights = self._ends(data, begin, cut, left[::-1], -1), self._ends(data, cut, end, right, 1)
        (low, kept, inside), (high, dropped, inside_high) = next(lefts), next(rights)
        grown = [0, 0]  # a side that was not far enough doubles its steps
        while True:
            window = np.array(self.whole.encode_ordinary(data[low:high].decode()), np.uint32)
            before, after = left[: len(left) - kept], right[dropped:]
            if inside and not self._apart(before[-1], window[0]):
                grown[0] = 2 * grown[0] + 1
                low, kept, inside = deque(islice(lefts, grown[0]), maxlen=1).pop()
            elif inside_high and not self._apart(window[-1], after[0]):
                grown[1] = 2 * grown[1] + 1
                high, dropped, inside_high = deque(islice(rights, grown[1]), maxlen=1).pop()
            else:
                return np.concatenate([before, window, after])

    def _ends(self, data: bytes, begin: int, end: int, ids: np.ndarray, step: int) -> Iterator[tuple[int, int, bool]]:
        """Where a window can end in a part, from the cut outwards: the place, the part's tokens within the window,
        and whether the place is inside a piece, so that the tokens next to it have to be looked at."""
        at = end if step < 0 else begin
        for count, token in enumerate(ids.tolist()):
            if (where := self._border(data, begin, end, at)) is not None:
                yield at, count, where
            at += step * len(self.tokens[token])
        yield at, len(ids), False

    def _border(self, data: bytes, begin: int, end: int, at: int) -> bool | None:
        """Whether the split is the same on both sides of a place, whatever lies beyond the part data[begin:end].

        Between a visible character and white space every text is split (False). Inside a run of one class it is not
        split (True): three characters of the class before the place rule out that a contraction ends there, and two
        after it that the last white space of a run is split off.
        """
        if not begin < at < end or data[at] & 0xC0 == 0x80:
            return None
        before = [_kind(c) for c in data[max(begin, at - 12) : at].decode(errors="ignore")[-3:]]
        after = [_kind(c) for c in data[at : min(end, at + 8)].decode(errors="ignore")[:2]]
        if after[0] == "space" != before[-1]:
            return False
        return True if len(before) == 3 and len(after) == 2 and len({*before, *after}) == 1 else None

    def _apart(self, first: int, second: int) -> bool:
        """Whether two neighbouring tokens stay as they are. If all neighbours in a piece do, they are its encoding:
        the first merge across a border would also happen with the two tokens alone."""
        parts = [bytes([b]) for b in self.tokens[int(first)] + self.tokens[int(second)]]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [self.tokens[int(first)], self.tokens[int(second)]]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a text: those of both halves of its ids."""
        if len(ids) <= LEAF_IDS:
            return self.whole.decode_bytes(ids.tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


_open: dict[str, BytePairs] = {}


def _byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a rank file, read once per worker."""
    if path not in _open:
        _open[path] = BytePairs(read_ranks(path))
    return _open[path]


def encoder(path: str) -> Callable[[Column | str], Column]:
    """A function that gives the token ids of a text column by the rank file at `path`.

    Null and empty texts have no ids. Texts are encoded whole, whatever their length, each by the task that holds its row.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(texts: pa.Array) -> pa.Array:
        found = [_byte_pairs(path).encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)))

    return encode.asNondeterministic()  # else Spark encodes a text again for every use of its ids


def decoder(path: str) -> Callable[[Column | str], Column]:
    """A function that gives the bytes of a column of token ids; null has none."""

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([_byte_pairs(path).decode(row.values.to_numpy()) if row.is_valid else b"" for row in ids], pa.binary())

    return decode
