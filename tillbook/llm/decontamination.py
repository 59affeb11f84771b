"""Find benchmark items in documents by SimHash windows and exact shingle similarity.

Every run of words about as long as an item gets a 64-bit SimHash. A fingerprint within `RADIUS` bits of
an item's differs by at most one bit in one of its four 16-bit blocks, so looking each block up in a table of
the items' blocks (and their one-bit neighbours) misses none of them. What remains is compared with the item by
the exact weighted similarity of five-word shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.words import SHINGLE_WORDS, shingle_hashes, word_hashes

RADIUS = 7  # four blocks: if all differed by two bits or more, the distance would be eight
SIMILARITY = 0.8
WINDOWS = [5, 6, 8, 10, 13, 16, 20, 25, 31, 39, 49, 61, 76, 95, 119, 149, 186, 232]  # under 256: counts fit a byte
ITEMS_AT_ONCE = 500  # items that are compared in one expression, and sent to the executors together
_BLOCK_WORDS = 1 << 15
_LEAK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType()), T.StructField("word", T.LongType())])


@dataclass
class _Class:
    """Items searched with windows of one length."""

    window: int
    prints: np.ndarray  # SimHashes of the items' first and last windows
    items: np.ndarray  # the item of each
    skips: np.ndarray  # words of the item before that window
    tables: np.ndarray  # for each 16-bit block, the values within one bit of an item's


def _counters(words: np.ndarray) -> np.ndarray:
    """Running totals of each hash bit: eight counters of a byte in each of eight numbers.

    Totals wrap around, but their differences over fewer than 256 words are exact.
    """
    bits = np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    totals = np.zeros((len(words) + 1, 8), np.uint64)
    np.cumsum(bits, axis=0, out=totals[1:])
    return totals


def _simhashes(totals: np.ndarray, window: int) -> np.ndarray:
    """The SimHash of every run of `window` words: the bits that most of them have."""
    counts = (totals[window:] - totals[:-window]).view(np.uint8)
    return np.packbits(counts > window // 2).view(np.uint64)


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, item_ids: list[int], texts: list[str], threshold: float = SIMILARITY):
        words, rows = word_hashes(pa.array(texts, pa.string()))
        self.ids = item_ids
        self.words = [words[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
        self.shingles = [self._counts(w) for w in self.words]
        grouped: dict[int, list[tuple[int, int, int]]] = {}
        for item, own in enumerate(self.words):
            if len(own) >= SHINGLE_WORDS:
                # A passage can lack so many words at one end; the shorter window at the other end is then whole.
                cut = int((1 - threshold) * (len(own) - SHINGLE_WORDS + 1) + 1e-9)
                for window in {max(w for w in WINDOWS if w <= most) for most in (len(own), len(own) - cut)}:
                    prints = _simhashes(_counters(own), window)
                    for skip in {0, len(own) - window}:
                        grouped.setdefault(window, []).append((int(prints[skip]), item, skip))
        self.classes = []
        for window, found in sorted(grouped.items()):
            prints = np.array([p for p, _, _ in found], np.uint64)
            tables = np.zeros((4, 1 << 16), bool)
            for block in range(4):
                values = prints.view(np.uint16).reshape(-1, 4)[:, block].astype(np.int64)
                tables[block, values] = True
                for bit in range(16):
                    tables[block, values ^ (1 << bit)] = True
            self.classes.append(_Class(window, prints, np.array([i for _, i, _ in found]), np.array([s for _, _, s in found]), tables))

    @staticmethod
    def _counts(words: np.ndarray) -> dict[int, int]:
        shingles, _ = shingle_hashes(words, np.array([0, len(words)]))
        return dict(zip(*(x.tolist() for x in np.unique(shingles, return_counts=True)), strict=True))

    def _near(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items that may begin at a word, by their SimHash: item number and word number."""
        totals = _counters(words)
        for group in self.classes:
            if len(words) < group.window:
                continue
            prints = _simhashes(totals, group.window)
            blocks = prints.view(np.uint16).reshape(-1, 4)
            hit = group.tables[0][blocks[:, 0]]
            for block in range(1, 4):
                hit |= group.tables[block][blocks[:, block]]
            at = np.flatnonzero(hit)
            for part in range(0, len(at), 4096):
                here = at[part : part + 4096]
                close = np.bitwise_count(prints[here, None] ^ group.prints) <= RADIUS
                where, which = np.nonzero(close)
                yield from zip(group.items[which].tolist(), (here[where] - group.skips[which]).tolist(), strict=True)

    def similarity(self, item: int, shingles: list[int]) -> float:
        """Weighted Jaccard similarity of an item's shingles with those of a passage."""
        own = self.shingles[item]
        total = len(self.words[item]) - SHINGLE_WORDS + 1 + len(shingles)
        shared = sum(h in own for h in shingles)
        if 2 * shared >= total - shared:  # this many shared shingles can be too many, never too few
            shared = sum(min(n, own.get(h, 0)) for h, n in Counter(shingles).items())
        return shared / (total - shared)

    def search(self, texts: pa.Array, threshold: float) -> list[list[dict]]:
        """For each text, the items in it with their best similarity and the word where that passage starts."""
        words, rows = word_hashes(texts)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        longest = max((len(w) for w in self.words), default=0)
        seen = set()
        for begin in range(0, len(words), _BLOCK_WORDS):
            part = words[begin : begin + _BLOCK_WORDS + longest - 1]
            shingles = None
            for item, start in self._near(part):
                start += begin
                middle = min(max(start + len(self.words[item]) // 2, 0), len(words) - 1)
                row = int(np.searchsorted(rows, middle, "right")) - 1
                start = max(start, int(rows[row]))
                if (item, start) in seen:
                    continue
                seen.add((item, start))
                if shingles is None:  # of all runs of words near this block, by their first word
                    since = max(begin - longest, 0)
                    near = words[since : begin + len(part) + 2 * longest]
                    shingles = shingle_hashes(near, np.array([0, len(near)]))[0]
                end = min(start + len(self.words[item]), int(rows[row + 1])) - SHINGLE_WORDS + 1
                found = self.similarity(item, shingles[start - since : max(end, start) - since].tolist())
                if found >= threshold and found > best.get((row, item), (0.0, 0))[0]:
                    best[row, item] = (found, int(start - rows[row]))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for (row, item), (found, word) in sorted(best.items()):
            out[row].append({"item_id": self.ids[item], "similarity": found, "word": word})
        return out


def leaks(benchmark: DataFrame, threshold: float = SIMILARITY, at_once: int = ITEMS_AT_ONCE) -> Column:
    """The benchmark items that the column `text` holds, as an array of (item_id, similarity, word).

    `benchmark` has item_id and text. It is read in blocks of `at_once` items, each sent to the executors by
    itself, and all blocks are looked for in one pass over the documents. Items of fewer than five words have no
    shingle and are not looked for; null texts count as empty; equal items are all reported.
    """
    spark = benchmark.sparkSession
    found, block = [], []

    def search(items: list) -> Column:
        shared = spark.sparkContext.broadcast(Items([r.item_id for r in items], [r.text or "" for r in items], threshold))

        @F.arrow_udf(T.ArrayType(_LEAK))
        def within(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.search(texts, threshold), pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("word", pa.int64())])))

        return within("text")

    for item in benchmark.select("item_id", "text").toLocalIterator():
        block.append(item)
        if len(block) == at_once:
            found.append(search(block))
            block = []
    if block or not found:
        found.append(search(block))
    return F.concat(*found) if len(found) > 1 else found[0]


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """A row for each document and benchmark item that it holds: doc_id, item_id, similarity and word."""
    return documents.select("doc_id", F.inline(leaks(benchmark, threshold)))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Keep the documents that hold no benchmark item, whole and with all columns."""
    return documents.where(F.size(leaks(benchmark, threshold)) == 0)
