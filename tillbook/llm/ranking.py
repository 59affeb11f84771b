"""Ranked lexical search: the best documents for each query text, by weighted terms.

A term counts more the fewer documents hold it, and the more often it occurs in a document for the document's length.
Every task indexes the documents of its partition in shards: a list per term, sorted by what the term adds to a score.
The lists of a query are read in step from the top (the "no random access" algorithm), while each document has a lower
bound, from the entries read, and an upper bound, with the next entry of each list that it has not been seen in.
Reading goes on until no other document can reach the best ones or tie with them and their scores are final.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.graph import saved

BLOCK_TERMS = 1_000_000  # query terms that are sent to all tasks at once
SHARD_TERMS = 1 << 22  # terms of documents that a task indexes at a time
COUNTED_TERMS = 1_000_000  # different terms that a task counts before it passes them on
FIRST_READ = 64  # entries of each list that are read at first; doubles with every step
MERGED = 256  # groups of tasks whose results are merged before all are
SATURATION, LENGTH_PERCENT = 12, 25  # of tf, in tenths; and how much a document's length counts

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_TERM_IN_SQL = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _terms(text: pa.Scalar) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are put in lower case."""
    return _TERM.findall(text.as_buffer().to_pybytes().lower()) if text.is_valid else []


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term; under the empty term, how many have any, and all their terms."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64()), pa.array([total if not t else 0 for t in held], pa.int64())], ["term", "df", "terms"])

    held: Counter[bytes] = Counter()
    total = 0
    for part in parts:
        for text in part.column(0):
            terms = _terms(text)
            if terms:
                held.update(set(terms))
                held[b""] += 1
                total += len(terms)
            if len(held) >= COUNTED_TERMS:
                yield batch()
                held, total = Counter(), 0
    if held:
        yield batch()


def term_weights(documents: DataFrame, queries: DataFrame) -> tuple[DataFrame, int, int]:
    """The weight of each term in each query, the number of documents that have terms, and of all their terms.

    Returns item_id, term and gain: floor(1000 ln((2 N + 2) / (2 df + 1))) times the term's occurrences in the query.
    """
    counts = saved(documents.select("text").mapInArrow(_count, "term binary, df long, terms long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("terms").alias("terms")), "ranking")
    whole = counts.where(F.length("term") == 0).first()
    n_documents, n_terms = (whole.df, whole.terms) if whole else (0, 0)
    lowered = F.translate("text", _UPPER, _LOWER)
    asked = queries.select("item_id", "text").distinct().select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(_TERM_IN_SQL), F.lit(0))).alias("word"))
    asked = asked.groupBy("item_id", F.encode("word", "UTF-8").alias("term")).agg(F.count("*").alias("times"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(counts, "term").select("item_id", "term", (weight * F.col("times")).alias("gain"))
    return weighted.where("gain > 0"), n_documents, n_terms


def best(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the k best, ties included, and their final scores.

    `lists` has documents (numbers below `size`) and their gains, the largest first. A document is in a list once.
    """
    lower = np.zeros(size, np.int64)
    read, depth = 0, first_read
    while True:
        unread, known = 0, np.zeros(size, np.int64)
        for documents, gains in lists:
            lower[documents[read:depth]] += gains[read:depth]
            if depth < len(documents):
                unread += int(gains[depth])
                known[documents[:depth]] += gains[depth]
        found = np.flatnonzero(lower)
        least = int(np.partition(lower[found], -k)[-k]) if len(found) > k else 1
        gap = unread - known[found]  # what the lists in which a document has not been seen can still add
        able = lower[found] + gap >= least
        if unread < least and not gap[able].any():
            return found[able], lower[found[able]]
        read, depth = depth, 2 * depth
        lists = [entries for entries in lists if len(entries[0]) > read]


class _Shard:
    """Documents of one task that are searched together."""

    def __init__(self, places: dict[bytes, int], n_documents: int, n_terms: int):
        self.places, self.n_documents, self.n_terms = places, n_documents, n_terms
        self.ids: list[int | None] = []
        self.lengths: list[int] = []  # what a document's length does to its scores
        self.entries: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, terms: list[bytes]) -> None:
        found = np.fromiter(map(self.places.get, terms, repeat(-1)), np.int64, len(terms))
        self.entries.append(found[found >= 0] << 32 | len(self.ids))
        self.ids.append(doc_id)
        self.lengths.append(100 - LENGTH_PERCENT + LENGTH_PERCENT * len(terms) * self.n_documents // self.n_terms)
        self.size += len(terms)

    def search(self, queries: list[tuple[int, list[tuple[int, int]]]], k: int) -> Iterator[tuple[int, int | None, int]]:
        """The k best documents of each query, and more if they tie."""
        entries, tf = np.unique(np.concatenate([np.zeros(0, np.int64), *self.entries]), return_counts=True)
        documents = entries & 0xFFFFFFFF
        part = 1_000_000_000 * tf // (1000 * tf + SATURATION * np.array(self.lengths, np.int64)[documents])
        order = np.lexsort((-part, entries >> 32))
        documents, part = documents[order], part[order]
        ends = np.searchsorted(entries >> 32, np.arange(len(self.places) + 1))
        ids = np.array([np.iinfo(np.int64).max if i is None else i for i in self.ids], np.int64)
        for item_id, terms in queries:
            lists = [(documents[ends[t] : ends[t + 1]], part[ends[t] : ends[t + 1]] * gain) for t, gain in terms if ends[t] < ends[t + 1]]
            if lists:
                found, scores = best(lists, len(self.ids), k)
                for at in np.lexsort((ids[found], -scores))[:k]:
                    yield item_id, self.ids[found[at]], int(scores[at])


def _search_block(documents: DataFrame, weights: DataFrame, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of each shard for some queries."""
    places: dict[bytes, int] = {}
    queries: dict[int, list[tuple[int, int]]] = {}
    for row in weights.collect():
        queries.setdefault(row.item_id, []).append((places.setdefault(bytes(row.term), len(places)), row.gain))
    shared = documents.sparkSession.sparkContext.broadcast((places, list(queries.items())))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, queries = shared.value
        group = TaskContext.get().partitionId() % MERGED
        shard = _Shard(places, n_documents, n_terms)

        def batch() -> pa.RecordBatch:
            rows = list(shard.search(queries, k))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*columns, [group] * len(rows))], ["item_id", "doc_id", "score", "group"])

        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                if terms := _terms(text):
                    shard.add(doc_id, terms)
                if shard.size >= SHARD_TERMS:
                    yield batch()
                    shard = _Shard(places, n_documents, n_terms)
        if shard.size:
            yield batch()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item_id long, doc_id long, score long, group long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The k documents with the highest scores above 0 for each query (item_id, text): item_id, rank, doc_id, score.

    Equal scores are ranked by doc_id, null last. Rows of `documents` that repeat an id are documents of their own; query
    rows that share an id are one query with the terms of all their different texts. Null and empty texts have no terms:
    such queries find nothing, and such documents are not found. Other columns don't matter.

    Queries go to all tasks in blocks of about `block_terms` terms; each block takes another pass over the documents.
    """
    weights, n_documents, n_terms = term_weights(documents, queries)
    weights = saved(weights.withColumn("item_id", F.col("item_id").cast("long")), "ranking")
    blocks = max(1, -(-weights.count() // block_terms))
    parts = [weights.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b) for b in range(blocks)]
    found = reduce(DataFrame.union, [_search_block(documents, part, n_documents, n_terms, k) for part in parts])
    for keys in (["item_id", "group"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
