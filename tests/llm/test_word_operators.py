"""Byte pairs, ranked search and spelling variants against plain versions, over small invented texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillbook.llm import ranking, spelling
from tillbook.llm.byte_pairs import SPLIT, BytePairs, decoder, encoder, read_ranks

RANKS = "byte_bpe_multi_50k.tiktoken"
DOCUMENTS = "doc_id long, text string, term string, n long, score long"  # the last three clash with names used inside


def ranks_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def plain_encoding():
    import tiktoken

    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_file()), special_tokens={})


@pytest.mark.parametrize("leaf_bytes", [8, 24])
def test_halves_join_to_the_ids_of_the_whole_text(plain_encoding, leaf_bytes):
    pairs = BytePairs(read_ranks(ranks_file()), leaf_bytes=leaf_bytes)
    rng = random.Random(leaf_bytes)
    signs = ["a", "b", "'", "s", "l", "r", "e", " ", "  ", "\n", "\t", "é", "世", "界", "7", "²", "!", "。", "　", "\x1c", "\xa0", "😀", "'ll", "the", "ing"]
    for _ in range(3000):
        some = rng.sample(signs, rng.choice([1, 3, len(signs)]))
        text = "".join(rng.choice(some) for _ in range(rng.randint(0, 120)))
        ids = pairs.encode(text)
        assert ids.tolist() == plain_encoding.encode_ordinary(text), text
        assert pairs.decode(ids) == text.encode()


def test_byte_pairs_of_a_column(spark, plain_encoding):
    texts = [None, "", "One two", "One two", "x" * 300_000, "word " * 60_000, " " * 200_000 + "end", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], DOCUMENTS)
    found = docs.withColumn("ids", encoder(ranks_file())("text")).withColumn("bytes", decoder(ranks_file())("ids")).collect()
    for row in found:
        assert row.ids == plain_encoding.encode_ordinary(row.text or "") and bytes(row.bytes) == (row.text or "").encode()
    assert docs.limit(0).select(encoder(ranks_file())("text")).collect() == []


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs: list[tuple], queries: dict[int, list[str]], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item, asked in queries.items():
        weights = [(t, math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))) for t in asked if df[t]]
        scores = []
        for i, c in counts:
            length = 75 + 25 * c.total() * len(counts) // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t, w in weights), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


def test_ranking_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    known = ["É", "naïve", "世界", "x9", "The", "the"] + ["w%d" % i for i in range(60)]
    some = lambda n: " ".join(rng.choices(known, weights=[1 / (i + 1) for i in range(len(known))], k=n))  # noise with frequent and rare words
    docs = [(i, some(rng.randint(1, 80))) for i in range(400)]
    docs += [(1000 + i, "the same rare text w59") for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, some(50_000))]
    queries = {i: some(rng.randint(1, 12)) for i in range(20)} | {50: "w59 w59 rare", 51: None, 52: "", 53: "unknown", 54: some(3000)}
    items = spark.createDataFrame([*queries.items(), (50, "w59 w59 rare")], "item_id long, text string")
    frame = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in docs], DOCUMENTS).repartition(5)
    want = ranked(docs, {i: terms(t) for i, t in queries.items()}, 20)
    monkeypatch.setattr(ranking, "SHARD_TERMS", 3000)
    for block_terms in (ranking.BLOCK_TERMS, 200):
        assert sorted(map(tuple, ranking.rank_documents(frame, items, 20, block_terms).collect())) == want
    assert ranking.rank_documents(frame.limit(0), items).collect() == []
    assert ranking.rank_documents(frame, items.limit(0)).collect() == []


def test_reading_stops_early_only_when_scores_are_final():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size, lists, scores = 60, [], np.zeros(60, np.int64)
        for _ in range(rng.integers(1, 6)):
            held = rng.permutation(size)[: rng.integers(1, size)]
            gains = np.sort(rng.integers(1, 9, len(held)))[::-1]
            scores[held] += gains
            lists.append((held, gains))
        found, got = ranking.best(lists, size, 5, first_read=1)
        assert (scores[found] == got).all()
        least = np.sort(scores)[-5]
        assert set(np.flatnonzero((scores >= least) & (scores > 0))) <= set(found.tolist())


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("state_words", [spelling.STATE_WORDS, 6])
def test_spelling_variants_match_brute_force(spark, state_words):
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))): rng.randint(1, 60) for _ in range(500)}
    words |= {"x" * 3000: 9, "x" * 3001: 40, "x" * 1500 + "y" + "x" * 1500: 90}
    rows = [(w, n, "x", 1) for w, n in words.items()] + [(None, 5, "x", 1)]
    frame = spark.createDataFrame(rows, "word string, n long, form string, size int")
    others = {w: [v for v in words if near(v, w)] for w in words}
    forms = {w: min(o, key=lambda v: (-words[v], v)) for w, o in others.items() if o}
    forms = {w: f for w, f in forms.items() if words[f] >= 2 * words[w]}
    want = []
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        want.append((w, forms.get(w), root, n, len(others[w]), words.get(forms.get(w))))
    got = spelling.spelling_variants(frame, state_words=state_words).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    texts = ["Hello, HELLO hellÉ", "hello world-world", None, "", "WORLD naïve Naïve naÏve", "x" * 100_000]
    frame = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], DOCUMENTS)
    assert sorted(map(tuple, spelling.vocabulary(frame, 5, 2).collect())) == [("hello", 3), ("naïve", 2), ("world", 3)]
    assert spelling.spelling_variants(spelling.vocabulary(frame.limit(0))).collect() == []
