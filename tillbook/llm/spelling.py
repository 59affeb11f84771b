"""Spelling variants: words of a corpus that are one edit apart, grouped under their most frequent form.

The vocabulary is read as a finite-state acceptor, composed with a transducer that makes one edit, and with the acceptor
again; what the composition accepts are the pairs of near words. It is cut by initial states: words of (almost) equal
length that agree outside a stretch of letters lead to one state, and only the stretch is left to read. Each near pair
agrees outside the stretch that holds its first difference, so it is found there, once. States with too many words are
cut again, into shorter stretches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.graph import saved

_WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_CHARS, LEAST_COUNT = 5, 3
OUTWEIGHS = 2  # how many times as frequent the form of a word must be
COUNTED_WORDS = 500_000  # different words that a task counts before it passes them on
STATE_WORDS = 20_000  # words of an initial state that one task composes at a time
_KEY = ["size", "low", "high", "before", "after"]


def words_of(text: pa.Scalar) -> list[str]:
    """The words of a text; only A-Z are put in lower case, and null has none."""
    return _WORD.findall(text.as_buffer().to_pybytes().lower().decode()) if text.is_valid else []


def vocabulary(documents: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts that are long and frequent enough, and how often they occur: word, n."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def batch() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= least_chars]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])

        for part in parts:
            for text in part.column(0):
                held.update(words_of(text))
                if len(held) >= COUNTED_WORDS:
                    yield batch()
                    held.clear()
        yield batch()

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


_END: tuple[int, dict] = (1, {})


class Acceptor:
    """The smallest automaton that reads a sorted list of different words. A word's number is its place in the list.

    A state has the number of words that can be read from it, and for each letter the next state and how many of those
    words come before the letter's. Acceptors that share `known` states have the same state for the same words.
    """

    def __init__(self, words: list[str], known: dict[tuple, tuple[int, dict]]):
        self.known = known
        path: list[tuple[list, list]] = [([], [])]  # letters and states of each open state; an end has the letter ""
        last = ""
        for word in words:
            shared = len(commonprefix([last, word]))
            self._close(path, shared)
            for letter in word[shared:]:
                path[-1][0].append(letter)
                path.append(([], []))
            path[-1][0].append("")
            path[-1][1].append(_END)
            last = word
        self._close(path, 0)
        self.start = self._state(*path.pop())

    def _close(self, path: list[tuple[list, list]], depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1].append(state)

    def _state(self, letters: list[str], states: list[tuple[int, dict]]) -> tuple[int, dict]:
        key = (*letters, *map(id, states))
        if key not in self.known:
            arcs, count = {}, 0
            for letter, state in zip(letters, states, strict=True):
                arcs[letter] = (state if letter else None, count)
                count += state[0]
            self.known[key] = (count, arcs)
        return self.known[key]


def _same_rest(x: tuple[int, dict], y: tuple[int, dict], i: int, j: int) -> Iterator[tuple[int, int]]:
    """Numbers of the words that go on alike from two states; i and j are those of the first words there."""
    todo = [(x, y, i, j)]
    while todo:
        x, y, i, j = todo.pop()
        if x is y:
            count = 1 if x is None else x[0]
            yield from zip(range(i, i + count), range(j, j + count), strict=True)
        else:
            todo += [(state, y[1][c][0], i + skip, j + y[1][c][1]) for c, (state, skip) in x[1].items() if c in y[1]]


def near_words(short: list[str], long: list[str], at_end: bool) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of words, by number, that one edit turns into each other.

    `short` are different words of one length and `long` of one letter more, both sorted. Returns the pairs within `short` with one letter
    replaced, and pairs of a short and a long word with one inserted, behind the short word only if `at_end`.
    """
    known: dict[tuple, tuple[int, dict]] = {}
    first, second = Acceptor(short, known).start, Acceptor(long, known).start
    replaced, inserted = [], []
    todo = [(first, 0)]
    while todo:  # the edit hasn't happened yet, so both sides are in one state
        state, i = todo.pop()
        arcs = list(state[1].items())
        for at, (_, (x, skip)) in enumerate(arcs):
            if x is not None:
                todo.append((x, i + skip))
                for _, (y, other) in arcs[at + 1 :]:
                    replaced += _same_rest(x, y, i + skip, i + other)
    both = [(first, second, 0, 0)]
    while both:
        x, y, i, j = both.pop()
        for letter, (after, skip) in y[1].items():
            if letter in x[1] and after is not None and x[1][letter][0] is not None:
                both.append((x[1][letter][0], after, i + x[1][letter][1], j + skip))
            if after is not None:
                for c, (rest, ahead) in after[1].items():  # an inserted letter differs from the next: each pair comes once
                    if c != letter and c in x[1] and (c or at_end):
                        inserted += _same_rest(x[1][c][0], rest, i + x[1][c][1], j + skip + ahead)
    return replaced, inserted


def _compose(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each initial state, how many near words it has there, and the most frequent one."""
    names = ["word", "n_near", "form_n", "form"]
    for part in parts:
        found: list[tuple[str, int, int, str]] = []
        for size, low, high, words, counts in zip(*(part.column(c).to_pylist() for c in ("size", "low", "high", "words", "counts")), strict=True):
            frequent = dict(zip(words, counts, strict=True))
            sides = [sorted((w[low : len(w) - size + high], w) for w in words if len(w) == length) for length in (size, size + 1)]
            short, long = ([w for _, w in side] for side in sides)
            replaced, inserted = near_words(*([middle for middle, _ in side] for side in sides), high == size)
            near: dict[str, list[str]] = {}
            for a, b in [(short[i], short[j]) for i, j in replaced] + [(short[i], long[j]) for i, j in inserted]:
                near.setdefault(a, []).append(b)
                near.setdefault(b, []).append(a)
            for word, others in near.items():
                form = min(others, key=lambda w: (-frequent[w], w))
                found.append((word, len(others), frequent[form], form))
        columns = list(zip(*found, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], names)


def _stretches(words: DataFrame, bounds: Column) -> DataFrame:
    """A row for each word and stretch (low, high), with the letters before and after it."""
    cut = words.select("word", "n", "size", F.inline(bounds))
    rest = F.col("size") - F.col("high")
    return cut.withColumn("before", F.left("word", F.col("low"))).withColumn("after", F.right("word", rest))


def _initial_states(words: DataFrame, most: int) -> DataFrame:
    """The words of each initial state that can hold near pairs, at most about `most` of them."""
    # A word meets words of its own length and longer ones, and, as the longer one, those of one letter less.
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))

    def halves(low: Column, high: Column) -> Column:
        middle = F.floor((low + high) / 2).cast("int")
        return F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))

    rows = _stretches(sized, halves(F.lit(0), F.col("size")))
    found = []
    while True:
        states = rows.groupBy(*_KEY).agg(F.count("*").alias("members"), F.min(F.length("word")).alias("least"))
        states = saved(states.where("members > 1 and least = size"), "spelling")
        # A stretch of one letter leaves no more words than there are pairs of letters.
        large = (F.col("members") > most) & (F.col("high") - F.col("low") > 1)
        here = rows.join(states.where(~large).select(*_KEY), _KEY)
        found.append(here.groupBy(*_KEY).agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")))
        if states.where(large).isEmpty():
            return reduce(DataFrame.union, found).select("size", "low", "high", "words", "counts")
        again = rows.join(states.where(large).select(*_KEY), _KEY).select("word", "n", "size", F.col("low").alias("from"), F.col("high").alias("to"))
        rows = saved(_stretches(again, halves(F.col("from"), F.col("to"))), "spelling")


def spelling_variants(words: DataFrame, outweighs: int = OUTWEIGHS, state_words: int = STATE_WORDS) -> DataFrame:
    """Group words (word, n: each word once) that are one inserted, deleted or replaced character apart.

    Returns for each word its n; n_near, the number of near words; form, the most frequent of them (of equals the first
    in code-point order), if it is at least `outweighs` times as frequent, and its form_n, else null; and root, the
    last word that forms lead to, which is the word itself if it has none. Null words are left out.
    """
    words = saved(words.where("word is not null").select("word", "n"), "spelling")
    near = _initial_states(words, state_words).mapInArrow(_compose, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    outweighed = -F.col("best.order") >= outweighs * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", F.when(outweighed, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(outweighed, -F.col("best.order")).alias("form_n")
    )
    known = saved(known, "spelling")
    return known.join(_roots(known), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word that has one: every step doubles how far a word looks ahead."""
    steps = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")
