"""Lines that repeat, exactly or with a small edit, across and within documents.

Short lines are compared by characters, longer ones by words: from eight words on one word may differ, and one more
with every doubling of the length. Similar lines meet by keys that they share. By characters, a line is cut into one
segment more than the edits allowed, so two lines within that distance share a segment, moved by a few characters at
most. By words, they share the smallest hash of some window. Pairs that meet, and whose characters or words can differ
by so little, are verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm import near_duplicates
from tillbook.llm.graph import among, components, discard, saved
from tillbook.llm.words import mix, row_blocks

EDITS = 1  # characters, after lower-casing and reducing white space
LEAST_WORDS = 8  # shorter lines are compared by characters only
LEAST_CHARS = 20  # shorter lines only match when equal: one edit makes another word of them
BOILERPLATE_CHARS = 40  # repeated lines of fewer characters are left in documents
COPIED_SHARE = 0.2  # a document with so much text from one other is compared with it, as it may be a copy
_FACTOR = 0x9E3779B97F4A7C15
_WORD = re.compile("[\u3040-\u9fff]|[^ \u3040-\u9fff]+")  # Chinese and Japanese characters are words of their own


def word_edits(words: int) -> int:
    """How many words may differ between two lines, by the number of words in the shorter one."""
    return (words // LEAST_WORDS).bit_length()


def _common(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """How long the common beginning of two strings or lists is."""
    least, most = 0, min(len(left), len(right))
    while least < most:
        middle = (least + most + 1) // 2
        if left[least:middle] == right[least:middle]:
            least = middle
        else:
            most = middle - 1
    return least


def within(left: Sequence[Hashable], right: Sequence[Hashable], edits: int) -> bool:
    """Whether two strings, or lists of words, differ by at most `edits` insertions, deletions and substitutions.

    For each number of edits, a row of bits tells which prefixes of `left` can match the part of `right` read so far.
    Only prefixes that are at most `edits` longer or shorter can, so a row has 2 * edits + 1 bits.
    """
    if abs(len(left) - len(right)) > edits:
        return False
    # What both begin and end with doesn't count.
    same = _common(left, right)
    left, right = left[same:], right[same:]
    same = _common(left[::-1], right[::-1])
    left, right = left[: len(left) - same], right[: len(right) - same]
    if edits < 2:
        return max(len(left), len(right)) <= edits
    places: dict[Hashable, int] = {}
    for i, char in enumerate(left):
        places[char] = places.get(char, 0) | 1 << i + edits
    full = (1 << 2 * edits + 1) - 1
    rows = [((1 << n + 1) - 1) << edits for n in range(edits + 1)]
    for i, char in enumerate(right):
        same = places.get(char, 0) >> i
        before, new = 0, []
        for n, row in enumerate(rows):
            reached = row & same
            if n:
                reached |= before | before >> 1 | new[-1] << 1  # substituted, inserted, deleted
            new.append(reached & full)
            before = row
        rows = new
        if not any(rows):
            return False
    end = len(left) - len(right) + edits
    return 0 <= end <= 2 * edits and bool(rows[-1] >> end & 1)


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """Where a line looks for segments of other lines: how much shorter they are, the segment, and its shift.

    With i segments before it, a segment can have moved by i edits at most, and the rest must undo the shift.
    The first edits + 1 probes are the line's own segments.
    """
    own = [(0, i, 0) for i in range(edits + 1)]
    others = [
        (less, i, shift)
        for less in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(-i, i + 1)
        if abs(less - shift) <= edits - i and (less, i, shift) not in own
    ]
    return own + others


def _points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all lines as numbers, and how many each line has."""
    strings = texts.to_pylist()
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    return np.frombuffer("".join(strings).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64), sizes


def _sums(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor, and running totals of the items times the power of their place."""
    up = np.full(len(items) + 1, _FACTOR, np.uint64)
    up[0] = 1
    np.multiply.accumulate(up, out=up)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[:-1], out=sums[1:])
    return up, sums


def _word_items(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all lines, and how many each line has."""
    ends = np.cumsum(sizes)
    alone = (points >= 0x3040) & (points <= 0x9FFF)
    inside = points != 32
    edge = np.zeros(len(points) + 1, bool)  # a line, or a character that is a word, begins here
    edge[ends - sizes] = True
    edge[:-1] |= alone
    edge[1:] |= alone
    begins = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    edge[ends] = True
    stops = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    up, sums = _sums(points)
    words = mix((sums[stops] - sums[begins]) * up[len(points) - begins] * _inverse_power(len(points)))
    return words, np.diff(np.searchsorted(begins, np.concatenate([[0], ends])))


def _sketch(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each line, the parity of its items in 64 classes."""
    bits = np.zeros(len(items) + 1, np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << (items * np.uint64(11) & np.uint64(63)), out=bits[1:])
    ends = np.cumsum(sizes)
    return (bits[ends] ^ bits[ends - sizes]).view(np.int64)


def _probe_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, sizes: np.ndarray, edits: int):
    """For each probe, its hash in each line, whether the line has it, and the length of the lines looked for."""
    up, totals = sums
    parts, end_of_all = edits + 1, len(totals) - 1
    even = _inverse_power(end_of_all)
    for less, i, shift in _probes(edits):
        length = sizes - less
        begin, end = i * length // parts + shift, (i + 1) * length // parts + shift
        usable = (begin >= 0) & (end <= sizes) & (end > begin)
        begin, end = np.where(usable, begin, 0), np.where(usable, end, 0)
        # The sum of a substring carries the power of its place, which the factor for the rest of the block evens out.
        place = starts + begin
        value = (totals[starts + end] - totals[place]) * up[end_of_all - place]
        yield mix(value * even + (length * parts + i).astype(np.uint64)).view(np.int64), usable, length


def _window_keys(words: np.ndarray, sizes: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of some words in a row in each window of each line: the number of the line, and the hash.

    Between `edits` changed words, two lines have a run of words in common. The windows of a line are as long as the
    shortest such run that its length allows, so one of them lies in the run, and both lines have its smallest hash.
    """
    runs = -(-(sizes - edits) // (edits + 1))
    gram = -(-((LEAST_WORDS << edits - 1) - edits) // (edits + 1)) // 2 + 1
    windows = runs - gram + 1
    up, totals = _sums(words)
    low = mix((totals[gram:] - totals[:-gram]) * up[: gram - 1 : -1] * _inverse_power(len(words)))
    counts = sizes - runs + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    width, found, span = windows[owner], np.empty(len(owner), np.uint64), 1
    while True:  # `low` holds the smallest of `span` hashes, and two of these make up a window
        now = np.flatnonzero((width >= span) & (width < 2 * span))
        found[now] = np.minimum(low[at[now]], low[at[now] + width[now] - span])
        if 2 * span > width.max():
            break
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    new = np.ones(len(owner), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def _line_keys(lines: np.ndarray, texts: pa.Array, edits: int, by_words: bool) -> pa.RecordBatch:
    """The keys by which each line meets those that it may resemble."""
    points, chars = _points(texts)
    words, sizes = _word_items(points, chars)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    by_char = np.ones(len(lines), bool)
    if by_words:
        # A changed character changes up to two words, or three next to Chinese or Japanese ones. Lines that may differ
        # in so many words need no keys by characters.
        alone = np.concatenate([[0], np.cumsum((points >= 0x3040) & (points <= 0x9FFF))])
        ends = np.cumsum(chars)
        most = np.where(alone[ends] > alone[ends - chars], 3 * edits, 2 * edits)
        by_char = sizes <= (LEAST_WORDS << most - 1) + most
        for number in range(1, word_edits(int(sizes.max(initial=0))) + 1):
            least = LEAST_WORDS << number - 1
            chosen = (sizes >= least) & (sizes < 2 * least + number)
            if chosen.any():
                owner, key = _window_keys(words[np.repeat(chosen, sizes)], sizes[chosen], number)
                owners.append(np.flatnonzero(chosen)[owner])
                keys.append(key.view(np.int64))
    for key, usable, length in _probe_hashes(_sums(points), np.cumsum(chars) - chars, chars, edits):
        rows = np.flatnonzero(usable & by_char & (length >= LEAST_CHARS - edits) & (chars >= LEAST_CHARS - edits))
        owners.append(rows)
        keys.append(key[rows])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(lines[np.concatenate(owners)])], ["key", "line"])


def _meetings(lines: DataFrame, edits: int, by_words: bool) -> DataFrame:
    """The lines that share keys with different ones: line, and keys (the shared ones).

    Most keys belong to one line alone, and are dropped before anything is stored.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, first = np.unique(batch.column("line").to_numpy(), return_index=True)
            texts = batch.column("plain").take(pa.array(first))
            for begin, end in row_blocks(texts, 1 << 19):
                yield _line_keys(numbers[begin:end], texts[begin:end], edits, by_words)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys arrive in order. A line that shares its key has a neighbour with the same key and another line.
        held, met = None, False
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            if not rows.num_rows:
                continue
            rows = rows.take(pa.array(np.lexsort([rows.column("line").to_numpy(), rows.column("key").to_numpy()])))
            key, line = rows.column("key").to_numpy(), rows.column("line").to_numpy()
            meets = np.concatenate([[met], (key[1:] == key[:-1]) & (line[1:] != line[:-1])])
            yield rows.take(pa.array(np.flatnonzero(meets[:-1] | meets[1:])))
            held, met = rows.slice(rows.num_rows - 1), bool(meets[-1])
        if met:
            yield held

    schema = "key long, line long"
    rows = lines.select("line", "plain").mapInArrow(keys, schema).repartition("key").sortWithinPartitions("key")
    return saved(rows.mapInArrow(shared, schema).groupBy("line").agg(F.collect_set("key").alias("keys")), "lines")


def _described(lines: DataFrame, met: DataFrame) -> DataFrame:
    """The lines that meet others: line, plain, n (how often it occurs), by_char and by_word (sketches), and words (their number)."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("plain")
            for begin, end in row_blocks(texts, 1 << 19):
                points, chars = _points(texts[begin:end])
                words, sizes = _word_items(points, chars)
                about = [pa.array(column) for column in (_sketch(points, chars), _sketch(words, sizes), sizes)]
                yield pa.RecordBatch.from_arrays([*batch.slice(begin, end - begin).columns, *about], [*batch.schema.names, "by_char", "by_word", "words"])

    texts = among(lines.select("line", "plain"), met.select("line"), "line").groupBy("line").agg(F.min("plain").alias("plain"), F.count("*").alias("n"))
    return saved(texts.mapInArrow(described, "line long, plain string, n long, by_char long, by_word long, words long"), "lines")


def _inverse_power(size: int) -> np.uint64:
    """Takes the power of a block's size out of a hash, so that blocks agree."""
    return np.uint64(pow(pow(_FACTOR, size, 1 << 64), -1, 1 << 64))


def _plain(line: Column) -> Column:
    """The form in which lines are compared."""
    lower = F.lower(line)
    # Few lines have white space to reduce, and looking for it is much faster than the replacement.
    spaced = reduce(or_, [F.contains(line, F.lit(c)) for c in ("  ", "\t", "\r", "\n", "\f", "\v")])
    return F.trim(F.when(spaced, F.regexp_replace(lower, r"\s+", " ")).otherwise(lower))


def _occurrences(documents: DataFrame) -> DataFrame:
    """Each line that is not blank, by document and number from 0; `line` is a 64-bit hash of its plain form."""
    # Made before the array is taken apart, the plain form is not computed again for each use.
    lines = F.transform(F.split("text", "\n"), lambda raw: F.struct(F.length(raw).alias("chars"), _plain(raw).alias("plain")))
    split = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), F.posexplode(lines).alias("line_no", "found"))
    plain = split.select("doc_id", "node", "line_no", "found.chars", "found.plain")
    return plain.where("plain != ''").withColumn("line", F.xxhash64("plain"))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs of different lines within `edits` of each other, as a and b.

    `lines` has line (a hash) and plain (its text), and may repeat them.
    """
    met = _meetings(lines, edits, by_words=False)
    texts = _described(lines, met)
    found = _verified(_pairs(met.join(texts.drop("plain"), "line"), _close(edits)), texts, edits)
    discard(met, texts)
    return found.where("close").select("a", "b")


def _differ(sketch: str) -> Column:
    """In how many classes the sketches of lines a and b differ; a changed character, or word, changes two at most."""
    return F.bit_count(F.col(f"{sketch}_a").bitwiseXOR(F.col(f"{sketch}_b")))


def _close(edits: int) -> Column:
    """Whether lines a and b may be within `edits` characters, each of which changes three words at most."""
    return (F.abs(F.col("words_a") - F.col("words_b")) <= 2 * edits) & (_differ("by_char") <= 2 * edits) & (_differ("by_word") <= 6 * edits)


def _few() -> Column:
    """Whether lines a and b may differ in no more words than `word_edits` allows."""
    changes = F.when(F.col("words_a") >= LEAST_WORDS, F.length(F.bin(F.floor(F.col("words_a") / LEAST_WORDS)))).otherwise(0)
    return (F.abs(F.col("words_a") - F.col("words_b")) <= changes) & (_differ("by_word") <= 2 * changes)


def _side(met: DataFrame, name: str) -> DataFrame:
    """Lines by key under the name a or b, which the names of their other columns end in."""
    columns = [F.col(c).alias(f"{c}_{name}") for c in met.columns if c != "line"]
    return met.select(F.explode("keys").alias("key"), F.col("line").alias(name), *columns)


def _pairs(met: DataFrame, near: Column) -> DataFrame:
    """Pairs of lines that share a key and meet a condition on their other columns, each pair once."""
    left, right = _side(met, "a"), _side(met, "b")
    once = left.key == F.array_min(F.array_intersect("keys_a", "keys_b"))
    return left.join(right, (left.key == right.key) & (F.col("a") < F.col("b")) & near & once).select("a", "b")


def _alike(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of lines that differ in few words or characters: a, b, and whether they are within `edits` characters.

    Lines first meet the most frequent one of each key. Lines that this puts into one class need no more pairs,
    unless their characters may be within `edits`, so that many variants of one line cost no more than their number.
    """
    shared = _meetings(lines, edits, by_words=True)
    texts = _described(lines, shared)
    met = saved(shared.join(texts.drop("plain"), "line"), "lines")
    discard(shared)
    hub = F.max(F.struct("n_b", "b", "by_char_b", "by_word_b", "words_b")).alias("hub")
    hubs = _side(met, "b").groupBy("key").agg(hub).select("key", "hub.*")
    near = _side(met, "a").join(hubs, "key").where((F.col("a") != F.col("b")) & (_few() | _close(edits)))
    near = _verified(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, edits)
    roots = components(near.select("a", "b")).withColumnRenamed("node", "line")
    rooted = met.join(roots, "line", "left").withColumn("root", F.coalesce("root", "line"))
    rest = _pairs(rooted, _few() & (F.col("root_a") != F.col("root_b")) | _close(edits))
    rest = _verified(rest.join(near, ["a", "b"], "left_anti"), texts, edits)
    found = saved(near.union(rest), "lines")
    discard(met, texts, near, rest)
    return found


def _verified(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Of pairs a and b, those that differ in few enough words or characters, and whether the latter are within `edits`.

    `texts` has line and plain, a row for each line.
    """

    @F.arrow_udf(T.IntegerType())
    def level(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
            x, y = _WORD.findall(a), _WORD.findall(b)
            changed = word_edits(min(len(x), len(y)))
            long = changed > 0 or min(len(a), len(b)) >= LEAST_CHARS - edits
            close = long and abs(len(a) - len(b)) <= edits and within(a, b, edits)
            # Each changed word adds two at most to the words that only one line has.
            few = changed > 0 and len(set(x) ^ set(y)) <= 2 * changed and within(x, y, changed)
            out.append(few + 2 * close)
        return pa.array(out, pa.int32())

    both = pairs.join(texts.select(F.col("line").alias("a"), F.col("plain").alias("left")), "a").join(texts.select(F.col("line").alias("b"), F.col("plain").alias("right")), "b")
    found = both.select("a", "b", level("left", "right").alias("level")).where("level > 0")
    return saved(found.select("a", "b", (F.col("level") > 1).alias("close")), "lines")


def repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """Group the lines of all documents: lines that are equal or almost equal, directly or through others.

    Almost equal are lines within `edits` characters, and lines of some length that differ in few words (`word_edits`).

    Returns a row per line that is not blank: doc_id, line_no (from 0), chars, class_doc_id and class_line_no (the first
    line of its class, by doc_id and number), class_lines (lines in the class), and links (different lines that it is
    within `edits` characters of). Null texts have no lines.
    """
    return _grouped(documents, edits).select("doc_id", "line_no", "chars", "class_doc_id", "class_line_no", "class_lines", "links")


def _grouped(documents: DataFrame, edits: int) -> DataFrame:
    lines = saved(_occurrences(documents), "lines")
    links = _alike(lines, edits)
    degrees = links.where("close").select(F.explode(F.array("a", "b")).alias("line")).groupBy("line").agg(F.count("*").alias("links"))
    linked = components(links.select("a", "b")).withColumnRenamed("node", "line").join(degrees, "line", "left")
    linked = saved(linked.select("line", "root", F.coalesce("links", F.lit(0)).alias("links")), "lines")
    discard(links)
    rooted = lines.drop("plain").join(linked, "line", "left").withColumn("root", F.coalesce("root", "line")).withColumn("links", F.coalesce("links", F.lit(0)))
    classes = rooted.groupBy("root").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("class_lines"))
    found = rooted.join(classes, "root")
    return found.select("doc_id", "node", "line_no", "chars", F.col("first.doc_id").alias("class_doc_id"), F.col("first.line_no").alias("class_line_no"), "class_lines", "links")


def _copied(documents: DataFrame, repeats: DataFrame, sizes: DataFrame) -> DataFrame:
    """Near-duplicates among documents that share lines: doc_id, node, and class_doc_id, the document that they copy."""
    sources = repeats.where("doc_id != class_doc_id").groupBy("doc_id", "node", "class_doc_id").agg(F.sum("chars").alias("taken"))
    # At most 1 / COPIED_SHARE others can have so much of a document.
    sources = sources.join(sizes, ["doc_id", "node"]).where(F.col("taken") >= COPIED_SHARE * F.col("total"))
    others = sizes.select(F.col("doc_id").alias("class_doc_id"), F.col("node").alias("b"))
    sources = saved(sources.join(others, "class_doc_id").select("doc_id", F.col("node").alias("a"), "class_doc_id", "b"), "lines")
    pairs = sources.select("a", "b").distinct()
    texts = sizes.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    alike = near_duplicates.similar(pairs, near_duplicates.shingle_sets(documents, texts, pairs))
    found = sources.join(alike, ["a", "b"]).select("doc_id", F.col("a").alias("node"), "class_doc_id").distinct()
    return saved(found.withColumn("copied", F.lit(True)), "lines")


def drop_repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """Delete boilerplate: lines of some length that stand earlier in this or another document.

    The first line of each class stays. A near-duplicate of another document keeps the lines that it has from there, so
    that document deduplication still finds the two alike; what both have from elsewhere goes from both. Documents that
    would lose all their text are left whole. All columns are kept, and only `text` changes.
    """
    lines = saved(_grouped(documents, edits), "lines")
    later = ~(F.col("doc_id").eqNullSafe(F.col("class_doc_id")) & (F.col("line_no") == F.col("class_line_no")))
    repeats = lines.where(later & (F.col("class_lines") > 1))
    sizes = lines.groupBy("doc_id", "node").agg(F.sum("chars").alias("total"))
    copied = _copied(documents, repeats, sizes)
    # Of a line that a copy repeats within itself, the original keeps the first as well.
    again = F.col("line_no") > F.min("line_no").over(Window.partitionBy("doc_id", "node", "class_doc_id", "class_line_no"))
    repeats = repeats.withColumn("again", again).join(copied, ["doc_id", "node", "class_doc_id"], "left")
    marked = repeats.where((F.col("chars") >= BOILERPLATE_CHARS) & (F.col("copied").isNull() | F.col("again")))
    marked = marked.groupBy("doc_id", "node").agg(F.collect_set("line_no").alias("removed"), F.sum("chars").alias("gone"))
    chosen = marked.join(sizes, ["doc_id", "node"]).where("gone < total").select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"), "removed")
    node = F.xxhash64(F.coalesce("text", F.lit("")))
    # The document's own columns stay in a struct, so that their names can't clash with those used here.
    rows = documents.select("doc_id", node.alias("node"), F.struct("*").alias("row"))
    joined = rows.join(chosen, (rows.doc_id == chosen._id) & (rows.node == chosen._node), "left").select("row", "removed")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, number: ~F.array_contains("removed", number)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
