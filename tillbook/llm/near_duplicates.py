"""Near-duplicate documents by probability MinHash over weighted word shingles.

A text is its five-word shingles, weighted by how often they occur. Every shingle arrives at random
registers in a Poisson process whose rate is its weight, and each register keeps its first arrival;
two texts agree in a register with their probability Jaccard similarity. Once all registers are
taken, later arrivals cannot win and are not drawn. Texts that agree in a whole band of registers
meet in a bucket, and pairs from a bucket are checked by their exact weighted similarity: first with
a few texts of each bucket, then all those that are not in one class yet and share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.graph import among, components, discard, saved
from tillbook.llm.words import mix, row_blocks, shingle_hashes, word_hashes

BANDS, ROWS = 21, 6  # texts of similarity 0.8 share a bucket with probability 0.998, of 0.5 with 0.28
SIMILARITY = 0.8
BLOCK_MEMBERS = 2_000  # texts with a shingle that one key holds when all are compared
SLOTS = 1 << 20  # numbers in the table of how often shingles occur
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row number, 48-bit hash and count, sorted by row and hash."""
    shingles, offsets = shingle_hashes(*word_hashes(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    keys = np.sort(owner << np.uint64(48) | shingles >> np.uint64(16))  # blocks have fewer than 2**16 rows
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def signatures(texts: pa.Array, registers: int = BANDS * ROWS) -> np.ndarray:
    """The winning shingle of each register, a row per text; all ones where a text has no words."""
    rows, shingles, weights = _counted(texts)
    # A register holds the arrival time (its float bits sort like the number) above the shingle's hash.
    best = np.full(len(texts) * registers, ~np.uint64(0))
    time = np.zeros(len(rows), np.float32)
    draw = mix(shingles)
    low = draw & np.uint64(0xFFFFFFFF)
    while len(rows):
        draw = mix(draw + _GOLDEN)
        uniform = ((draw >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24)
        time = time - np.log(uniform) / weights.astype(np.float32)
        register = (draw & np.uint64(0xFFFFFF)).astype(np.int64) * registers >> 24
        np.minimum.at(best, rows * registers + register, time.view(np.uint32).astype(np.uint64) << np.uint64(32) | low)
        last = (best.reshape(-1, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        alive = time.view(np.uint32) < last[rows]
        rows, weights, time, draw, low = rows[alive], weights[alive], time[alive], draw[alive], low[alive]
    return (best & np.uint64(0xFFFFFFFF)).reshape(-1, registers)


def _small_blocks(texts: pa.Array):
    for begin, end in row_blocks(texts, 1 << 21):
        for at in range(begin, end, 60_000):
            yield texts[at : min(at + 60_000, end)]


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """A bucket key for each band of a text's signature; none where the text has no words."""
    keys, known = [], []
    for part in _small_blocks(texts):
        signature = signatures(part).reshape(len(part), BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
        for i in range(ROWS):
            key = mix(key * _GOLDEN + signature[:, :, i])
        keys.append(key.view(np.int64).reshape(-1))
        known.append(signature[:, 0, 0] != 0xFFFFFFFF)
    if not keys:
        return pa.array([], pa.list_(pa.int64()))
    has = np.concatenate(known)
    ends = np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)
    flat = np.concatenate(keys).reshape(-1, BANDS)[has].reshape(-1)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


@F.arrow_udf(T.BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """A text's shingles as sorted 32-bit hashes; the second occurrence of one is an element of its own, and so on."""
    out = []
    for part in _small_blocks(texts):
        rows, shingles, counts = _counted(part)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        elements = mix(np.repeat(shingles, counts) + nth.astype(np.uint64) * _GOLDEN) >> np.uint64(32)
        ends = np.searchsorted(np.repeat(rows, counts), np.arange(len(part) + 1))
        out += [np.unique(elements[a:b].astype(np.uint32)).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(out, pa.binary())


@F.arrow_udf(T.DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two texts by their shingle sets."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.sort(np.concatenate([a, b]), kind="stable")  # merges two sorted runs
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / max(1, len(both) - shared))
    return pa.array(out, pa.float64())


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket, enough to group large numbers of copies.

    In each bucket every text meets up to three others: the one with the smallest hash, with the
    largest, and with the smallest node. Buckets of up to three texts are so compared in full, and a
    group of n copies costs about 3 n pairs, not n * n.
    """
    members = texts.select("node", F.explode("bands").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("low"),
            F.max("node").alias("high"),
            F.min_by("node", F.xxhash64("node")).alias("any"),
        )
        .where("low < high")
    )
    pairs = members.join(hubs, "bucket").select("node", F.explode(F.array("low", "high", "any")).alias("hub"))
    return pairs.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _rarest_first(compared: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each text: node, root, size (of its shingle set), shingle, and place (from 0).

    Two texts of a similarity share so many shingles that one is among the rarest of both. How many these are follows
    from the size and the threshold. Shingles are put in order by a table of counts with SLOTS numbers, whatever the
    size of `compared`; where hashes collide, a shingle only seems more frequent than it is.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for begin, end in row_blocks(batch.column("set"), 1 << 20):
                part = batch.slice(begin, end - begin)
                yield part, np.frombuffer(b"".join(part.column("set").to_pylist()), np.uint32)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles in parts(batches):
            found = np.unique(shingles % np.uint32(SLOTS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in found], ["slot", "n"])

    totals = compared.select("set").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.uint32)
    often[totals["slot"].to_numpy()] = np.minimum(totals["n"].to_numpy(), 0xFFFFFFFF)
    known = compared.sparkSession.sparkContext.broadcast(often)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shingles in parts(batches):
            sizes = part.column("size").to_numpy()
            owner, n = np.repeat(np.arange(len(sizes)), sizes), known.value[shingles % np.uint32(SLOTS)]
            order = np.lexsort([shingles, n, owner])
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            most = sizes - np.ceil(threshold * sizes - 1e-6).astype(np.int64)
            chosen = (place <= most[owner]) & (n[order] > 1)
            rows = part.select(["node", "root", "size"]).take(pa.array(owner[chosen]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shingles[order][chosen].astype(np.int64)), pa.array(place[chosen])], names)

    names = ["node", "root", "size", "shingle", "place"]
    return compared.mapInArrow(rarest, ", ".join(f"{name} long" for name in names))


def _still_apart(texts: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts in different classes that may reach the threshold, of all that share a bucket with another class.

    `roots` has the class of each text that is linked to another. A large group of texts that are alike, but not alike
    enough, shares its frequent shingles, so texts meet by their rarest ones. If many texts have one of these, they are
    dealt into blocks, and each pair of blocks is compared by itself.
    """
    rooted = texts.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.explode("bands").alias("bucket"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    several = rooted.join(mixed, "bucket", "left_semi").select("node", "root").distinct()
    compared = saved(sets.join(several, "node").select("node", "root", (F.length("set") / 4).cast("long").alias("size"), "set"), "near-duplicates")
    members = saved(_rarest_first(compared, threshold), "near-duplicates")
    mixed = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = members.join(mixed.select("shingle", blocks.alias("blocks")), "shingle").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    dealt = dealt.withColumn("left", F.col("size") - F.col("place"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(name: str, own: str, other: str) -> DataFrame:
        about = [F.col(c).alias(f"{c}_{name}") for c in ("root", "size", "left")]
        return dealt.select("shingle", F.col("own").alias(own), every.alias(other), F.col("node").alias(name), *about)

    # The first shingle that two texts share has all others behind it.
    enough = F.least("left_a", "left_b") >= threshold / (1 + threshold) * (F.col("size_a") + F.col("size_b")) - 1e-6
    pairs = side("a", "i", "j").join(side("b", "j", "i"), ["shingle", "i", "j"]).where((F.col("root_a") < F.col("root_b")) & enough)
    found = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-duplicates")
    discard(compared, members)
    return found


def shingle_sets(documents: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingle set of each text in `pairs` (nodes a and b); `texts` has the node and one doc_id of every text."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Of equal texts only the first document's is fetched: `copy` differs for all others.
    copy = F.xxhash64("node", "doc_id").alias("copy")
    needed = saved(texts.select("node", copy).join(needed, "node", "left_semi").select("copy"), "near-duplicates")
    found = among(documents.select("doc_id", _node().alias("node"), "text").select("node", copy, "text"), needed, "copy")
    sets = saved(found.dropDuplicates(["node"]).select("node", shingle_set("text").alias("set")), "near-duplicates")
    discard(needed)
    return sets


def similar(pairs: DataFrame, sets: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The pairs of texts whose exact similarity reaches the threshold."""
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("set").alias("right")), "b")
        .where(similarity("left", "right") >= threshold)
        .select("a", "b")
    )


def _node():
    """The text's 64-bit hash, which stands for it in every table but the documents."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _classes(documents: DataFrame, threshold: float) -> DataFrame:
    """Each distinct text's node, smallest doc_id, and the class_id and keeper (a node) of its group."""
    # One row per distinct text, so that thousands of copies cost no more than one.
    texts = documents.select("doc_id", _node().alias("node"), band_keys("text").alias("bands"))
    texts = saved(texts.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "near-duplicates")
    pairs = saved(_candidates(texts), "near-duplicates")
    sets = shingle_sets(documents, texts, pairs)
    links = saved(similar(pairs, sets, threshold), "near-duplicates")
    apart = _still_apart(texts, components(links), sets, threshold)
    found = similar(apart.join(pairs, ["a", "b"], "left_anti"), sets, threshold)
    first, links = links, saved(links.union(found), "near-duplicates")
    discard(pairs, sets, apart, first)
    grouped = texts.select("node", "doc_id").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")
    keepers = grouped.groupBy("root").agg(first).select("root", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("keeper"))
    return grouped.join(keepers, "root").select("node", "doc_id", "class_id", "keeper")


def near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Group documents whose texts are equal or similar, directly or through others.

    Returns doc_id and class_id (the smallest doc_id of its group), a row per row of `documents`.
    Null texts count as empty. Equal texts are always in one group, so all empty ones are; a text
    without words is otherwise like no other. Texts are told apart by a 64-bit hash.
    """
    classes = _classes(documents, threshold).select("node", "class_id")
    return documents.select("doc_id", _node().alias("node")).join(classes, "node").select("doc_id", "class_id")


def drop_near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id, whole and with all columns.

    Rows that repeat both the id and the text of another count as one.
    """
    kept = _classes(documents, threshold).where("node = keeper").select("node", "doc_id")
    # The document's own columns stay in a struct, so that their names can't clash with those used here.
    rows = documents.select(_node().alias("node"), "doc_id", F.struct("*").alias("row"))
    same = (rows.node == kept.node) & rows.doc_id.eqNullSafe(kept.doc_id)
    return rows.join(kept, same, "left_semi").dropDuplicates(["node"]).select("row.*")
