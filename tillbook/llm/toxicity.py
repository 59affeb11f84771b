"""Toxicity scores from a character n-gram linear classifier with naive Bayes features.

Every run of 3, 4 and 5 characters is hashed to one of `FEATURES` slots. A slot's share of a text's
runs is scaled by the slot's naive Bayes log-count ratio between toxic and other training texts, and
a logistic regression is fitted on these scaled shares (the "NB-SVM" recipe). Scoring reads whole
texts and needs one table of weights, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import row_blocks

FEATURES = 1 << 18
SIZES = (3, 4, 5)
TRAINING_TEXTS = 5_000  # the classifier is fitted on at most so many labelled texts
BLOCK_CHARS = 1 << 20
LEAST_RATIO = 0.3  # slots with a smaller log-count ratio, either way, get no weight,
LEAST_TEXTS = 0.01  # nor do those found in a smaller share of the training texts
SHARE_SCALE = 30.0  # shares of a text are small numbers; this brings them near 1


@dataclass(frozen=True)
class Classifier:
    """A weight for each slot, and the intercept."""

    weights: np.ndarray
    intercept: float


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts in lower case, white space as one kind, and where each text starts.

    Each text stands between two blanks, so that its first and last word have a border too.
    """
    strings = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)) + 1)])
    return np.where(points <= 32, np.uint32(32), points), starts


def _slots(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, the slot of the run that starts at each character."""
    total = np.zeros(len(points), np.uint32)
    factor = 1
    for j in range(max(SIZES)):
        factor = factor * 0x01000193 % (1 << 32) | 1
        total = total[: len(points) - j] + points[j:] * np.uint32(factor)
        if j + 1 in SIZES:
            spread = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield spread >> np.uint32(32 - FEATURES.bit_length() + 1)


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Characters of at most about BLOCK_CHARS at a time: points, text starts, number of the first text.

    A longer text comes in several pieces, each overlapping the next by the longest run less one.
    """
    for begin, end in row_blocks(texts, BLOCK_CHARS):
        points, starts = _characters(texts[begin:end])
        if end - begin > 1 or len(points) <= 2 * BLOCK_CHARS:
            yield points, starts, begin
        else:
            for at in range(0, len(points), BLOCK_CHARS):
                part = points[at : at + BLOCK_CHARS + max(SIZES) - 1]
                yield part, np.array([0, min(BLOCK_CHARS, len(part) - 1)]), begin


def raw_scores(texts: pa.Array, model: Classifier) -> np.ndarray:
    """The classifier's log-odds for each text; a text without any run gets the intercept."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for points, starts, first in _pieces(texts):
        here = slice(first, first + len(starts) - 1)
        for slots in _slots(points):
            running = np.concatenate([[0.0], np.cumsum(model.weights[slots], dtype=np.float64)])
            edges = np.minimum(starts, len(slots))
            sums[here] += np.diff(running[edges])
            counts[here] += np.diff(edges)
    return model.intercept + SHARE_SCALE * sums / np.maximum(np.sqrt(counts * 500), 1)


def _runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """Every run of the texts, some texts at a time, as text number * FEATURES + slot."""
    for points, starts, first in _pieces(texts):
        owner = np.repeat(np.arange(first, first + len(starts) - 1) * FEATURES, np.diff(starts))
        yield np.concatenate([owner[: len(s)] + s[: len(owner)] for s in _slots(points)])


def _texts_with(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """How many texts have each slot: a row for those that are not toxic, and one for those that are."""
    seen = np.zeros((2, FEATURES))
    for found in _runs(texts):
        found.sort()
        key = found[np.diff(found, prepend=-1) > 0]
        label = toxic[key // FEATURES] > 0
        key %= FEATURES
        seen += [np.bincount(key[label == chosen], minlength=FEATURES) for chosen in (False, True)]
    return seen


def _counted(texts: pa.Array, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's slots, all or the useful ones, with their scaled shares, as text number, slot and value."""
    parts, total = [], np.zeros(len(texts))
    for found in _runs(texts):
        total += np.bincount(found // FEATURES, minlength=len(texts))
        if useful is not None:
            found = found[useful[found % FEATURES]]
        key, count = np.unique(found, return_counts=True)
        # Short numbers from here on: there are millions for each thousand texts.
        parts.append(((key // FEATURES).astype(np.int32), (key % FEATURES).astype(np.int32), count.astype(np.float32)))
    scale = (SHARE_SCALE / np.maximum(np.sqrt(total * 500), 1)).astype(np.float32)
    for rows, _, count in parts:
        count *= scale[rows]
    rows, slots, values = (np.concatenate(column) for column in zip(*parts, strict=True))
    return rows, slots, values


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 200, penalty: float = 1e-5) -> Classifier:
    """Fit the classifier on texts that fit in memory, by gradient descent with momentum (Adam)."""
    toxic = toxic.astype(np.float64)
    if not 0 < toxic.sum() < len(toxic):  # nothing to tell apart: the share of toxic texts is all there is
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return Classifier(np.zeros(FEATURES, np.float32), float(np.log(share / (1 - share))))
    seen = _texts_with(texts, toxic) + 1.0
    ratio = np.log((seen[1] / (toxic.sum() + 2)) / (seen[0] / ((1 - toxic).sum() + 2)))
    useful = (np.abs(ratio) >= LEAST_RATIO) & (seen[0] + seen[1] - 2 >= max(3, LEAST_TEXTS * len(toxic)))
    # The other slots hardly move a score or fit single texts, but have most of the entries, so these are never held.
    rows, slots, scaled = _counted(texts, useful)
    scaled *= ratio[slots].astype(np.float32)
    inner, moment, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    inner[-1] = np.log(toxic.mean() / (1 - toxic.mean()))
    for step in range(1, steps + 1):
        odds = np.bincount(rows, scaled * inner[slots], minlength=len(toxic)) + inner[-1]
        miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(slots, scaled * miss[rows], minlength=FEATURES) + penalty * inner[:-1], miss.sum())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        inner -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Classifier(np.where(useful, inner[:-1] * ratio, 0).astype(np.float32), float(inner[-1]))


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Classifier:
    """Fit the classifier on labelled documents.

    `labels` has doc_id and toxic (0 or 1; rows with a null are passed over). At most `most` labelled
    ids take part, chosen by a hash of the id, so the sample depends neither on order nor on
    partitions. A repeated id counts once. One executor fits the model and returns its weights.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # `chosen` has at most `most` rows of two numbers, so it can be sent to every executor.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))

    def fit_sample(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        model = fit(pa.array(rows["text"], pa.string(), from_pandas=True), rows["toxic"].to_numpy() > 0)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})

    fitted = sample.groupBy().applyInPandas(fit_sample, "weights binary, intercept double").collect()
    if not fitted:  # nothing is labelled: every text is as likely toxic as not
        return Classifier(np.zeros(FEATURES, np.float32), 0.0)
    return Classifier(np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["intercept"])


def score(documents: DataFrame, model: Classifier, column: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic. Null and empty texts get that of no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one weight per slot: 1 MB

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(raw_scores(texts, shared.value), -30, 30))))

    return documents.withColumn(column, probability("text"))
