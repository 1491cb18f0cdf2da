"""Ordinal quality classifier: cumulative-link regression on graded ratings.

One weight vector over hashed words and text shapes gives a document its
score; ordered thresholds on that score separate the grades.  The model
therefore gives the probability that a document reaches each grade, and an
expected grade, from one pass over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.wordhash import Words, hash_words
from podium.session import ship_package

WORD_BUCKETS = 1 << 18
SHAPES, STEPS = 8, 16
SIZE = WORD_BUCKETS + SHAPES * STEPS


def _shapes(words: Words, i: int, hashes: np.ndarray) -> list[float]:
    """Shares between 0 and 1 that describe how a text is written rather than what it says."""
    a, b = words.bounds[i], words.bounds[i + 1]
    if a == b:
        return [0.0] * SHAPES
    data = words.data[words.starts[a]:words.ends[b - 1]]
    n = len(data)
    upper = ((data >= 65) & (data <= 90)).sum() / n
    sign = ((data > 32) & (data < 128) & ~((data >= 48) & (data <= 57)) & ~((data >= 65) & (data <= 90))
            & ~((data >= 97) & (data <= 122))).sum() / n
    digit = ((data >= 48) & (data <= 57)).sum() / n
    own = words.hashes[a:b]
    again = (own[1:] == own[:-1]).mean() if b - a > 1 else 0.0
    return [upper, min(1.0, 2 * sign), digit, again, len(hashes) / (b - a), min(1.0, np.log1p(b - a) / 10),
            min(1.0, (n / (b - a)) / 32), min(1.0, 20 * (data == 10).sum() / n)]


def quality_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, feature ids, bounds) of runs of texts: every distinct word and one step per shape."""
    for words in hash_words(column):
        ids, sizes = [], [0]
        buckets = (words.hashes >> np.uint64(46)).astype(np.int32)
        for i in range(len(words)):
            a, b = words.bounds[i], words.bounds[i + 1]
            own = np.unique(buckets[a:b])
            steps = [WORD_BUCKETS + k * STEPS + min(int(v * STEPS), STEPS - 1)
                     for k, v in enumerate(_shapes(words, i, own))]
            ids += [own, np.array(steps, np.int32)]
            sizes.append(len(own) + SHAPES)
        yield words.first, np.concatenate(ids), np.cumsum(sizes)


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest, one row per text."""
        score = np.add.reduceat(self.weights[ids], bounds[:-1])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -60, 60)))


def fit_cumulative_link(ids: np.ndarray, bounds: np.ndarray, grades: np.ndarray, levels: int,
                        least: int = 4, passes: int = 300, sparsity: float = 1.0) -> QualityModel:
    """Fit weights and ordered thresholds by proximal gradient steps (numpy only).

    The log-likelihood of a grade is log(P(>= grade) - P(> grade)).  Features
    in fewer than ``least`` texts keep weight 0.  The penalty on the others
    follows the chance slope of an uninformative feature of their frequency, so
    that most of those get weight 0 too and long texts do not add up noise.
    """
    seen = np.bincount(ids, minlength=SIZE)
    used = np.flatnonzero(seen >= least)
    place = np.full(SIZE, -1, np.int32)
    place[used] = np.arange(len(used), dtype=np.int32)
    col = place[ids]
    keep = col >= 0
    row, col = np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(bounds))[keep], col[keep]
    n, w = len(grades), np.zeros(len(used))
    above = np.array([(grades > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    cut = np.sort(-np.log(above / (1 - above)))
    balance = (n / (levels * np.maximum(np.bincount(grades, minlength=levels), 1)))[grades]
    penalty = sparsity * np.sqrt(seen[used] / n / n)
    moment, cut_moment = np.zeros(len(used)), np.zeros(levels - 1)
    for _ in range(passes):
        score = np.bincount(row, weights=w[col], minlength=n)
        tail = 1 / (1 + np.exp(np.clip(cut - score[:, None], -40, 40)))
        full = np.column_stack((np.ones(n), tail, np.zeros(n)))
        slope = full * (1 - full)
        at = np.arange(n)
        chance = np.maximum(full[at, grades] - full[at, grades + 1], 1e-9)
        push = balance * (slope[at, grades] - slope[at, grades + 1]) / chance / n
        grad = -np.bincount(col, weights=push[row], minlength=len(used))
        cut_grad = np.array([(balance * ((grades == k + 1) * slope[:, k + 1] - (grades == k) * slope[:, k + 1]) / chance / n).sum()
                             for k in range(levels - 1)])
        moment += grad ** 2
        cut_moment += cut_grad ** 2
        rate = 0.3 / np.sqrt(moment + 1e-10)
        w -= rate * grad
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
        cut = np.sort(cut - 0.3 * cut_grad / np.sqrt(cut_moment + 1e-10))
    weights = np.zeros(SIZE, np.float32)
    weights[used] = w
    return QualityModel(weights, cut)


def train_quality_model(docs: DataFrame, ratings: DataFrame, levels: int = 3, sample: int = 12000) -> QualityModel:
    """Fit on about ``sample`` rated documents: ``docs`` (doc_id, text), ``ratings`` (doc_id, grade).

    Grades run from 0 to levels - 1; rows with another or no grade, without a
    text or without a document are left out.  The sample is drawn by hash of
    doc_id, the same on every run, and only feature ids go to the driver.
    """
    ship_package(docs.sparkSession)
    rated = ratings.filter(F.col("grade").between(0, levels - 1)).select("doc_id", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, sample / max(rated.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / float(1 << 30)
    drawn = (docs.filter(F.col("text").isNotNull() & (draw < share)).select("doc_id", "text")
             .join(rated.filter(draw < share), "doc_id").select("text", "grade"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, bounds in quality_features(batch["text"]):
                yield pa.record_batch({
                    "grade": batch["grade"].slice(first, len(bounds) - 1),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    table = drawn.mapInArrow(features, "grade int, ids binary").toArrow()
    if not len(table):
        return QualityModel(np.zeros(SIZE, np.float32), np.full(levels - 1, -60.0))
    parts = table["ids"].to_pylist()
    bounds = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts])))
    return fit_cumulative_link(np.frombuffer(b"".join(parts), np.int32), bounds,
                               table["grade"].to_numpy(), levels)


def rate_documents(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with expected_grade and tail_probability.

    tail_probability is that of the highest grade.  A null text, or one
    without a word, gets 0 for both.  A model fitted on no ratings gives every
    other text the highest grade.  Texts are read whole.
    """
    ship_package(docs.sparkSession)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, last = np.zeros(len(batch)), np.zeros(len(batch))
            for first, ids, bounds in quality_features(batch["__text"]):
                tails = model.tails(ids, bounds) * (np.diff(bounds) > SHAPES)[:, None]
                expected[first:first + len(tails)], last[first:first + len(tails)] = tails.sum(1), tails[:, -1]
            yield pa.record_batch({c: batch[c] for c in keep}
                                  | {"expected_grade": pa.array(expected), "tail_probability": pa.array(last)})

    schema = docs.select(*keep).schema.add("expected_grade", "double").add("tail_probability", "double")
    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(rate, schema)


def grade_labels(labels: DataFrame) -> DataFrame:
    """Grades from (doc_id, quality, toxic): 0 poor, 1 well written but toxic, 2 good."""
    grade: Column = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
