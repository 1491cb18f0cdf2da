"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, on
hashed byte n-grams of the whole text, says how sure it is of that bit; the
language whose codeword loses least, weighted by that sureness, wins.  A text
that is almost as close to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.wordhash import text_chunks
from podium.session import ship_package

BUCKETS = 2048
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # digits, signs and white space end a word


def ngram_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, features) of runs of texts: square roots of n-gram shares, n = 1 to 4.

    A-Z are folded; digits, ASCII signs and white space all read as a space.
    """
    for first, data, offsets in text_chunks(column):
        codes = _FOLD[data]
        n, texts = len(codes), len(offsets) - 1
        counts = np.zeros((texts, BUCKETS), np.float32)
        hashes, run = [], np.zeros(n, np.uint32)
        for width in range(1, 5):
            run = run[:max(n - width + 1, 0)] * np.uint32(0x01000193) + codes[width - 1:]
            hashes.append(((run ^ np.uint32(width * 0x1E3779B1)) * np.uint32(0x85EBCA6B)) >> np.uint32(21))
        for i in range(texts):
            a, b = offsets[i], offsets[i + 1]
            for width, h in enumerate(hashes, 1):
                if b - a >= width:
                    counts[i] += np.bincount(h[a:b - width + 1], minlength=BUCKETS)
        yield first, np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def codewords(classes: int, bits: int = 31, seed: int = 7) -> np.ndarray:
    """Codewords of +1 and -1, one row per class, chosen so that the closest two differ most."""
    rng = np.random.default_rng(seed)
    best, gap = None, -1
    for _ in range(200):
        code = rng.choice((-1.0, 1.0), (classes, bits))
        apart = (bits - code @ code.T) / 2
        np.fill_diagonal(apart, bits)
        if apart.min() > gap:
            best, gap = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best class, its share of the belief, and its lead over the second class."""
        if len(self.languages) == 1:
            return np.zeros(len(features), int), np.ones(len(features)), np.ones(len(features))
        margins = np.clip(features @ self.weights + self.offset, -1, 1)
        fit = margins @ self.code.T / np.maximum(np.abs(margins).sum(1, keepdims=True), 1e-9)
        belief = np.exp(8 * (fit - fit.max(1, keepdims=True)))
        belief /= belief.sum(1, keepdims=True)
        order = np.sort(belief, 1)
        return fit.argmax(1), order[:, -1], order[:, -1] - order[:, -2]

    def nearness(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best class, how well its codeword is met (1 is exactly), and its lead over the second class.

        Unlike the belief, both are low for a text in none of the languages.
        """
        if len(self.languages) == 1:
            return np.zeros(len(features), int), np.ones(len(features)), np.ones(len(features))
        met = np.clip(features @ self.weights + self.offset, -1, 1) @ self.code.T / self.code.shape[1]
        order = np.sort(met, 1)
        return met.argmax(1), order[:, -1].astype(float), (order[:, -1] - order[:, -2]).astype(float)


def train_language_model(labelled: DataFrame, per_language: int = 1500, ridge: float = 1e-3) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language, from (doc_id, text, lang).

    The sample is drawn by hash, so every run draws the same texts; their
    features, not the texts, go to the driver.  Rows without a language or
    without a letter are left out.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.filter(F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED) & has_letter(F.col("text")))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.zeros(1))
    languages = sorted(sizes)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))]),
                         F.col("lang"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in ngram_features(batch["text"]):
                yield pa.record_batch({"lang": batch["lang"].slice(first, len(x)),
                                       "x": pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())})

    drawn = usable.filter(draw < share).select("text", "lang").mapInArrow(features, "lang string, x binary").toArrow()
    y = np.searchsorted(languages, drawn["lang"].to_pylist())
    x = np.empty((len(y), BUCKETS), np.float32)
    for i, row in enumerate(drawn["x"]):
        x[i] = np.frombuffer(row.as_buffer(), np.float16)
    del drawn
    code = codewords(len(languages))
    # Every bit is a ridge regression to +1 or -1, languages weighing alike.
    weight = (1 / np.bincount(y, minlength=len(languages))[y]).astype(np.float32)
    weight /= weight.sum()
    mean, middle = weight @ x, weight @ code[y]
    root = np.sqrt(weight)[:, None]
    x -= mean
    x *= root
    gram = x.T @ x
    gram[np.diag_indices(BUCKETS)] += ridge * np.trace(gram) / 50
    weights = np.linalg.solve(gram, x.T @ (root * (code[y] - middle)).astype(np.float32))
    return LanguageModel(languages, code, weights.astype(np.float32), (middle - mean @ weights).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], lead: float = 0.1) -> DataFrame:
    """The ``keep`` columns of ``docs`` with lang_pred, lang_score and lang_ambiguous.

    A null text, one without a letter, and any text under a model without
    languages get ``und`` with score 0, not ambiguous.  lang_ambiguous says
    that the winner leads the second language by less than ``lead``.  Texts
    are read whole.
    """
    ship_package(docs.sparkSession)
    names = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, known = batch["__text"], batch["__letter"].to_numpy(zero_copy_only=False)
            best, score, ahead = (np.zeros(len(batch), t) for t in (int, float, float))
            if model.languages:
                for first, x in ngram_features(text):
                    best[first:first + len(x)], score[first:first + len(x)], ahead[first:first + len(x)] = model.predict(x)
            else:
                known = np.zeros(len(batch), bool)
            columns = {c: batch[c] for c in keep}
            yield pa.record_batch(columns | {
                "lang_pred": names.take(pa.array(np.where(known, best, len(names) - 1))),
                "lang_score": pa.array(np.where(known, score, 0.0)),
                "lang_ambiguous": pa.array(known & (ahead < lead))})

    rows = docs.select(*keep, F.col("text").alias("__text"), has_letter(F.col("text")).alias("__letter"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("lang_score", "double").add("lang_ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)


def in_known_languages(docs: DataFrame, lost: float = 0.001) -> DataFrame:
    """The documents written in one of the languages that ``docs`` is labelled with.

    A tenth of the documents is held out of the training.  The bounds for a
    text's nearness and lead are those that all but a share ``lost`` of the
    rightly identified ones among them reach.  Without labels, every document
    with a letter stays; one language alone gives nothing to tell it from.
    """
    ship_package(docs.sparkSession)
    lettered = docs.filter(has_letter(F.col("text")))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(10)) == 0
    model = train_language_model(lettered.filter(~held_out))
    if not model.languages:
        return lettered
    names = pa.array(model.languages)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in ngram_features(batch["text"]):
                best, near, lead = model.nearness(x)
                rows = batch.slice(first, len(x))
                yield pa.record_batch({c: rows[c] for c in rows.schema.names} | {
                    "__best": names.take(pa.array(best)), "__near": pa.array(near), "__lead": pa.array(lead)})

    def measured(rows: DataFrame) -> DataFrame:
        schema = rows.select("*").schema.add("__best", "string").add("__near", "double").add("__lead", "double")
        return rows.mapInArrow(measure, schema)

    near, lead = (measured(lettered.filter(held_out).select("text", "lang")).filter("__best = lang")
                  .agg(*(F.percentile_approx(c, lost, 100_000) for c in ("__near", "__lead"))).first())
    if near is None:
        return lettered
    # Sums of floats differ a little with the number of texts in a batch.
    return measured(lettered).filter((F.col("__near") >= near - 1e-4) & (F.col("__lead") >= lead - 1e-4)).select(*docs.columns)
