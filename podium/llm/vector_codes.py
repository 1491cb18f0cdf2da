"""Compression of vectors to short codes by one codebook per part of the vector.

A vector is scaled to integers and cut into equal parts; each part is written
as the index of the nearest entry in the codebook of its position.  Entries
are found with a geometric near-neighbour access tree: a node's split points
store the range of their distances to the entries below every child, and a
child is skipped for the vectors whose own distances rule it out.  All
decisions between entries are made on exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import ship_package, stage

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 20
SPLITS = 8
SLACK = 1e-12


class SplitPointTree:
    """Nearest entry of a codebook, ties to the lower index."""

    def __init__(self, entries: np.ndarray, rows: np.ndarray | None = None):
        """``entries``: all entries as integers; ``rows``: the indexes of those below this node."""
        rows = np.arange(len(entries)) if rows is None else rows
        splits = rows[:1]
        gap = self._squares(entries[rows], entries[splits[0]])
        while len(splits) < min(SPLITS, len(rows)):
            far = int(gap.argmax())
            if not gap[far]:
                break
            splits = np.append(splits, rows[far])
            gap = np.minimum(gap, self._squares(entries[rows], entries[rows[far]]))
        # Equal entries never win against the lowest of them.
        rest = rows[gap > 0]
        self.splits, self.points, self.children = splits, entries[splits], []
        away = np.sqrt(np.stack([self._squares(entries[rest], p) for p in self.points]).astype(float))
        home = away.argmin(0) if len(rest) else np.zeros(0, int)
        for child in np.unique(home):
            own = away[:, home == child]
            self.children.append((own.min(1) * (1 - SLACK), own.max(1) * (1 + SLACK),
                                  SplitPointTree(entries, rest[home == child])))

    @staticmethod
    def _squares(x: np.ndarray, point: np.ndarray) -> np.ndarray:
        return ((x - point) ** 2).sum(-1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest entry, squared distance) of every row of integers."""
        best, least = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
        self._search(x, np.arange(len(x)), best, least)
        return best, least

    def _search(self, x: np.ndarray, at: np.ndarray, best: np.ndarray, least: np.ndarray) -> None:
        own = x[at]
        squares = np.stack([self._squares(own, p) for p in self.points])
        for entry, d in zip(self.splits, squares):
            better = (d < least[at]) | ((d == least[at]) & (entry < best[at]))
            best[at[better]], least[at[better]] = entry, d[better]
        if self.children:
            away = np.sqrt(squares.astype(float))
        for low, high, child in self.children:
            reach = np.sqrt(least[at].astype(float)) * (1 + SLACK)
            out = ((away * (1 - SLACK) > high[:, None] + reach) | (low[:, None] > away * (1 + SLACK) + reach)).any(0)
            if not out.all():
                child._search(x, at[~out], best, least)


def _parts(column: pa.Array) -> np.ndarray:
    """(rows, parts, width) integers of a column of vectors of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(column), PARTS, -1)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry becomes the mean of its parts, rounded down."""
    size, width = books.shape[1:]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitPointTree(book) for book in books]
        sums = np.zeros((PARTS, size, width + 1), np.int64)
        for batch in batches:
            x = _parts(batch["embedding"])
            for part, tree in enumerate(trees):
                near = tree.nearest(x[:, part])[0]
                np.add.at(sums[part], near, np.pad(x[:, part], ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": pa.array(slots), "total": pa.array(sums.ravel()[slots])})

    found = rows.select("embedding").mapInArrow(gather, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(PARTS * size * (width + 1), np.int64)
    sums[found["slot"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(PARTS, size, width + 1)
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, code, error, label_error, codebooks_sha256.

    Vectors that are null or have a null or non-finite component are left out.
    The codebooks start from the 64 smallest vec_ids and are refined twice
    over all vectors.  error is the squared distance between a vector and its
    code, label_error its sum over equal labels, nulls together.  Rows that
    repeat a vec_id are rows of their own; a null vec_id is the largest.

    The length of the vector with the smallest vec_id counts, if it is a
    multiple of 16.  Vectors of another length, and those with a component of
    2**20 or more, whose distances would leave the range of exact integers,
    have a null code and error and no part in the codebooks.  An empty table
    gives an empty one.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.select("vec_id", "embedding", "label").filter(F.coalesce(usable, F.lit(False)))
    small = F.forall("embedding", lambda v: F.abs(v) < LARGEST)
    first = (kept.filter((F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0) & small)
             .orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(1).select(F.size("embedding")).first())
    length = first[0] if first else 0
    fits = (F.size("embedding") == length) & (F.size("embedding") > 0) & small
    rows = kept.filter(fits)
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    books = np.zeros((PARTS, 0, 1), np.int64)
    if len(start):
        books = _parts(start["embedding"].combine_chunks()).transpose(1, 0, 2)
        for _ in range(ROUNDS):
            books = _refined(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitPointTree(book) for book in books] if books.size else []
        for batch in batches:
            x = _parts(batch["embedding"])
            found = [tree.nearest(x[:, part]) for part, tree in enumerate(trees)]
            marks = np.stack([f[0] for f in found], 1).astype(np.uint8)
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"],
                                   "code": pa.array([m.tobytes().hex() for m in marks], pa.string()),
                                   "error": pa.array(sum(f[1] for f in found))})

    schema = kept.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    coded = rows.mapInArrow(encode, schema).unionByName(
        kept.filter(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")))
    coded = stage(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
