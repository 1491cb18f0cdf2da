"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is split into segments.  Codes within r bits of a query in some
segment are found by table look-up; after radius r every code closer than
(r + 1) times the number of segments has been seen.  The radius grows until
the k-th best verified distance lies inside that zone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.blocks import blocks_of
from podium.session import ship_package, stage

SEGMENTS, WIDTH = 8, 8
DATA_ROWS, QUERY_ROWS = 1 << 14, 1 << 11
_VALUES = np.arange(1 << WIDTH)
_MASKS = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(WIDTH + 1)]


class CodeIndex:
    """Codes of one block, listed by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes, n = ids, codes, len(ids)
        parts = codes.view(np.uint8).reshape(n, SEGMENTS)
        self.order = np.concatenate([np.argsort(parts[:, s], kind="stable") for s in range(SEGMENTS)])
        counts = np.concatenate([np.bincount(parts[:, s], minlength=1 << WIDTH) for s in range(SEGMENTS)])
        self.start = np.concatenate(([0], np.cumsum(counts)))

    def nearest(self, own_id: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes but the query's own row; ties go to smaller ids."""
        values = np.array([code], np.uint64).view(np.uint8).astype(np.int64) + (np.arange(SEGMENTS) << WIDTH)
        seen = np.zeros(len(self.ids), bool)
        for radius in range(WIDTH + 1):
            cell = (values[:, None] ^ _MASKS[radius]).ravel()
            count = self.start[cell + 1] - self.start[cell]
            base = np.repeat(self.start[cell] - (np.cumsum(count) - count), count)
            seen[self.order[base + np.arange(len(base))]] = True
            rows = np.flatnonzero(seen)
            rows = rows[self.ids[rows] != own_id]
            far = np.bitwise_count(self.codes[rows] ^ code)
            covered = SEGMENTS * (radius + 1) - 1
            if radius == WIDTH or (len(rows) >= k and np.count_nonzero(far <= covered) >= k):
                best = np.lexsort((self.ids[rows], far))[:k]
                return self.ids[rows][best], far[best].astype(np.int32)
        raise AssertionError("the last radius covers all codes")


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code) from (vec_id, embedding): a bit for the sign of each component.

    Component i goes to bit i modulo 64; longer vectors add up those that
    share a bit.  Rows with a null, empty or partly null vector are left out.
    """
    value = F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda code, bit: code.bitwiseOR(F.when(
            F.aggregate(F.filter("embedding", lambda v, i: i % 64 == bit), F.lit(0.0), lambda a, v: a + v) > 0,
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))))
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull())
    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", value.alias("code"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, place, vec_id, distance): the k nearest codes of every query, exactly.

    Both tables hold (vec_id, code long).  Codes and queries meet in blocks of
    bounded size; each block pair gives k rows a query at most, merged in the
    end.  A query's own vec_id is no neighbour.  Equal distances go to the
    smaller vec_id; fewer than k other rows give fewer neighbours.  Rows with a
    null code or id are left out.
    """
    ship_package(codes.sparkSession)
    codes, queries = (d.select("vec_id", "code").dropna() for d in (codes, queries))
    sides = max(1, -(-codes.count() // DATA_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, others = (sides[1], sides[0]) if asks else sides
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        rows = rows.select("vec_id", "code", mine.alias("mine"), other.alias("other"))
        code_block, query_block = ("other", "mine") if asks else ("mine", "other")
        return rows.select((F.col(code_block) * sides[1] + F.col(query_block)).alias("block"), F.lit(asks).alias("asks"), "vec_id", "code")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            asks = block["asks"].to_numpy()
            ids, own = block["vec_id"].to_numpy(), block["code"].to_numpy().astype(np.int64).view(np.uint64)
            if asks.all() or not asks.any():
                continue
            index = CodeIndex(ids[~asks], own[~asks])
            found = [(q, *index.nearest(q, c, k)) for q, c in zip(ids[asks], own[asks])]
            yield pa.record_batch({
                "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                "vec_id": pa.array(np.concatenate([f[1] for f in found])),
                "distance": pa.array(np.concatenate([f[2] for f in found]))})

    near = stage(dealt(codes, False).unionByName(dealt(queries.distinct(), True))
                 .repartition("block").sortWithinPartitions("block")
                 .mapInArrow(search, "query_id long, vec_id long, distance int"), "near-codes")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return near.withColumn("place", place).filter(F.col("place") <= k).select("query_id", "place", "vec_id", "distance")
