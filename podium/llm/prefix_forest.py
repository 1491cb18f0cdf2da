"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Every tree gives a vector a long string of bits, one for the side of each of
its random hyperplanes.  Rows in the order of their strings are the tree: the
rows that share a prefix with a query stand together.  A query descends to its
longest matches and then ascends in all trees at once, giving up one bit at a
time, until it has seen enough candidates.  How many are enough is measured
on a bounded sample of queries, against all rows.

The strings are hashes of directions.  To find the largest inner products, a
row gets one more component that brings all rows to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.blocks import binary, blocks_of, joined
from podium.session import ship_package, stage

TREES, DEPTH = 10, 24
SAMPLE = 128
TILE = 1 << 13
ASKING = 256


@dataclass
class Forest:
    """Hyperplanes for vectors of one length; ``longest`` is the largest norm of all rows."""

    longest: float
    seed: int = 17

    def strings(self, x: np.ndarray, asks: bool) -> np.ndarray:
        """(rows, trees) hash strings as integers, the first bit highest."""
        norm = np.sqrt((x * x).sum(1, keepdims=True))
        if asks:
            x = np.pad(x / norm, ((0, 0), (0, 1)))
        else:
            x = np.concatenate((x / self.longest, np.sqrt(np.maximum(0, 1 - (norm / self.longest) ** 2))), 1)
        planes = np.random.default_rng(self.seed).standard_normal((x.shape[1], TREES * DEPTH))
        return (x @ planes > 0).reshape(len(x), TREES, DEPTH) @ (1 << np.arange(DEPTH)[::-1])


def shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of strings."""
    return DEPTH - np.frexp((a ^ b).astype(float))[1]


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k largest of every row and all that are as large but for rounding."""
    if scores.shape[1] > k:
        bound = np.partition(scores, scores.shape[1] - k, 1)[:, -k]
        return np.nonzero(scores >= (bound - 1e-12 * (1 + np.abs(bound)))[:, None])
    return np.nonzero(np.ones(scores.shape, bool))


def _vectors(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    return joined(column, np.float64).reshape(rows, -1)


def _calibrate(rows: DataFrame, forest: Forest, k: int, recall: float) -> tuple[int, int]:
    """(candidates a query needs, least depth) for the wanted share of true neighbours.

    A fixed number of queries is compared with every row.
    """
    sample = (rows.filter("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
              .orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLE).toArrow())
    n = len(sample)
    asking = _vectors(sample["vector"], n)
    own, strings = sample["vec_id"].to_numpy(), forest.strings(asking, True)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((n, DEPTH + 1), np.int64)
        # Score, vec_id and depth of each query's best rows so far.
        best, names, deep = np.full((n, k), -np.inf), np.zeros((n, k), np.int64), np.zeros((n, k), np.int64)
        slot = np.arange(n)[:, None] * (DEPTH + 1)
        for batch in batches:
            for a in range(0, len(batch), 2048):
                part = batch.slice(a, 2048)
                x, ids = _vectors(part["vector"], len(part)), part["vec_id"].to_numpy()
                hashes = forest.strings(x, False)
                depth = np.zeros((n, len(x)), int)
                for tree in range(TREES):
                    shared = shared_bits(strings[:, tree, None], hashes[None, :, tree])
                    seen += np.bincount((slot + shared).ravel(), minlength=seen.size).reshape(seen.shape)
                    depth = np.maximum(depth, shared)
                scores = np.concatenate((best, np.where(own[:, None] == ids, -np.inf, asking @ x.T)), 1)
                top = np.argpartition(-scores, k - 1, 1)[:, :k]
                best = np.take_along_axis(scores, top, 1)
                names, deep = (np.take_along_axis(np.concatenate((old, np.broadcast_to(new, depth.shape)), 1), top, 1)
                               for old, new in ((names, ids), (deep, depth)))
        q, place = np.nonzero(best > -np.inf)
        yield pa.record_batch({"query": pa.array(q), "score": pa.array(best[q, place]), "vec_id": pa.array(names[q, place]),
                               "depth": pa.array(deep[q, place]), "n": pa.array(np.zeros(len(q), np.int64))})
        q, depth = np.nonzero(seen)
        yield pa.record_batch({"query": pa.array(q), "score": pa.array(np.zeros(len(q)), mask=np.ones(len(q), bool)),
                               "vec_id": pa.array(q), "depth": pa.array(depth), "n": pa.array(seen[q, depth])})

    found = stage(rows.select("vec_id", "vector").mapInArrow(look, "query long, score double, vec_id long, depth long, n long"), "sample-search")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = found.filter("score is not null").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).toArrow()
    counts = found.filter("score is null").groupBy("query", "depth").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((n, DEPTH + 1), np.int64)
    seen[counts["query"].to_numpy(), counts["depth"].to_numpy()] = counts["n"].to_numpy()
    seen = seen[:, ::-1].cumsum(1)[:, ::-1]
    query, depth = true["query"].to_numpy(), true["depth"].to_numpy()
    wanted = k
    while True:
        # seen falls with depth: the deepest place that still shows enough.
        stop = np.maximum((seen >= wanted).sum(1) - 1, 0)
        if not len(query) or (depth >= stop[query]).mean() >= recall or not stop.any():
            return wanted, int(stop.min())
        wanted = wanted * 5 // 4 + 1


def _stops(rows: DataFrame, wanted: int, least: int) -> DataFrame:
    """Per query vector the depth at which the ascent ends: where all trees together show ``wanted`` rows.

    Only strings and their counts are shuffled.  Rows of one string are one
    row here, so a block has at most 2 ** (DEPTH - least) of them.
    """
    depths = range(least, DEPTH + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            query, string, n = (block[c].to_numpy() for c in ("query", "string", "n"))
            asks = n == 0
            if not asks.any():
                continue
            own, total = string[~asks], np.concatenate(([0], np.cumsum(n[~asks])))
            seen = {}
            for depth in depths:
                low = string[asks] >> (DEPTH - depth) << (DEPTH - depth)
                a, b = np.searchsorted(own, low), np.searchsorted(own, low + (1 << (DEPTH - depth)))
                seen[f"d{depth}"] = pa.array(total[b] - total[a])
            yield pa.record_batch({"query": pa.array(query[asks])} | seen)

    strings = rows.select("asks", "query", F.posexplode("strings").alias("tree", "string"))
    asked = rows.filter("asks").select("query", F.posexplode("asked").alias("tree", "string")).distinct()
    both = (strings.groupBy("tree", "string").agg(F.count("*").alias("n")).withColumn("query", F.lit(0).cast("long"))
            .unionByName(asked.withColumn("n", F.lit(0).cast("long"))))
    block = F.col("tree") * (1 << DEPTH) + F.shiftright("string", DEPTH - least)
    seen = (both.withColumn("block", block).repartition("block").sortWithinPartitions("block", "string")
            .mapInArrow(count, "query long, " + ", ".join(f"d{d} long" for d in depths))
            .groupBy("query").agg(*(F.sum(f"d{d}").alias(f"d{d}") for d in depths)))
    stop = F.coalesce(*(F.when(F.col(f"d{d}") >= wanted, d) for d in reversed(depths)), F.lit(least))
    return seen.select("query", stop.alias("stop"))


def _search(rows: DataFrame, stops: DataFrame, depth: int, k: int) -> DataFrame:
    """The k best rows for every query vector in every block that its prefixes reach."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's queries come first; its rows follow in the order of their strings, a batch at a time.
        block, asking = None, []
        for batch in batches:
            keys = batch["block"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if keys[a] != block:
                    block, asking = keys[a], []
                part = batch.slice(a, b - a)
                asks = int(part["asks"].to_numpy(zero_copy_only=False).sum())
                if asks:
                    asking.append(part.slice(0, asks))
                part = part.slice(asks)
                if len(part) and asking:
                    for own in asking:
                        for c in range(0, len(own), ASKING):
                            yield from _compare(own.slice(c, ASKING), part, k)

    fields = ["tree", "string", "asks", "query", "vec_id", "stop", "vector"]
    data = rows.select(F.posexplode("strings").alias("tree", "string"), F.lit(False).alias("asks"), "query", "vec_id",
                       F.lit(0).alias("stop"), "vector").withColumn("cell", F.shiftright("string", DEPTH - depth))
    cells = data.groupBy("tree", "cell").agg(F.count("*").alias("n")).filter(F.col("n") > 4 * TILE)
    crowded = cells.select("tree", "cell", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    questions = (rows.filter("asks").groupBy("query").agg(F.first("asked").alias("asked"), F.first("vector").alias("vector"))
                 .join(stops, "query")
                 .select(F.posexplode("asked").alias("tree", "string"), F.lit(True).alias("asks"), "query",
                         F.lit(0).cast("long").alias("vec_id"), "stop", "vector"))
    wide = F.greatest(F.lit(depth) - F.col("stop"), F.lit(0))
    start = F.expr(f"shiftleft(shiftright(string, {DEPTH} - least(stop, {depth})), greatest({depth} - stop, 0))")
    questions = questions.withColumn("cell", F.explode(F.sequence(start, start + F.call_function("shiftleft", F.lit(1).cast("long"), wide) - 1)))
    tiles = F.coalesce("tiles", F.lit(1))
    data = data.join(crowded, ["tree", "cell"], "left").withColumn("tile", F.pmod(F.xxhash64("vec_id"), tiles))
    questions = questions.join(crowded, ["tree", "cell"], "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), tiles.cast("long") - 1)))
    placed = data.select("cell", "tile", *fields).unionByName(questions.select("cell", "tile", *fields))
    return (placed.select(F.xxhash64("tree", "cell", "tile").alias("block"), *fields)
            .repartition("block").sortWithinPartitions("block", F.desc("asks"), "string")
            .mapInArrow(compare, "query long, vec_id long, score double"))


def _compare(own: pa.RecordBatch, part: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """The k best of ``part`` for every query in ``own``, among rows that share enough bits with it."""
    q, x = _vectors(own["vector"], len(own)), _vectors(part["vector"], len(part))
    drop = DEPTH - own["stop"].to_numpy().astype(np.int64)
    prefix, string = own["string"].to_numpy() >> drop << drop, part["string"].to_numpy()
    a, b = np.searchsorted(string, prefix), np.searchsorted(string, prefix + (1 << drop))
    low, high = a.min(), b.max()
    if low >= high:
        return
    scores = q @ x[low:high].T
    place = np.arange(low, high)
    scores[(place < a[:, None]) | (place >= b[:, None])] = -np.inf
    i, j = _best(scores, k)
    live = scores[i, j] > -np.inf
    i, j = i[live], j[live] + low
    # The products of a block depend on its shape in the last digit; these do not.
    yield pa.record_batch({"query": pa.array(own["query"].to_numpy()[i]), "vec_id": pa.array(part["vec_id"].to_numpy()[j]),
                           "score": pa.array(np.einsum("ij,ij->i", q[i], x[j]))})


def nearest_by_product(vectors: DataFrame, asks: str, k: int = 20, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): rows with the largest inner product for every query.

    ``vectors`` hold (vec_id, embedding); ``asks`` is the SQL condition that
    makes a row a query.  A query's own vec_id is no neighbour of it.  Equal
    scores go to the smaller vec_id; with fewer than k other rows, all are
    returned.  Scores are exact; of the true neighbours, about the share
    ``recall`` is found, as measured on up to 128 queries against all rows.

    Rows without a vec_id and vectors that are null, zero or empty or hold a
    null or non-finite component take no part; of several lengths, that of
    the smallest vec_id counts.  Rows that repeat both vec_id and vector are
    one.  A repeated vec_id with several vectors is a neighbour once, by its
    best, and as a query gives the best for any of its vectors.  Of equal
    vectors, the k + 1 smallest vec_ids are enough to answer every query
    exactly, so only those are searched; each of them is still found by name.
    """
    ship_package(vectors.sparkSession)
    usable = (F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0))
    given = (vectors.select("vec_id", F.transform("embedding", lambda v: v.cast("double")).alias("x"), F.expr(asks).alias("asks"))
             .filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))))
    least = given.orderBy("vec_id", "x").select(F.size("x")).first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if least is None:
        return empty
    given = stage(given.filter(F.size("x") == least[0]).withColumn("asks", F.coalesce("asks", F.lit(False)))
                  .withColumn("query", F.xxhash64("x")), "product-vectors")
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    forest = Forest(given.agg(F.max(norm)).first()[0])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch({"vec_id": batch["vec_id"], "asks": batch["asks"], "query": batch["query"], "vector": binary(list(x)),
                                   "strings": pa.array(list(forest.strings(x, False)), pa.list_(pa.int64())),
                                   "asked": pa.array(list(forest.strings(x, True)), pa.list_(pa.int64()))})

    first = F.row_number().over(Window.partitionBy("query").orderBy("vec_id"))
    asking = given.filter("asks").select("query", F.col("vec_id").alias("query_id")).distinct()
    single = given.groupBy("vec_id", "query").agg(F.max("asks").alias("asks"), F.first("x").alias("x"))
    few = single.withColumn("copy", first).filter(F.col("copy") <= k + 1).drop("copy", "asks")
    few = few.join(asking.select("query").distinct().withColumn("asks", F.lit(True)), "query", "left").na.fill(False, ["asks"])
    rows = stage(few.mapInArrow(describe, "vec_id long, asks boolean, query long, vector binary, strings array<long>, asked array<long>"), "hashed-vectors")
    if rows.filter("asks").isEmpty():
        return empty
    wanted, shallow = _calibrate(rows, forest, k, recall)
    depth = min(max(shallow, int(np.ceil(np.log2(rows.count() / TILE)))), DEPTH)
    found = stage(_search(rows, stage(_stops(rows, wanted, shallow), "depths"), depth, k + 1), "products")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = found.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asking.join(near, "query").filter("query_id <> vec_id")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
