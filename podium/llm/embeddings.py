"""Near-duplicate vectors by cosine: random-hyperplane tables with exact checks.

Vectors whose signs agree on all hyperplanes of a table share a bucket; pairs
in a bucket are checked by their exact cosine.  The number of hyperplanes
follows the number of vectors, so buckets stay small, and the number of tables
follows from it, so that a pair at the threshold is missed with the same small
probability at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.blocks import binary, blocks_of, joined
from podium.operators.components import connected_components
from podium.session import ship_package, stage

TILE = 512


def table_shape(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """(hyperplanes per table, tables) for a number of vectors."""
    bits = min(max(math.ceil(math.log2(max(vectors, 2))) - 5, 6), 24)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def linked_pairs(x: np.ndarray, signs: np.ndarray, table: int, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at or above the threshold that share no earlier table; side says whose tile a row is of."""
    close = np.triu(x @ x.T >= threshold, 1)
    if side.any() and not side.all():
        close &= side[:, None] != side[None, :]
    i, j = np.nonzero(close)
    for earlier in range(table):
        fresh = signs[i, earlier] != signs[j, earlier]
        i, j = i[fresh], j[fresh]
    return i, j


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row of each row's component within a block."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root, new.copy())
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 0.003, seed: int = 11) -> DataFrame:
    """Per row of (vec_id, embedding): vec_id, n_links, component_id, kept.

    n_links counts the other vectors with a cosine of at least ``threshold``,
    component_id is the smallest vec_id reachable by links, and kept marks
    that vector.  No pair below the threshold is linked; one at the threshold
    is missed with a probability of at most ``missed``, closer ones far less.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different lengths with each other.
    Identical vectors are compared once and counted in full.  Every row gives
    a row, also where a vec_id is repeated.  A null vec_id names no component
    but that of a vector linked only with others without one.  Buckets of
    any size are compared in tiles of bounded size, in separate tasks.
    """
    ship_package(vectors.sparkSession)
    ids = vectors.select("vec_id", F.transform("embedding", lambda v: v.cast("double")).alias("x"))
    usable = F.coalesce(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                        & F.exists("x", lambda v: v != 0), F.lit(False))
    members = stage(ids.filter(usable).withColumn("same", F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x"))), "vectors")
    groups = stage(members.groupBy("same").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"),
                                               F.first("x").alias("x"))
                   .withColumn("lead", F.monotonically_increasing_id()), "vector-groups")
    bits, tables = table_shape(groups.count(), threshold, missed)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lead, copies = batch["lead"].to_numpy(), batch["copies"].to_numpy()
            lists = batch["x"]
            width = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy()
            begin = np.concatenate(([0], np.cumsum(width)))
            for size in np.unique(width):
                rows = np.flatnonzero(width == size)
                x = flat[begin[rows][:, None] + np.arange(size)]
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.sqrt((x * x).sum(1, keepdims=True))
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((size, bits * tables))
                marks = (x @ planes[size] > 0).reshape(len(x), tables, bits) @ (1 << np.arange(bits))
                marks = marks.astype(np.uint32)
                yield pa.record_batch({
                    "lead": pa.array(lead[rows]), "copies": pa.array(copies[rows]),
                    "unit": binary(list(x)),
                    "signs": binary(list(marks)),
                    "buckets": pa.array((marks.astype(np.int64) + (np.arange(tables) << 24) + (int(size) << 36)).tolist(),
                                        pa.list_(pa.int64()))})

    signed = stage(groups.mapInArrow(sign, "lead long, copies long, unit binary, signs binary, buckets array<long>"), "signed")
    buckets = signed.select("lead", F.explode("buckets").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    crowded = sizes.filter(F.col("size") > TILE).select("bucket", F.ceil(F.col("size") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("lead", F.lit("tile")), F.col("tiles")).cast("int")
    placed = (signed.select("lead", "copies", "unit", "signs", F.explode("buckets").alias("bucket"))
              .join(crowded, "bucket", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumn("block", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
              .select("block", F.col("bucket"), (F.col("own") > F.col("other")).alias("side"),
                      "lead", "copies", "unit", "signs"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[np.ndarray] = []
        for block in blocks_of(batches):
            if len(block) < 2:
                continue
            lead, copies = block["lead"].to_numpy(), block["copies"].to_numpy()
            table = (block["bucket"][0].as_py() >> 24) & 0xFFF
            x = joined(block["unit"], np.float64).reshape(len(lead), -1)
            signs = joined(block["signs"], np.uint32).reshape(len(lead), -1)
            order = np.argsort(lead)
            lead, copies = lead[order], copies[order]
            i, j = linked_pairs(x[order], signs[order], table, block["side"].to_numpy()[order], threshold)
            if len(i):
                links = np.bincount(i, copies[j], len(lead)) + np.bincount(j, copies[i], len(lead))
                some = links > 0
                out.append(np.stack((lead, links.astype(np.int64), lead[_roots(len(lead), i, j)]))[:, some])
            if len(out) > 1000:
                yield pa.record_batch(list(np.concatenate(out, 1)), ["lead", "links", "root"])
                out = []
        if out:
            yield pa.record_batch(list(np.concatenate(out, 1)), ["lead", "links", "root"])

    found = stage(placed.repartition("block").sortWithinPartitions("block")
                  .mapInArrow(compare, "lead long, links long, root long"), "links")
    component = connected_components(found.select("lead", "root"))
    per_group = (groups.select("same", "smallest", "lead", "copies")
                 .join(found.groupBy("lead").agg(F.sum("links").alias("links")), "lead", "left")
                 .join(component.withColumnRenamed("node", "lead"), "lead", "left")
                 .withColumn("component", F.coalesce("component", "lead"))
                 .select("same", "smallest", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    per_group = stage(per_group, "linked-groups")
    names = per_group.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = per_group.join(names, "component").select("same", "n_links", "component_id")
    linked = members.select("vec_id", "same").join(named, "same").select("vec_id", "n_links", "component_id")
    alone = ids.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
