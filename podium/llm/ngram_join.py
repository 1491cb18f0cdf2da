"""Exact Jaccard join of documents on word n-grams by prefix trees.

Documents whose sets of n-grams overlap enough are linked.  The join

1. gives every document its set of n-gram hashes and compares equal sets once;
2. drops sets that cannot have a partner, as too few of their first n-grams
   (in hash order) occur in any other set;
3. orders the n-grams of what is left from rare to common, and joins sets that
   share one of their rare n-grams into families: two linked sets always do;
4. stores the sets of a family in a trie, in one order for all, and walks it
   with each set: documents under one node share the overlap counted so far,
   and a subtree is left when its remaining length cannot reach the bound, or
   when all of it is already connected to the set.

Large families are split into tiles of bounded size.  Tiles are first joined
with a few members that all of them get, then with each other where they are
not connected yet, so a large group of near copies costs no pairwise work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.blocks import binary, blocks_of, joined, whole_groups
from podium.llm.wordhash import hash_words, shingle_hashes
from podium.operators.components import connected_components
from podium.session import ship_package, stage

TILE = 256
HUBS = 12
SHARD_TOKENS = 2_000_000
SPARE = 0.1
BITMAP_BITS = 26


@dataclass(frozen=True)
class Overlap:
    """The bound part / whole on the Jaccard similarity, in whole numbers."""

    part: int = 75
    whole: int = 100

    def reached(self, common: int, sizes: int) -> bool:
        """Whether sets of ``sizes`` elements together with ``common`` shared ones are linked."""
        return (self.whole + self.part) * common >= self.part * sizes

    def spare(self, n: np.ndarray) -> np.ndarray:
        """How many elements a set of n may lack in a linked one."""
        return n - -(-n * self.part // self.whole)


    def partner(self, element: np.ndarray, n: np.ndarray, place: np.ndarray, members: np.ndarray) -> np.ndarray:
        """For kinds of sets, sorted by element and size n, a possible partner up to that size, or -1.

        ``place`` is where the element, the first shared one, stands in the set.
        All kinds that can be linked with each other at an element are connected
        through these partners: the partner chosen accepts the largest sets, so
        it also suits every other partner of the same kind.
        """
        at, step = np.arange(len(n)), 1 << 32
        fresh = np.concatenate(([True], element[1:] != element[:-1]))
        base = np.cumsum(fresh) * step  # keeps running maxima and searches within an element
        start = np.maximum.accumulate(np.where(fresh, at, 0))
        largest = np.maximum((self.whole * n - (self.part + self.whole) * place) // self.part, 0)
        best = np.maximum.accumulate(base + largest)
        holder = np.maximum.accumulate(np.where(np.concatenate(([True], best[1:] > best[:-1])), at, 0))
        upto = np.minimum(np.searchsorted(base + n, base + np.minimum(n, largest), "right"), at) - 1
        found = np.where((upto >= start) & (best[upto] >= base + n), holder[upto], -1)
        return np.where((found < 0) & (members > 1) & (largest >= n), at, found)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct n-gram hashes of each text) in runs; A-Z are folded."""
    for words in hash_words(column):
        hashes, bounds = shingle_hashes(words, width)
        yield words.first, [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def set_key(elements: np.ndarray) -> int:
    """64-bit identity of a set of hashes."""
    turned = elements * np.uint64(0xD6E8FEB86659FD93)
    return int((elements ^ (turned >> np.uint64(32)) * turned).sum().astype(np.int64))


class Trie:
    """Sets of ranks, sorted; a node is a run of sets with a common beginning."""

    def __init__(self, sets: list[np.ndarray], bound: Overlap):
        order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        self.order, self.sets, self.bound = np.array(order), [sets[i] for i in order], bound
        self.sizes = np.array([len(s) for s in self.sets])
        self.shared = np.zeros(len(order), int)
        for i, (a, b) in enumerate(zip(self.sets, self.sets[1:]), 1):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared[i] = differ[0] if len(differ) else n
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, low: int, high: int) -> tuple:
        """Depth at its end, smallest and largest set below, children."""
        if (low, high) not in self.nodes:
            if high - low == 1:
                depth, children = len(self.sets[low]), []
            else:
                inner = self.shared[low + 1:high]
                depth = int(inner.min())
                cuts = [low, *(low + 1 + np.flatnonzero(inner == depth)).tolist(), high]
                children = list(zip(cuts, cuts[1:]))
            self.nodes[low, high] = depth, int(self.sizes[low:high].min()), int(self.sizes[low:high].max()), children
        return self.nodes[low, high]

    def components(self, ranks: int) -> np.ndarray:
        """Label of each set, in the given order; linked sets share theirs."""
        label = np.arange(len(self.sets))
        inside = np.zeros(ranks + 1, bool)
        part, whole = self.bound.part, self.bound.whole
        for at, own in enumerate(self.sets):
            inside[own] = True
            n = len(own)
            todo = [(0, len(self.sets), 0, 0)]
            while todo:
                low, high, begin, common = todo.pop()
                mine = label[at]
                if (label[low:high] == mine).all():
                    continue
                depth, least, most, children = self.node(low, high)
                run = self.sets[low][begin:depth]
                if len(run):
                    common += int(np.count_nonzero(inside[run]))
                    left = n - int(np.searchsorted(own, run[-1], "right"))
                else:
                    left = n - (int(np.searchsorted(own, self.sets[low][depth - 1], "right")) if depth else 0)
                if ((part + whole) * (common + left) < part * (n + least)
                        or whole * most < part * n + (part + whole) * (depth - common)
                        or part * least > whole * n):
                    continue
                if high - low == 1:
                    if self.bound.reached(common, n + least):
                        label[label == label[low]] = mine
                    continue
                todo += [(a, b, depth, common) for a, b in children]
            inside[own] = False
        out = np.empty(len(label), int)
        out[self.order] = label
        return out


def block_links(keys: np.ndarray, sets: list[np.ndarray], bound: Overlap) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the linked sets of a block, each to the first of its component."""
    elements, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(elements), int)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(elements))  # common first: long shared paths
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    label = Trie([np.sort(s) for s in np.split(rank[inverse], cuts)], bound).components(len(elements))
    _, first, of = np.unique(label, return_index=True, return_inverse=True)
    other = first[of] != np.arange(len(keys))
    return keys[other], keys[first[of]][other]


def _join_blocks(bound: Overlap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            keys = block["key"].to_numpy()
            if len(keys) > 1:
                sets = [np.frombuffer(e, np.uint64) for e in block["elements"].to_pylist()]
                a, b = block_links(keys, sets, bound)
                if len(a):
                    yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _scatter(rows: list[tuple[int, np.ndarray]], shards: int) -> pa.RecordBatch:
    """Elements of sets dealt to shards by their upper bits; the lower 32 bits stay."""
    keys = np.array([k for k, _ in rows], np.int64)
    sizes = np.array([len(e) for _, e in rows])
    elements = np.concatenate([e for _, e in rows])
    shard = ((elements >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    out = defaultdict(list)
    for s in np.flatnonzero(np.diff(cuts)):
        part = order[cuts[s]:cuts[s + 1]]
        owners, counts = np.unique(owner[part], return_counts=True)
        out["block"].append(s)
        out["keys"].append(keys[owners].tobytes())
        out["sizes"].append(counts.astype(np.uint32).tobytes())
        out["elements"].append(elements[part].astype(np.uint32).tobytes())
    return pa.record_batch({"block": pa.array(out["block"], pa.int64())}
                           | {c: pa.array(out[c], pa.binary()) for c in ("keys", "sizes", "elements")})


SCATTERED = "block long, keys binary, sizes binary, elements binary"


def _frequencies(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, elements, number of sets with the element) of a shard, one row per set and element."""
    keys = np.repeat(joined(block["keys"], np.int64), joined(block["sizes"], np.uint32))
    elements = joined(block["elements"], np.uint32)
    order = np.lexsort((elements, keys))
    keys, elements = keys[order], elements[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (elements[1:] != elements[:-1])
    keys, elements = keys[fresh], elements[fresh]
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    return keys, elements, counts[inverse]


def _possible(docs: DataFrame, sets: DataFrame, width: int, bound: Overlap) -> DataFrame:
    """(key, lead, n) of the sets that may have a partner.

    Linked sets share at least as many of their first elements as the spare
    part below; a set with fewer elements known to any other set has no partner.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    shards = int(max(64, total * 0.4 // SHARD_TOKENS))

    def first_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for _, texts in shingle_sets(batch["text"], width):
                for s in texts:
                    if len(s):
                        part = s[:int(bound.spare(len(s)) + -(-len(s) * SPARE // 1))]
                        rows.append((set_key(s), part))
                        held += len(part)
                if held > 1_000_000:
                    yield _scatter(rows, shards)
                    rows, held = [], 0
        if rows:
            yield _scatter(rows, shards)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            keys, _, counts = _frequencies(block)
            keys, found = np.unique(keys[counts > 1], return_counts=True)
            yield pa.record_batch([pa.array(keys), pa.array(found)], ["key", "known"])

    counted = (docs.select("text").mapInArrow(first_elements, SCATTERED)
               .repartition("block").sortWithinPartitions("block").mapInArrow(known, "key long, known long")
               .groupBy("key").agg(F.sum("known").alias("known")))
    least = F.ceil(F.col("n") * (SPARE * bound.part / bound.whole) - 1e-9)
    return sets.join(counted, "key").filter(F.col("known") >= least).select("key", "lead", "n")


def _slot(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - BITMAP_BITS)


def _bitmap(values: DataFrame) -> np.ndarray:
    """A bit for every slot that some value of the column falls into: 8 MB however many there are.

    It lets tasks pass over most documents that are not asked for; the few
    others that pass cost some work and change nothing.
    """
    slots = values.select(_slot(F.col(values.columns[0])).alias("slot"))
    found = (slots.groupBy(F.shiftright("slot", 3).alias("byte"))
             .agg(F.expr("bit_or(shiftleft(1, cast(slot & 7 as int)))").cast("int").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def _families(sets: DataFrame, bound: Overlap) -> DataFrame:
    """(key, family) of sets (key, elements) that share one of their rarest elements with another.

    Of the elements in order of frequency, two linked sets share one of those
    that either may lack and the next.  If the first one they share is at a
    late place in both, too few are left to reach the bound; sets without a
    possible partner at an element are not joined there.
    """
    total = sets.agg(F.sum(F.length("elements"))).first()[0] or 0
    shards = int(max(64, total // 8 // SHARD_TOKENS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, np.frombuffer(e, np.uint64)) for k, e in zip(batch["key"].to_pylist(), batch["elements"].to_pylist())]
            for i in range(0, len(rows), 1000):
                yield _scatter(rows[i:i + 1000], shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            keys, elements, counts = _frequencies(block)
            shard = block["block"][0].as_py()
            cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            spans = list(zip(cuts, cuts[1:]))
            yield pa.record_batch({
                "block": pa.array(keys[cuts[:-1]]), "shard": pa.array([shard] * len(spans), pa.int64()),
                "elements": binary([elements[a:b] for a, b in spans]),
                "counts": binary([counts[a:b].astype(np.uint32) for a, b in spans])})

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in blocks_of(batches):
            counts = joined(own["counts"], np.uint32)
            per = [len(c) // 4 for c in own["counts"].to_pylist()]
            element = joined(own["elements"], np.uint32).astype(np.int64) + (np.repeat(own["shard"].to_numpy(), per) << 32)
            order = np.lexsort((element, counts))[:int(bound.spare(len(counts))) + 1]
            place = np.flatnonzero(counts[order] > 1)
            if len(place):
                yield pa.record_batch({
                    "element": pa.array(element[order[place]]), "place": pa.array(place),
                    "n": pa.array(np.full(len(place), len(counts))),
                    "key": pa.array(np.full(len(place), own["block"][0].as_py()))})

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kinds in whole_groups(batches, "element"):
            element, n, place, lead, many = (kinds[c].to_numpy() for c in ("element", "n", "place", "lead", "members"))
            to = bound.partner(element, n, place, many)
            live = to >= 0
            if live.any():
                yield pa.record_batch({"element": element[live], "n": n[live], "place": place[live],
                                       "to": lead[to[live]], "lead": lead[live]})

    rare = stage(sets.select("key", "elements").mapInArrow(deal, SCATTERED)
                 .repartition("block").sortWithinPartitions("block")
                 .mapInArrow(count, "block long, shard long, elements binary, counts binary")
                 .repartition("block").sortWithinPartitions("block")
                 .mapInArrow(rarest, "element long, place long, n long, key long"), "rare-elements")
    kinds = (rare.groupBy("element", "n", "place").agg(F.min("key").alias("lead"), F.count("*").alias("members"))
             .repartition("element").sortWithinPartitions("element", "n", "place")
             .mapInArrow(partners, "element long, n long, place long, to long, lead long"))
    kinds = stage(kinds, "partners")
    edges = (rare.join(kinds, ["element", "n", "place"]).select("key", "lead")
             .unionByName(kinds.select(F.col("to").alias("key"), "lead")).filter("key <> lead").distinct())
    return (connected_components(edges)
            .select(F.col("node").alias("key"), F.col("component").alias("family")))


def _linked(sets: DataFrame, families: DataFrame, bound: Overlap) -> DataFrame:
    """Edges (a, b) that connect exactly the linked sets of every family."""
    join = _join_blocks(bound)
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    placed = (families.join(sizes, "family")
              .withColumn("tiles", F.ceil(F.col("size") / TILE).cast("int"))
              .withColumn("tile", F.pmod(F.xxhash64("key", F.lit("tile")), F.col("tiles")).cast("int"))
              .withColumn("hub", (F.col("tiles") > 1) & (F.pmod(F.xxhash64("key", F.lit("hub")), F.col("size")) < HUBS)))
    placed = stage(placed, "families")

    def joined_tiles(tiles: DataFrame) -> DataFrame:
        return (tiles.join(sets.select("key", "elements"), "key").select("block", "key", "elements")
                .repartition("block").sortWithinPartitions("block").mapInArrow(join, "a long, b long"))

    tiles = F.when(F.col("hub"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array("tile"))
    edges = stage(joined_tiles(placed.withColumn("in", F.explode(tiles))
                               .select(F.xxhash64("family", "in").alias("block"), "key")), "links")
    split = placed.filter("tiles > 1")
    if split.isEmpty():
        return edges
    parts = (split.select("family", "key").join(connected_components(edges).withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    counts = parts.groupBy("family", "component").agg(F.count("*").alias("members"))
    # Small components of a family share tiles; a large one has tiles of its own.
    counts = counts.withColumn("own", F.when(F.col("members") > TILE, F.col("component")))
    groups = (counts.groupBy("family", "own").agg(F.sum("members").alias("members"))
              .withColumn("tiles", F.ceil(F.col("members") / TILE).cast("int")))
    ids = groups.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = (ids.select("family", F.col("own").alias("own_a"), F.col("tile").alias("tile_a"))
             .join(ids.select("family", F.col("own").alias("own_b"), F.col("tile").alias("tile_b")), "family")
             .filter("(own_a is null and own_b is null and tile_a <= tile_b) or (not own_a <=> own_b "
                     "and (own_b is null or own_a < own_b))")
             .withColumn("block", F.xxhash64("family", "own_a", "tile_a", F.lit("with"), "own_b", "tile_b"))
             .select("family", "block", F.explode(F.array_distinct(F.array(
                 F.struct(F.col("own_a").alias("own"), F.col("tile_a").alias("tile")),
                 F.struct(F.col("own_b").alias("own"), F.col("tile_b").alias("tile"))))).alias("in"))
             .select(F.col("family").alias("of"), "block", "in.own", "in.tile"))
    members = (parts.join(counts.select("family", "component", "own"), ["family", "component"])
               .join(groups.select("family", F.col("own").alias("group"), "tiles").withColumnRenamed("family", "f"),
                     (F.col("family") == F.col("f")) & F.col("own").eqNullSafe(F.col("group")))
               .select("family", "key", F.col("own").alias("part"),
                       F.pmod(F.xxhash64("key", F.lit("part")), F.col("tiles")).cast("int").alias("place")))
    crossed = members.join(pairs, (F.col("family") == F.col("of")) & F.col("part").eqNullSafe(F.col("own"))
                           & (F.col("place") == F.col("tile"))).select("block", "key")
    return edges.unionByName(stage(joined_tiles(crossed), "links"))


def ngram_components(docs: DataFrame, width: int = 5, bound: Overlap = Overlap()) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct ``width``-word sequences reaches ``bound``; component_id is the
    smallest doc_id reachable by links, the document's own included.  A text
    of fewer words is one sequence.  Null texts and texts without a word have
    an empty set and link with nothing.  Rows keep their number; texts are
    read whole, and no link is missed but for collisions of 64-bit hashes.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch["text"], width):
                n = np.array([len(s) for s in sets], np.int64)
                keys = np.array([set_key(s) for s in sets], np.int64)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(sets)), "n_shingles": pa.array(n),
                                       "key": pa.array(keys, mask=n == 0)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stage(docs.mapInArrow(describe, "doc_id long, n_shingles long, key long"), "shingle-sets")
    sets = stage(described.filter("key is not null").groupBy("key")
                 .agg(F.min("doc_id").alias("lead"), F.first("n_shingles").alias("n")), "distinct-sets")
    possible = stage(_possible(docs, sets, width, bound), "possible-sets")

    wanted = _bitmap(possible.select("lead"))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch["slot"].to_numpy()
            texts = batch["text"].filter(pa.array((wanted[slot >> 3] >> (slot & 7)) & 1 == 1))
            for _, sets in shingle_sets(texts, width):
                sets = [s for s in sets if len(s)]
                yield pa.record_batch({"key": pa.array([set_key(s) for s in sets], pa.int64()), "elements": binary(sets)})

    stored = stage(docs.select("text", _slot(F.col("doc_id")).alias("slot"))
                   .mapInArrow(elements, "key long, elements binary"), "elements")
    links = _linked(stored, _families(stored, bound), bound)
    component = connected_components(links)
    lead = sets.select("key", "lead").join(component.withColumnRenamed("node", "key"), "key", "left")
    lead = lead.withColumn("component", F.coalesce("component", "key"))
    # Stored by itself, so that the join below can split a component that holds very many sets.
    smallest = stage(lead.groupBy("component").agg(F.min("lead").alias("component_id")), "smallest-members")
    named = lead.join(smallest, "component").select("key", "component_id")
    return (described.join(named, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def first_of_each_group(docs: DataFrame, width: int = 5, bound: Overlap = Overlap()) -> DataFrame:
    """One document of every group, with its own columns: the one with the smallest doc_id.

    A doc_id may be null (it comes last) or repeated: rows are told apart by a
    64-bit hash of doc_id and text, and of rows equal in both, one stays.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = ngram_components(rows.select(F.col("__row").alias("doc_id"), "text"), width, bound)
    names = rows.groupBy("__row").agg(F.min("doc_id").alias("doc_id"))
    kept = (groups.select(F.col("doc_id").alias("__row"), "component_id").join(names, "__row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first"))
            .select("first.__row"))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
