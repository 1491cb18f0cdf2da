"""Mix sources to target weights, in words, without sorting the corpus.

Every source gets a target number of words.  Whole repeats of a source cover
most of it; the rest is the set of documents whose hash lies below the
source's threshold.  Thresholds come from histograms: words are summed by
source and hash bucket, the bucket in which the running sum passes the budget
is split into finer buckets, and so on until 60 bits of the hash are used.
Each level reads a narrow staged table and shuffles at most 4096 sums for a
source and task, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import stage

WORD = r"[^\x20\x09-\x0D]+"
BITS = 12
LEVELS = 5


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(doc_id: Column, text: Column) -> Column:
    """60 pseudo-random bits of a document's id, or of its text if it has no id."""
    return F.shiftrightunsigned(
        F.when(doc_id.isNull(), F.xxhash64(F.lit("text"), text)).otherwise(F.xxhash64(F.lit("mix"), doc_id)),
        64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """Word target of each source from (source, source_size).

    Sources in code point order, null last, take the weights in turn.  They
    split ``share`` times all words by weight; none gets more than ``most``
    times its own words, and what it cannot use goes to the others by weight.
    One row per source is ordered in one task, never rows of documents.
    """
    everything = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(most))
    filled = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("ratio", cap / F.col("weight"))
        # If all sources of a smaller ratio are full, what a unit of weight gets of the rest.
        .withColumn("level",
                    (F.sum("source_size").over(everything) * F.lit(share)
                     - F.coalesce(F.sum(cap).over(filled), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level")))
                    .over(everything)["level"]))
    target = F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap))
    return ranked.select("source", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2) -> tuple[DataFrame, DataFrame]:
    """(documents as doc_id, source, size, key; plan with one row per source).

    The plan has source, source_size, target, repeats (whole copies of the
    source), edge and take_edge: documents with a key below ``edge`` count
    once more, those at it only if ``take_edge``.
    """
    narrow = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               document_key(F.col("doc_id"), F.col("text")).alias("key")), "mix-sizes")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stage(targets.withColumn("repeats", repeats.cast("int"))
                 .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
                 .withColumn("edge", F.lit(0).cast("long")), "mix-targets")
    same = ["source", "source_size", "target", "repeats"]
    for level in range(LEVELS):
        below = BITS * (LEVELS - 1 - level)
        marks = plan.select(F.col("source").alias("of"), *same[1:], "left", "edge")
        inside = (F.col("source").eqNullSafe(F.col("of"))
                  & (F.shiftrightunsigned("key", below + BITS) == F.col("edge")))
        sums = (narrow.filter("size > 0").join(marks, inside)
                .groupBy(*same, "left", F.shiftrightunsigned("key", below).alias("edge"))
                .agg(F.sum("size").alias("words")))
        upto = Window.partitionBy("source").orderBy("edge")
        plan = (sums.withColumn("upto", F.sum("words").over(upto))
                .filter(F.col("upto") > F.col("left"))
                .groupBy(*same)
                .agg(F.min(F.struct("edge", (F.col("left") - F.col("upto") + F.col("words")).alias("left"),
                                    "words")).alias("at"))
                .select(*same, "at.edge", "at.left", "at.words"))
    return narrow, stage(plan.select(*same, "edge", (F.col("left") * 2 >= F.col("words")).alias("take_edge")),
                         "mix-plan").unionByName(
        targets.filter("source_size = 0").withColumn("repeats", F.lit(0)).withColumn("edge", F.lit(0).cast("long"))
        .withColumn("take_edge", F.lit(False)))


def copies(key: Column, plan: str = "") -> Column:
    """How often the mix takes a document with this key; ``plan`` prefixes the plan's columns."""
    repeats, edge, take_edge = (F.col(plan + c) for c in ("repeats", "edge", "take_edge"))
    return repeats + ((key < edge) | ((key == edge) & take_edge)).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies, taken.

    ``taken`` is the number of words the mix takes of it, repeats counted.  A
    null or empty text has size 0 and takes nothing; documents without a
    source form one source.  Rows with the same doc_id are taken together.
    An empty table gives an empty result.  Other columns are ignored.
    """
    narrow, plan = mixing_plan(docs, weights, share, most)
    plan = plan.withColumnRenamed("source", "of")
    return (narrow.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", copies(F.col("key")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    most: int = 2) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns.

    Only the plan, one small row per source, is joined to the texts.
    """
    _, plan = mixing_plan(docs, weights, share, most)
    marks = plan.select(F.struct(F.col("source").alias("of"), "repeats", "edge", "take_edge").alias("__plan"))
    joined = docs.join(marks, F.col("source").eqNullSafe(F.col("__plan.of")))
    times = copies(document_key(F.col("doc_id"), F.col("text")), "__plan.")
    return (joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*docs.columns))
