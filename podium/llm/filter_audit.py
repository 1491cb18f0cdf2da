"""Audit of text filters that are applied one after another.

Which documents a filter removes depends on the filters before it.  Every
document belongs to a cell, the set of filters that it fails; there are 32
cells for five filters, whatever the number of documents.  A walk in Gray-code
order visits all sets of filters, toggling one at a time, and keeps the number
of survivors of each set.  The effect of any step in any order of the filters
is then the difference of two of these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ship_package

FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: Column) -> Column:
    """Filters A to D that a whole text fails, as bits: short, repetitive, shouting, with marks."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n = F.size(words).cast("long")
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    fails = (n < 100,
             100 * F.size(F.array_distinct(words)).cast("long") < 80 * n,
             100 * capitals > 10 * F.char_length(text).cast("long"),
             text.rlike("[#$%&*|]"))
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(fails)), F.lit(0)).cast("int")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents by part, good, toxic and the set of filters they fail (mask).

    ``docs`` hold (doc_id, text, lang) and ``labels`` (doc_id, quality, toxic).
    Filter E is failed by a text that a smaller doc_id has too, anywhere in
    the table.  Texts are compared by two 64-bit hashes; copies are counted
    before they are shuffled, so a text that very many documents share
    becomes a few rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("same"),
                       text_failures(text).alias("mask"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))))
    cell = ["part", "good", "toxic", "mask"]
    ids = (rows.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
           .groupBy("doc_id", "same", *cell).agg(F.count("*").alias("n")))
    named = F.col("doc_id").isNotNull()
    texts = ids.groupBy("same", *cell).agg(
        F.min(F.when(named, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(named, F.col("n")).otherwise(0)).alias("named"), F.sum("n").alias("n"))
    first = F.min("first.doc_id").over(Window.partitionBy("same"))
    repeats = F.col("named") - F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    both = F.array(F.struct("mask", (F.col("n") - F.col("repeats")).alias("n")),
                   F.struct((F.col("mask") + 16).alias("mask"), F.col("repeats").alias("n")))
    return (texts.withColumn("least", first).withColumn("repeats", F.coalesce(repeats, F.lit(0)))
            .select("part", "good", "toxic", F.explode(both).alias("cell"))
            .groupBy("part", "good", "toxic", "cell.mask").agg(F.sum("cell.n").alias("n")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Row s: what is left of the cells' counts when the filters in the set s are applied.

    Row m of ``cells`` counts the documents that fail exactly the filters in m.
    """
    masks, active = np.arange(len(cells)), np.zeros(len(cells), int)
    states, running, chosen = np.empty_like(cells), cells.sum(0), 0
    states[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        chosen ^= toggled
        hit = np.flatnonzero(masks & toggled)
        if chosen & toggled:
            running = running - cells[hit[active[hit] == 0]].sum(0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + cells[hit[active[hit] == 0]].sum(0)
        states[chosen] = running
    return states


def audit_orders(cells: np.ndarray) -> Iterator[tuple]:
    """(order, step, *COUNTS) of every step in every order; columns of ``cells``: all, good, toxic."""
    left = survivors(cells)
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}
    every = len(cells) - 1
    steps, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bits[name]
            lost = left[before] - left[after]
            total[name] += lost[0]
            steps.append(("".join(order), step, name, left[after][0], lost))
            before = after
    for order, step, name, kept, lost in steps:
        fails = left[0][0] - left[bits[name]][0]
        alone = left[every ^ bits[name]][0] - left[every][0]
        yield order, step, kept, lost[0], fails - lost[0], alone, lost[1], lost[2], total[name]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does at every place in every order, per part.

    A part is a value of ``lang``; null and empty are one part.  Counts of
    documents: kept after the step, removed by it, redundant (failing the
    filter, removed before), unique_fails (failing no other filter), good_lost
    and toxic_lost (removed here and labelled so), shapley (removed by the
    filter, summed over all orders).  Null texts are empty ones.  Rows that
    repeat a doc_id each count; a null doc_id is neither smaller nor larger
    than another, so its text is never a repeat.  A document with several
    labels is good or toxic if one of them says so.  Without documents there
    are no rows.
    """
    ship_package(docs.sparkSession)

    def report(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << len(FILTERS), 3), np.int64)
        for column, chosen in enumerate((rows["n"] >= 0, rows["good"], rows["toxic"])):
            np.add.at(cells[:, column], rows["mask"][chosen].to_numpy(), rows["n"][chosen].to_numpy())
        out = pd.DataFrame(list(audit_orders(cells)), columns=["filter_order", "step", *COUNTS])
        return out.assign(part=part[0])[["part", *out.columns]]

    return failure_cells(docs, labels).groupBy("part").applyInPandas(report, REPORT)
