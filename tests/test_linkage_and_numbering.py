"""Tiled and blocked jobs against brute force on small made-up names."""

import numpy as np
from podium.operators import results as R

# made-up names for the test, with odd rows: accents, punctuation, empty, very long
LEFT = ["joe smith", "Joe  Smyth", "smith, joe", "thandi nkosi", "Thandi Nkos",
        "émile zola", "", "x" * 80, "zola emile", "mary-ann o'neil", "anne", None]
RIGHT = ["joe smith", "thandi nkosi", "emile zola", "mary ann oneil", "ann",
         "y" * 70 + "x", "bob", "jo smith"]


def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *_next_row(row, x, b)]
    return row[-1]


def _next_row(row, x, b):
    left = 0
    for j, y in enumerate(b):
        left = row[j] + 1 if x == y else max(row[j + 1], left)
        yield left


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_number_rows_dense_in_order(spark):
    rows = [("p1", "s", i) for i in (5, 1, 9, 2, 7)] + [("p0", "t", i) for i in (3, 0)] + \
        [("p1", "a", i) for i in range(8)]
    df = spark.createDataFrame(rows, "path string, sheet string, row_idx int")
    got = sorted((r["path"], r["sheet"], r["row_idx"], r["id"]) for r in
                 R.number_rows(df, start=10, block_rows=3).collect())
    expect = [(p, s, i, 10 + k) for k, (p, s, i) in enumerate(sorted(rows))]
    assert got == expect
