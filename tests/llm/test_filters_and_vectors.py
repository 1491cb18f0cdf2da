"""Filter audit, vector codes and product search against brute force, on small made-up rows."""

import re
from itertools import permutations

import numpy as np
import pytest

from podium.llm import filter_audit, prefix_forest, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, code string, query string, score string"


def vectors_df(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], VECTORS)


def odd_vectors(rng, n, size=32):
    """Made-up vectors with copies, and rows that are null, zero or hold null or non-finite components."""
    x = rng.standard_normal((n, size)) * rng.uniform(0.2, 2, (n, 1))
    x[n // 2:n // 2 + 30] = x[0]
    rows = [(i, v.tolist(), [None, 1, 2, 2, 2][i % 5]) for i, v in enumerate(x)]
    bad = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] * size]
    return rows + [(n + i, v, 1) for i, v in enumerate(bad)]


def test_audit_equals_filtering_in_every_order(spark):
    plain = " ".join(f"w{i}" for i in range(120))
    texts = [plain, plain, plain, plain + " $", "SHORT LOUD", "short", "", None, None, "a " * 150, "LOUD# " * 120, plain + " x" * 90,
             plain.upper(), " ".join("ab"), "w " * 50_000 + plain]
    docs = [(i, t, [None, "", "en", "de"][i % 4], "clash") for i, t in enumerate(texts)]
    docs += [(3, "twice", "en", "clash"), (3, "twice", "en", "clash"), (None, plain, "en", "clash"), (None, plain, "en", "clash")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(10)] + [(2, 1, False), (4, None, None), (None, 1, True)]
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string"),
        spark.createDataFrame([(i, q, int(t) if t is not None else None) for i, q, t in labels], "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got.collect()}
    rows = []
    for i, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs)}
        rows.append((lang or "", fails, any(j == i and q == 1 for j, q, _ in labels if j is not None),
                     any(j == i and t for j, _, t in labels if j is not None)))
    assert {k[0] for k in got} == {"", "en", "de"} and len(got) == 3 * 600
    for part in ("", "en", "de"):
        own, removed = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                removed[name] += len(out)
                assert got[part, "".join(order), step][:6] == (
                    len(left), len(out), sum(r[1][name] for r in own) - len(out),
                    sum(r[1][name] and sum(r[1].values()) == 1 for r in own), sum(r[2] for r in out), sum(r[3] for r in out))
        assert all(got[k][6] == removed[k[1][k[2] - 1]] for k in got if k[0] == part)


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("spread", [2, 8, 3000])
def test_split_point_tree_finds_the_first_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries, x = rng.integers(-spread, spread, (64, 4)), rng.integers(-spread, spread, (3000, 4))
    squares = ((x[:, None] - entries) ** 2).sum(-1)
    near, least = vector_codes.SplitPointTree(entries).nearest(x)
    assert (near == squares.argmin(1)).all() and (least == squares.min(1)).all()


def test_split_point_tree_skips_most_entries():
    rng = np.random.default_rng(4)
    entries, x = rng.integers(-3000, 3000, (64, 2)), rng.integers(-3000, 3000, (3000, 2))
    seen, squares = [], vector_codes.SplitPointTree._squares
    counted = staticmethod(lambda a, b: seen.append(len(a)) or squares(a, b))
    tree = vector_codes.SplitPointTree(entries)
    try:
        vector_codes.SplitPointTree._squares = counted
        tree.nearest(x)
    finally:
        vector_codes.SplitPointTree._squares = staticmethod(squares)
    assert sum(seen) < 0.5 * len(x) * len(entries)


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = odd_vectors(rng, 300)
    rows += [(None, rng.standard_normal(32).tolist(), 9), (7, rng.standard_normal(32).tolist(), 9), (900, [1.0] * 16, None), (901, [3e9] * 32, None)]
    got = vector_codes.compress_vectors(vectors_df(spark, rows)).collect()
    kept = [r for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])]
    assert len(got) == len(kept)
    fit = sorted((r for r in kept if len(r[1]) == 32 and r[0] != 901), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    x = np.floor(256 * np.array([r[1] for r in fit])).astype(int).reshape(len(fit), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    for turn in range(3):
        squares = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        near = squares.argmin(-1)
        for part in range(16 if turn < 2 else 0):
            for k in set(near[:, part].tolist()):
                own = x[near[:, part] == k, part]
                books[part, k] = own.sum(0) // len(own)
    error = squares.min(-1).sum(1)
    want = [(r[0], bytes(n.tolist()).hex(), int(e), int(error[[s[2] == r[2] for s in fit]].sum())) for r, n, e in zip(fit, near, error)]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r)[:4] for r in got if r["code"]), key=key) == sorted(want, key=key)
    assert {r["vec_id"] for r in got if r["code"] is None} == {900, 901} | {r[0] for r in kept if not r[1]}
    assert len({r["codebooks_sha256"] for r in got}) == 1
    assert vector_codes.compress_vectors(vectors_df(spark, [])).count() == 0


def test_product_search_finds_nine_of_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "TILE", 64)
    rng = np.random.default_rng(6)
    rows = odd_vectors(rng, 1200)
    rows += [rows[20], (None, rng.standard_normal(32).tolist(), 1)]
    found = {}
    for r in prefix_forest.nearest_by_product(vectors_df(spark, rows), "vec_id % 20 = 0").collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"], r["score"]
    x = np.array([r[1] for r in rows[:1200]])
    assert sorted(found) == list(range(0, 1200, 20))
    hits = 0
    for query, near in found.items():
        scores = np.einsum("ij,j->i", x, x[query])
        assert sorted(near) == list(range(1, 21)) and query not in {v for v, _ in near.values()}
        assert all(abs(scores[v] - s) < 1e-9 for v, s in near.values())
        order = [(-round(near[k][1], 9), near[k][0]) for k in range(1, 21)]
        assert order == sorted(order)
        scores[query] = -np.inf
        hits += len({v for v, _ in near.values()} & set(np.lexsort((np.arange(1200), -scores.round(9)))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_product_search_of_few_or_no_rows(spark):
    few = prefix_forest.nearest_by_product(vectors_df(spark, [(i, [1.0, float(i)], None) for i in range(5)]), "vec_id = 0").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(few)] == [(i, i, 1.0) for i in range(1, 5)]
    assert prefix_forest.nearest_by_product(vectors_df(spark, []), "vec_id = 0").count() == 0
    assert prefix_forest.nearest_by_product(vectors_df(spark, [(1, [1.0], 1)]), "vec_id = 0").count() == 0
