"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import os
import re
import time

import numpy as np
import pytest

from podium.llm import (embeddings, hamming, language, mixing, ngram_join, page_text, pieces, quality,
                        revisits)
from podium.llm.labelled_pages import PageMaker

DOCS = "doc_id long, text string, source string, lang string, key string, block string"


def docs_df(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)


def sentence(rng, n, words=400):
    return " ".join(f"w{i}" for i in rng.integers(0, words, n))


def odd_docs(rng):
    """Copies, near copies, short, empty, null and very long texts; made up for the tests."""
    texts = [sentence(rng, int(n)) for n in rng.integers(1, 60, 40)]
    for t in texts[:15]:
        w = t.split()
        w[len(w) // 2] = "changed"
        texts += [t.upper(), " ".join(w), t + " more words here"]
    texts += [None, "", " \t\n", "one", "ONE", "two words", sentence(rng, 30000), "x" * 100000]
    return [(i, t, [None, "a", "b", "b", "b"][i % 5], "en") for i, t in enumerate(texts)]


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, sentence(rng, 20), "big" if i % 3 else f"s{i % 7}", "en") for i in range(900)]
    rows += [(1000 + i, sentence(rng, 20), None, "en") for i in range(100)] + [(2000, None, "void", "en"), (2001, "", None, None)]
    got = mixing.mix_sources(docs_df(spark, rows)).collect()
    assert len(got) == len(rows)
    sources = {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        size, target, taken = sources.get(r["source"], (r["source_size"], r["target"], 0))
        sources[r["source"]] = size, target, taken + r["taken"]
    for size, target, taken in sources.values():
        assert target <= 2 * size and abs(taken - target) <= 20
    total = sum(s[0] for s in sources.values())
    assert abs(sum(s[1] for s in sources.values()) - 1.5 * total) < 1e-6
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs_df(spark, rows[::-1])).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}
    assert mixing.mixed_documents(docs_df(spark, rows)).count() == sum(r["copies"] for r in got)


def test_ngram_groups_equal_brute_force(spark):
    rows = odd_docs(np.random.default_rng(2))
    word = re.compile(r"[^\x20\x09-\x0D]+")
    sets = []
    for _, text, *_ in rows:
        w = word.findall((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(docs_df(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(rows))}
    assert len(set(label)) < len(rows)


def test_large_family_is_joined_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 8)
    rng = np.random.default_rng(3)
    base = sentence(rng, 60, 10**6).split()
    rows = []
    for i in range(60):
        w = list(base)
        for k in rng.integers(0, 60, i % 4):
            w[k] = f"v{i}"
        rows.append((i, " ".join(w), "a", "en"))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for _, t, *_ in rows]
    label = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_components(docs_df(spark, rows)).collect()}
    assert got == dict(enumerate(label))


def test_one_of_each_group_with_null_and_repeated_ids(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(None, a), (5, a), (5, a), (3, a + " end"), (None, b), (None, b), (7, c), (7, "another text"), (None, None)]
    got = ngram_join.first_of_each_group(docs_df(spark, [(*r, "a", "en") for r in rows]))
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(
        [(3, a + " end"), (None, b), (7, c), (7, "another text"), (None, None)], key=str)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    x = np.concatenate([centres, centres[:20] + 0.1 * rng.standard_normal((20, 16)), centres[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(100, None), (101, []), (102, [0.0] * 16), (103, [None] * 16), (104, [float("nan")] * 16), (105, [float("inf")] * 16)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(100, 106))
    assert got[50]["component_id"] == 0 and not got[50]["kept"]


def test_every_vector_row_gives_a_row_with_odd_ids(spark):
    one, two = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(1, one), (1, None), (2, one), (2, two), (None, one), (None, [5.0, 5.0, -9.0]), (None, None)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (1, 2, 1, True), (1, 0, 1, True), (2, 2, 1, False), (2, 0, 2, True), (None, 2, 1, False), (None, 0, None, True),
        (None, 0, None, True)], key=repr)


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = rng.integers(-2**63, 2**63 - 1, 500)
    codes[100:120] = codes[0]
    df = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(900, None)], "vec_id long, code long")
    got = hamming.nearest_codes(df, df.filter("vec_id % 50 = 0"), 5).collect()
    bits = codes.view(np.uint64)
    for q in range(0, 500, 50):
        far = np.bitwise_count(bits ^ bits[q]).astype(int)
        far[q] = 99
        best = np.lexsort((np.arange(500), far))[:5]
        mine = sorted((r["place"], r["vec_id"], r["distance"]) for r in got if r["query_id"] == q)
        assert mine == [(k + 1, b, far[b]) for k, b in enumerate(best)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary")
def test_pieces_equal_the_models_own_encoder(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "Hello  world ", "\n\n a\tb\n", "naïve café — 日本語 🙂", "aaaa" * 200, "The cat sat.\nThe cat sat.", None]
    rows = [(i, t, "a", "en") for i, t in enumerate(texts)]
    for r in pieces.encode_documents(docs_df(spark, rows), ["doc_id", "key"]).collect():
        text = texts[r["doc_id"]]
        assert r["piece_ids"] == (None if text is None else model.encode(text))
        assert r["restored"] is (None if text is None else True)


def test_languages_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    stems = {"aa": "the and ing tion er", "bb": "der und ung ich sch", "cc": "que los ción el as"}
    rows = [(i, "".join(rng.choice(stems[k].split() + [" "], 80)), "a", k) for i in range(300) for k in [list(stems)[i % 3]]]
    model = language.train_language_model(docs_df(spark, rows[:200]))
    odd = [(900, None, "a", "aa"), (901, "12 34 !", "a", "aa"), (902, "", "a", None)]
    got = {r["doc_id"]: r for r in language.identify_languages(docs_df(spark, rows[200:] + odd), model, ["doc_id", "key"]).collect()}
    assert np.mean([got[i]["lang_pred"] == k for i, _, _, k in rows[200:]]) > 0.95
    assert all(got[i]["lang_pred"] == "und" and got[i]["lang_score"] == 0 for i in (900, 901, 902))
    nothing = language.train_language_model(docs_df(spark, odd))
    assert {r["lang_pred"] for r in language.identify_languages(docs_df(spark, rows[:5]), nothing, ["doc_id"]).collect()} == {"und"}


def test_only_texts_in_known_languages_stay(spark):
    rng = np.random.default_rng(16)
    stems = {"aa": "the and ing tion er", "bb": "der und ung ich sch", "cc": "que los ción el as"}
    known = [(i, "".join(rng.choice(stems[k].split() + [" "], 80)), "a", k) for i in range(600) for k in [list(stems)[i % 3]]]
    # Made-up texts of letters that no language above has.
    other = [(i, "".join(rng.choice(list("жщкбвмъ "), 200)), "a", None) for i in range(1000, 1040)]
    kept = {r["doc_id"] for r in language.in_known_languages(docs_df(spark, known + other)).collect()}
    assert len(kept & set(range(600))) >= 594 and len(kept - set(range(600))) <= 2
    unlabelled = docs_df(spark, [(*r[:3], None) for r in known[:5]] + [(9, "12 3", "a", None)])
    assert language.in_known_languages(unlabelled).count() == 5


def test_grades_on_held_out_texts(spark):
    rng = np.random.default_rng(7)
    rows, grades = [], []
    for i in range(600):
        text, grade = sentence(rng, 40), i % 3
        rows.append((i, text.upper() + " !!" if grade == 0 else text + " insult" * (grade == 1), "a", "en"))
        grades.append((i, grade))
    ratings = spark.createDataFrame(grades[:400] + [(401, None)], "doc_id long, grade int")
    model = quality.train_quality_model(docs_df(spark, rows), ratings)
    assert (np.diff(model.thresholds) >= 0).all()
    got = {r["doc_id"]: r for r in quality.rate_documents(docs_df(spark, rows[400:] + [(900, None, "a", "en")]), model, ["doc_id"]).collect()}
    assert np.mean([round(got[i]["expected_grade"]) == g for i, g in grades[400:]]) > 0.9
    assert got[900]["tail_probability"] == 0


def test_main_text_of_unseen_layouts():
    model, maker = page_text.train_page_model(300), PageMaker(77)
    right = total = 0
    for _ in range(100):
        page, main = maker.page()
        blocks = page_text.leaf_blocks(page)
        for block, kept in zip(blocks, model.label(blocks)):
            right, total = right + (kept == (block.text in main)), total + 1
    assert right / total > 0.97
    page = '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two<br>three.<p>Four.</article><footer>&copy; X</footer>'
    assert page_text.main_text(model, page) == "A & B\nOne two three.\nFour."
    assert page_text.main_text(model, None) == "" == page_text.main_text(model, "<")


def test_text_after_a_self_closed_svg_stays():
    page = '<p>One<svg class="a>b" />two<p>Three<svg><text>drawn</text></svg>four<svg/><p>Five'
    assert [b.text for b in page_text.leaf_blocks(page)] == ["Onetwo", "Threefour", "Five"]


def test_malformed_tags_lose_no_text():
    def text(page):
        return [b.text for b in page_text.leaf_blocks(page)]
    # Pages written wrongly on purpose.
    assert text("<p title=it's>One</p><p>Two isn't three</p><p>End</p>") == ["One", "Two isn't three", "End"]
    assert text('<p class="a"">Kept text</p>') == ["Kept text"]
    assert text('<p title="a > b" data-x=\'>\'>One</p><!--><p>Two</p><script src=">">x</script><p>Three') == ["One", "Two", "Three"]
    start = time.perf_counter()
    for piece in ('<a title="x>word ', "<a title='", "<a ", "<!", "<div>word ", "<div></p>", '<svg class="'):
        page_text.leaf_blocks(piece * (200_000 // len(piece)))
    assert time.perf_counter() - start < 7


def test_revisits_take_the_latest_earlier_response(spark):
    def record(i, url, second, kind, etag, extra=()):
        heads = [("ETag", etag)] * (etag is not None) + list(extra)
        return i, url, second, kind, heads

    rows = [
        record(1, "HTTP://A.org:80/x?b=1&a=2", 10, "response", '"1"', [("Content-Length", "9"), ("Age", "1")]),
        record(2, "http://a.org/x?a=2&b=1#top", 20, "response", '"2"'),
        record(3, "http://a.org/x?a=2&b=1", 15, "revisit", 'W/"1"', [("content-length", "0"), ("age", "7")]),
        record(4, "http://a.org/x?a=2&b=1", 25, "revisit", '"1"'), record(5, "http://a.org/x?a=2&b=1", 10, "revisit", '"1"'),
        record(6, None, 30, "revisit", None), record(7, "http://b.org", 30, "revisit", None)]
    df = (spark.createDataFrame(rows, "record_id long, url string, s long, kind string, headers array<struct<name:string,value:string>>")
          .selectExpr("record_id", "url", "timestamp_seconds(s) fetched_at", "kind", "headers"))
    got = {r["record_id"]: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in got.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None), 7: ("missing", None)}
    assert {(h["name"].lower(), h["value"]) for h in got[3]["headers"]} == {("content-length", "9"), ("age", "7"), ("etag", 'W/"1"')}
    nameless = df.filter("record_id = 3").selectExpr("cast(null as long) record_id", "url", "fetched_at", "kind", "headers")
    twice = revisits.resolve_revisits(df.unionByName(df).unionByName(nameless)).collect()
    assert sorted(map(repr, [r for r in twice if r["record_id"] is not None])) == sorted(map(repr, [*got.values()] * 2))
    assert [r["outcome"] for r in twice if r["record_id"] is None] == ["missing"]
    assert revisits.resolve_revisits(df.limit(0)).count() == 0
