"""Searches and fill-in-the-middle texts against plain Python versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplytics.llm import fill_in_middle, inner_product_search, lexical_search

VECTORS = "vec_id long, embedding array<double>, id string, score int, list int"


def vector_table(spark, rows):
    """Vectors with extra columns whose names the search uses inside."""
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], VECTORS)


def top_by_hand(rows, every, k):
    usable = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, []).append([math.floor(1024 * x) for x in v])
    out = set()
    for q in sorted(usable):
        if q % every == 0:
            scores = sorted((-max(sum(a * b for a, b in zip(v, w)) for v in usable[q] for w in ws if len(v) == len(w)), i)
                            for i, ws in usable.items() if i != q and any(len(v) == len(w) for v in usable[q] for w in ws))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("lists", [1, 2, 3])
def test_inner_products_equal_brute_force(spark, monkeypatch, lists):
    monkeypatch.setattr(inner_product_search, "ROW_BLOCK", 40)
    monkeypatch.setattr(inner_product_search, "QUERY_BLOCK", 6)
    rng = np.random.default_rng(7)
    rows = list(enumerate(rng.standard_normal((220, 9)).tolist()))
    rows += [(300 + i, rows[0][1]) for i in range(60)]  # A large group of copies, some of them queries.
    rows += [(400, None), (401, []), (402, [0.0] * 9), (403, [float("nan")] * 9), (404, [None] * 9), (None, [1.0] * 9),
             (410, [float("inf")] * 9), (420, [1.0, 2.0]), (421, [3.0, -1.0]), (430, [5.0]), rows[5], rows[5],
             (440, [2e6] * 9), (441, [-2e6] * 9)]
    table = vector_table(spark, rows)
    got = inner_product_search.top_inner_products(table, table.where("vec_id % 10 = 0"), k=7, lists=lists).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == top_by_hand(rows, 10, 7)


def test_inner_products_of_huge_components_stay_in_range(spark):
    table = vector_table(spark, [(0, [1e300, 1.0]), (1, [1e300, 1.0]), (2, [-1e300, 1.0]), (3, [0.0, 1.0])])
    got = inner_product_search.top_inner_products(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 3, 2] and got[1].score == 1024 ** 2


def test_inner_products_of_empty_tables(spark):
    table = vector_table(spark, [(0, [1.0, 2.0]), (1, None)])
    assert inner_product_search.top_inner_products(table.limit(0), table).count() == 0
    assert inner_product_search.top_inner_products(table, table.limit(0)).count() == 0
    assert inner_product_search.top_inner_products(table, table).count() == 0


TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def rank_by_hand(documents, items, k):
    bags = [(i, Counter(terms), len(terms)) for i, t in documents if (terms := plain_terms(t))]
    n_docs, total = len(bags), sum(n for _, _, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for i, bag, n in bags:
            m = 25 + 75 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in plain_terms(text) if bag[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_bytes", [60, 1_000_000])
def test_ranked_documents_equal_brute_force(spark, group_bytes):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "été", "漢字", "x-y", "İ", "don't", "A1"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [texts[3]] * 30 + [" ".join(reversed(texts[3].split()))] * 5 + [None, "", " .;- ", "\x00w1\x7fw2", "w1 " * 40_000]
    items = [(i, " ".join(rng.choices(vocabulary, k=8))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "nowhere"), (23, "W1 w1 W2"), (24, texts[3])]
    documents = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, item string")
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = lexical_search.ranked_documents(documents, asked, k=6, group_bytes=group_bytes).collect()
    assert sorted(map(tuple, got)) == rank_by_hand(list(enumerate(texts)), items, 6)


def test_ranked_documents_of_odd_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (7, "b")], "item_id long, text string")
    got = lexical_search.ranked_documents(documents, items).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in got) == [(0, 1, 1), (0, 2, 1), (7, 1, 1), (7, 2, 1)]
    assert lexical_search.ranked_documents(documents.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(documents, items.limit(0)).count() == 0


def form_by_hand(i, text):
    h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * j:8 * j + 8], 16) for j in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_slicing_and_comes_back(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab <>PSM\n é漢😀́", k=rng.randrange(0, 40))) for _ in range(400)]
    texts += [None, "", "a", "x<S>y", "<P", "S>", "é" * 200_001, "0123456789" * 30_000]
    table = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, row string, n int")
    made = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(table))
    assert made.columns == ["doc_id", "text", "row", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    for r in made.collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == form_by_hand(r.doc_id, texts[r.doc_id] or "")
        assert r.restored == (texts[r.doc_id] or "") and r.row == "x" and r.text == texts[r.doc_id]
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_fill_in_middle_of_odd_rows(spark):
    table = spark.createDataFrame([(None, "some text"), (None, "some text"), (4, None)], "doc_id long, text string")
    made = fill_in_middle.fill_in_middle(table)
    assert made.count() == 3 and made.where("doc_id is null").distinct().count() == 1
    assert fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(table.limit(0))).count() == 0
    missing = spark.createDataFrame([(None, "psm"), ("a", None)], "output string, form string")
    assert [r.restored for r in fill_in_middle.restored_texts(missing).collect()] == [None, None]
