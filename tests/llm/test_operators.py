"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up tables."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest

from shoplytics.llm import (bpe, components, embedding_dedup, line_dedup, minhash_dedup, mixing, neighbours,
                            passage_dedup, personal_data, quality, queries, url_filter)

DOCUMENT = "doc_id long, text string, source string, size int, component string, id string"


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(first + i, t, f"s{i % 3}", 1, "x", "y") for i, t in enumerate(texts)], DOCUMENT)


def words(seed, n, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
    assert {r.node: r.component for r in components.connected_components(df).collect()} == want
    stars = components.distributed_stars(df.where("a != b").selectExpr("greatest(a, b) u", "least(a, b) v"))
    assert {r.u: r.v for r in stars.collect()} == {i: c for i, c in want.items() if i != c}


def test_components_stay_whole_with_more_nodes_than_links(spark):
    # Each group of three has one link in either half; together they have more nodes than the limit.
    halves = [spark.createDataFrame([(3 * i + k, 3 * i + k + 1) for i in range(5)], "a long, b long").coalesce(1)
              for k in (0, 1)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        got = components.connected_components(halves[0].union(halves[1]), local_nodes=10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.node: r.component for r in got} == {i: i // 3 * 3 for i in range(15)}


def test_near_duplicate_documents_equal_brute_force(spark):
    base = words(1, 120)
    texts = [" ".join(base)] * 3 + [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 110, 9)]
    texts += [" ".join(words(s, 80)) for s in range(2, 12)] + [None, "", " \n ", "one", "ONE", "a b c"]
    texts.append(" ".join(words(50, 30_000)))
    compare_with_brute_force(spark, texts)


def test_copies_at_the_edge_of_similarity_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 7)
    base, rng = words(3, 100), random.Random(3)
    texts = []
    for i in range(150):
        changed = set(rng.sample(range(100), rng.randrange(2, 12)))
        texts.append(" ".join(f"x{i}-{at}" if at in changed else w for at, w in enumerate(base)))
    compare_with_brute_force(spark, texts)


def compare_with_brute_force(spark, texts):
    got = minhash_dedup.near_duplicates(table(spark, texts), shingle_words=2).collect()
    sets = [minhash_dedup._shingle_set((t or "").encode(), 2) for t in texts]
    groups = components.UnionFind()
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                groups.union(a, b)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(s), groups.find(i), groups.find(i) == i) for i, s in enumerate(sets)]


def vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((150, 16))
    rows = np.vstack([rows, rows[:40] + 0.05 * rng.standard_normal((40, 16)), rows[:5], rows[:1]]).tolist()
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return rows, spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows)],
                                       "vec_id long, embedding array<double>, links int, id string")


def test_near_duplicate_embeddings_equal_brute_force(spark):
    rows, df = vectors(spark)
    good = np.array(rows[:-5])
    good /= np.linalg.norm(good, axis=1)[:, None]
    near = good @ good.T >= 0.95
    groups = components.UnionFind()
    for a, b in zip(*np.nonzero(near)):
        groups.union(int(a), int(b))
    links = [*(near.sum(1) - 1).tolist(), 0, 0, 0, 0, 0]
    got = embedding_dedup.near_duplicates(df).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (i, n, groups.find(i)) for i, n in enumerate(links)]


def test_nearest_neighbours_equal_brute_force(spark):
    rows, df = vectors(spark)
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=5).collect()
    good, hits = np.array(rows[:-5]), 0
    for query in range(0, len(good), 20):
        far = np.sqrt(((good - good[query]) ** 2).sum(1))
        far[query] = np.inf
        want = np.lexsort((np.arange(len(good)), far))[:5].tolist()
        hits += len(set(want) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * len(got) and len(got) == 5 * len(range(0, len(good), 20))


def test_a_far_vector_has_all_its_neighbours(spark):
    rows = np.random.default_rng(4).standard_normal((900, 8))
    rows[0] = 1e4
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()
    far = np.sqrt(((rows[1:] - rows[0]) ** 2).sum(1))
    assert [r.vec_id for r in got] == (far.argsort()[:10] + 1).tolist()


def test_neighbours_of_mixed_lengths_and_far_from_the_origin(spark):
    rng = np.random.default_rng(8)
    rows = [[1.0, 2.0, 3.0]] * 2 + (rng.standard_normal((900, 8)) * 0.01 + 1e7).tolist() + [[5.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    good, hits = np.array(rows[2:-1]), 0
    for query in range(50, 902, 50):
        far = np.sqrt(((good - good[query - 2]) ** 2).sum(1))
        far[query - 2] = np.inf
        hits += len(set((far.argsort()[:10] + 2).tolist()) & {r.vec_id for r in got if r.query_id == query})
    assert [(r.vec_id, r.score) for r in got if r.query_id == 0] == [(1, 0.0)]
    assert len(got) == 1 + 10 * 18 and hits >= 0.97 * 180


def test_encoding_equals_the_published_tokenizer(spark):
    from tokenizers import Tokenizer

    path = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    texts = [None, "", " ", "Hello, world's 123!!", "ΑΣ ΣΑΣ İstanbul ﬁne e\u0301\u00a0x\x1cy", "a" * 5000,
             "tail<|endoftext|>Head <|startoftext|>", "漢字 😀😀 ###", "don't we'll I'm"]
    known = Tokenizer.from_file(path)
    vocabulary = bpe.read_vocabulary(path)
    got = bpe.decode(bpe.encode(table(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (ids, known.decode(ids, skip_special_tokens=False)), text


def test_sources_reach_equal_shares(spark):
    df = table(spark, ["x" * (5 if i % 3 else 50) for i in range(3000)] + [None, ""])
    mixed = mixing.mix_sources(df).selectExpr("source", "length(text) n").groupBy("source").sum("n").collect()
    assert all(abs(r[1] / 20_000 - 1) < 0.15 for r in mixed) and len(mixed) == 3
    rare = mixing.mix_sources(df, {"s1": 1.0}, total=30.0).groupBy("source").count().collect()
    assert [r.source for r in rare] == ["s1"] and abs(rare[0]["count"] / 360_000 - 1) < 0.05


def test_url_rules(spark):
    urls = ["http://A.Example.org/en/12?x", "https://example.org/es/1", "x://notexample.org/es/", "http://a.org",
            "http://www.cheap-pills.net/a", None, "", "no scheme", "http://b.com/de/1#f", "http://b.com/de"]
    rules = [url_filter.site_rule(*r) for r in (("allow", "org/"), ("block", "example.org/es/"),
                                                ("block", "example.org/en/1"), ("block", "com/de/"))]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(df, [*rules, url_filter.word_rule("cheap-pills")]).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.org/en/1", "example.org/es/", "org/", None, "cheap-pills", None, None,
                                     None, "com/de/", None]
    assert (got[0].host, got[0].path, got[5].host, got[3].path) == ("a.example.org", "/en/12", "", "")


def test_single_words_and_their_variants_block_a_host(spark):
    # Made-up hosts.
    bad = ["casino-royal.net", "www.best-casinos.org", "bet.a.com", "easy-betting.com", "adult-films.net", "ads.b.com",
           "my-tracker.io", "pills-shop.com", "no-spam.net", "click-bait.com"]
    good = ["alphabet.com", "downloads.org", "backtrack.net", "click.org", "roads.example.com"]
    df = spark.createDataFrame([(f"https://{host}/casino",) for host in bad + good], "url string")
    got = url_filter.judge_urls(df, map(url_filter.word_rule, queries.BLOCKED_WORDS)).collect()
    assert {r.host for r in got if r.verdict == "block"} == set(bad)


def test_repeated_lines_go_and_first_copies_stay(spark):
    run = [f"shared line {i}" for i in range(5)]
    texts = ["\n".join(["a", *run, "b"]), "\n".join(["c", *run, "d"]), "\n".join([*run, "e", *run]), None, "",
             "shared line 1\nother", "\n".join(run)]
    got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "c\nd", "e", None, "", texts[5], ""]
    assert [r.lines_removed for r in got] == [0, 5, 10, 0, 0, 0, 5]


def test_runs_end_where_the_longest_earlier_copy_ends(spark):
    rng = random.Random(9)
    for _ in range(3):
        a, b, c, d, e = (f"line {rng.random()}" for _ in range(5))
        texts = [f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}\n{d}", f"x\n{b}\n{c}\n{d}\n{e}", f"{a}\n{b}\n{c}\n{d}\n{e}", f"{a}\n{b}\n{c}\n{d}\nz"]
        got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
        assert got[0].text == texts[0] and got[3].text == "" and got[4].text == "z"


def test_repeated_runs_of_three_lines_equal_brute_force(spark):
    rng = random.Random(11)
    texts = ["\n".join(rng.choices("abcdefgh", k=rng.randrange(0, 14))) for _ in range(60)]
    seen, must = set(), []
    for text in texts:
        lines, covered = text.split("\n"), set()
        for i in range(len(lines) - 2):
            gram = tuple(lines[i:i + 3])
            covered |= {i, i + 1, i + 2} if gram in seen else set()
            seen.add(gram)
        must.append(covered)
    gone = {r.id: set(r.gone) for r in line_dedup.repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert all(covered <= gone.get(i, set()) for i, covered in enumerate(must))
    # Beyond these, only whole pairs of lines that stand earlier may go.
    pairs = [set(zip(t.split("\n"), t.split("\n")[1:])) for t in texts]
    for i, deleted in gone.items():
        lines = texts[i].split("\n")
        for at in deleted - must[i]:
            near = [tuple(lines[k:k + 2]) for k in (at - 1, at) if 0 <= k < len(lines) - 1]
            assert any(p in earlier for p in near for earlier in pairs[:i + 1]) or texts[i] in texts[:i]


def test_long_lines_and_whole_short_texts_go_too(spark):
    long, half = " ".join(words(1, 60)), " ".join(words(2, 6))
    texts = [f"a\n{long}\nb", f"c\n{long}", f"d\n{half}\n{half} x", f"{half}\n{half} x\ne", "short text", "short text",
             f"short text\n{half}", "", ""]
    got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "c", texts[2], "e", "short text", "", texts[6], "", ""]
    assert [r.lines_removed for r in got] == [0, 1, 0, 2, 0, 1, 0, 0, 0]


def test_repeated_passages_are_found_to_the_word(spark):
    passage = words(7, 50)
    texts = [" ".join([*words(s, 70), *passage, *words(s + 100, 40)]) for s in range(8, 14)]
    texts += [" ".join(passage[:49]), None, "", " ".join(words(99, 300))]
    got = passage_dedup.repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.earlier_id, r.n_words) for r in got) == [(i, i - 1, 50) for i in range(1, 6)]
    assert all(texts[r.doc_id][r.start:r.stop] == " ".join(passage) for r in got)


def test_passages_are_found_past_texts_that_share_less(spark):
    passage = words(7, 50)
    shared = [passage, passage[:49], passage[1:], passage]
    texts = [" ".join([*words(s, 70), *part, *words(s + 100, 40)]) for s, part in enumerate(shared, 20)]
    got = passage_dedup.repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.earlier_id, r.n_words) for r in got] == [(3, 0, 50)]


def test_quality_on_held_out_documents():
    # Made-up texts: good ones are plain sentences, bad ones hold symbols, capitals or repeats.
    rng = random.Random(5)
    good = ["\n".join(" ".join(words(rng.random(), 12)) + "." for _ in range(4)).encode() for _ in range(200)]
    bad = [rng.choice([g.upper().replace(b" ", b"!! "), g.replace(b" ", b" ### "), b"the " * 80]) for g in good]
    model = quality.fit(good[:100] + bad[:100], np.repeat([1, 0], 100))
    scores = model.score(good[100:] + bad[100:] + [None, b"", b"\n\n"])
    assert (scores[:100] >= 0.7).all() and (scores[100:200] < 0.7).all() and ((scores >= 0) & (scores <= 1)).all()


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.org, x@y or @z.de", "at 1.2.3.4 not 1.2.3.400", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (555) 010-9999 now", None, ""]
    df = table(spark, texts)
    got = personal_data.find_personal_data(df, personal_data.train(df)).orderBy("doc_id").collect()
    strict = [[(s.kind, (t or "")[s.start:s.stop]) for s in r.personal_data if s.strict] for r, t in zip(got, texts)]
    assert strict == [[("email", "a.b@c.org")], [("ip", "1.2.3.4")], [("card", "4111 1111 1111 1111")],
                      [("phone", "+1 (555) 010-9999")], [], []]


def test_personal_data_in_loose_formats(spark):
    # Made-up addresses and numbers.
    rng = random.Random(3)
    texts = [f"{' '.join(words(i, 9))} {rng.choice(['anna', 'b.lee', 'carl7'])}@{rng.choice(['mail', 'post'])}.example.org "
             f"or {' '.join(words(i + 500, 9))} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} and so on"
             for i in range(200)]
    model = personal_data.train(table(spark, texts))
    text = "so write to dora (at) site (dot) org or to 415-555-2671 before 2024-05-17 please"
    assert [(kind, text[a:b]) for kind, a, b, _ in model.spans(text)] == [
        ("email", "dora (at) site (dot) org"), ("phone", "415-555-2671")]


def test_personal_data_without_any_strict_span_to_learn_from(spark):
    df = table(spark, ["on 2024-05-17 at noon", "call 415-555-2671", None])
    got = personal_data.find_personal_data(df, personal_data.train(df)).collect()
    assert [r.personal_data for r in got] == [[], [], []]
    assert personal_data.find_personal_data(df.limit(0), personal_data.train(df.limit(0))).count() == 0


def test_personal_data_in_very_long_texts_takes_little_time(spark):
    # Made-up addresses and numbers, in texts that took minutes when each candidate met all others.
    model = personal_data.train(table(spark, [f"{a} a{i}@mail.example.org or +1 (415) 555-{1000 + i} so" for i, a in
                                              enumerate(words(1, 200))]))
    start = time.monotonic()
    found = model.spans("x" * 400_000 + " (at) nowhere; " + "y" * 400_000 + "(at)site.org")
    assert [s[:1] + s[2:] for s in found] == [("email", 800_027, False)]
    many = " and ".join(f"+1 (415) 555-{1000 + i % 9000}" for i in range(20_000))
    assert len(model.spans(many)) == 20_000 and time.monotonic() - start < 60


def test_quality_without_a_filled_line_gives_the_share_of_good_ones():
    scores = quality.fit([b"", b" \n", None, b""], np.array([1, 0, 1, 1])).score([b"some words", b"", None])
    assert np.allclose(scores, 0.75, atol=0.01)


def test_quality_learns_from_long_documents(spark):
    # Made-up texts of 100 lines.
    good = ["\n".join(" ".join(words(100 * i + j, 12)) + "." for j in range(100)) for i in range(10)]
    texts = good + [g.replace(" ", " ### ") for g in good]
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(20)], "doc_id long, quality int")
    scores = quality.train(table(spark, texts), labels).score([t.encode() for t in texts])
    assert (scores[:10] >= 0.7).all() and (scores[10:] < 0.3).all()
    with pytest.raises(ValueError):
        quality.train(table(spark, texts), labels.limit(0))


@pytest.mark.parametrize("operator", [
    minhash_dedup.near_duplicates, mixing.mix_sources, line_dedup.drop_repeated_lines, passage_dedup.repeated_passages])
def test_empty_and_repeated_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0
    twice = table(spark, ["a b c\nd e\nf", None]).union(table(spark, ["a b c\nd e\nf", None]))
    operator(twice.selectExpr("if(text is null, null, doc_id) doc_id", "text", "source")).count()


def test_empty_vectors(spark):
    _, df = vectors(spark)
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
