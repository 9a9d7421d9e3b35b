"""Operators on links, pages, vectors and orders, against brute force."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import main_text, nearest_vectors, similarity_join, training_order, urls
from millrace.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(rows, words, percent):
    """Set size and smallest linked id of each row, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets[i] = {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()
    group = {i: i for i in sets}
    for i, one in sets.items():
        for j, other in sets.items():
            if i < j and one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_all_pairs(spark, words, percent):
    """Texts with a few words changed, a shared passage, and odd rows, all made up for the test."""
    rng = np.random.default_rng(words)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "one two"), (5, " one\ttwo "), (6, "É a"), (7, "é a")]
    for base in range(25):
        text = [f"w{n}" for n in rng.integers(0, 500, int(rng.integers(5, 120)))]
        for _ in range(6):
            copy = [w if rng.random() > 0.02 else f"x{rng.integers(99)}" for w in text]
            rows.append((len(rows), " ".join(copy) + (f" {passage}" if base % 3 == 0 else "")))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    join = similarity_join.SimilarityJoin(words, percent, frequent=5, part=2 if words == 3 else 2048)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(docs, join).collect()}
    expected = plain_groups(rows, words, percent)
    assert found == expected
    kept = similarity_join.keep_one_of_each_group(docs.union(docs.limit(5)), join)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in expected.values()})


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 95)])
def test_large_groups_of_alike_texts_equal_all_pairs(spark, words, percent):
    """Texts made up as copies of two related templates, many of them too different to link."""
    rng = np.random.default_rng(percent)
    template = [f"w{n}" for n in rng.integers(0, 5000, 150)]
    templates = [template, template[:100] + [f"v{n}" for n in range(50)], template[:12]]
    rows = []
    for i in range(240):
        changed = rng.choice([0.005, 0.02, 0.04, 0.08])
        start = int(rng.integers(0, 4))
        rows.append((i, " ".join(w if rng.random() > changed else f"x{rng.integers(30)}" for w in templates[i % 3][start:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = plain_groups(rows, words, percent)
    assert len({group for _, group in expected.values()}) > 10
    for max_frequent in (4_000_000, 60):
        join = similarity_join.SimilarityJoin(words, percent, long_list=4, max_frequent=max_frequent)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(docs, join).collect()}
        assert found == expected


def test_shingles_of_all_documents_are_counted(spark):
    """Twelve of 30,000 made-up texts share a shingle."""
    docs = spark.range(30_000).selectExpr("CASE WHEN id % 2500 = 7 THEN 'Shared by twelve' ELSE concat('text number ', id) END AS text")
    codes, counts = similarity_join.frequent_shingles(docs, similarity_join.SimilarityJoin(words=3))
    assert counts.tolist() == [12]
    shared, other = (similarity_join.shingles(text, 3) for text in ("shared by twelve", "text number 1"))
    assert similarity_join.commonness(np.concatenate([shared, other]), codes, counts).tolist() == [12, 0]


def test_only_asked_sets_are_made_and_texts_stay_in_place(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(2000)], "doc_id long, text string")
    join = similarity_join.SimilarityJoin(words=3)
    sets = similarity_join._sets_of(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("owner")), join)
    found = {np.frombuffer(row.hashes, np.uint64)[0] for row in sets.collect()}
    asked = {similarity_join.shingles(f"text number {i}", 3)[0] for i in range(0, 2000, 100)}
    assert asked <= found and len(found) < 25
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()


def test_repeated_ids_are_judged_by_their_own_texts(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in "abc")
    rows = [(1, one), (2, one + " end"), (2, two), (3, two), (4, three), (4, three), (4, one), (5, three + " end"),
            (6, None), (6, two + " end"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = similarity_join.keep_one_of_each_group(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, one), (2, two), (4, three), (6, None), (None, one)], key=str)


def test_similar_groups_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.similar_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_most_specific_url_rule(spark):
    rules = [urls.UrlRule("allow", "org"), urls.UrlRule("block", "b.org", "/x/"), urls.UrlRule("allow", "a.b.org", "/x/y"),
             urls.UrlRule("allow", "c.org"), urls.UrlRule("block", "c.org")]
    cases = {None: ("", "", None, "block"), "no scheme": ("", "", None, "block"),
             "http://B.org/x/1?q=/#f": ("b.org", "/x/1", "b.org/x/", "block"),
             "http://a.b.org/x/yes": ("a.b.org", "/x/yes", "a.b.org/x/y", "allow"),
             "http://ab.org/x/": ("ab.org", "/x/", "org/", "allow"), "http://b.org": ("b.org", "", None, "block"),
             "http://c.org/": ("c.org", "/", "c.org/", "block"), "x://É.ORG/": ("É.org", "/", "org/", "allow")}
    pages = spark.createDataFrame([(u, 0) for u in cases], "url string, host int")
    for row in urls.judge_urls(pages, rules, default="block").collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url]
    with pytest.raises(ValueError):
        urls.judge_urls(pages, rules, max_rules=2)


def test_main_text_of_pages(spark):
    """The pages are made up for the test."""
    article = "<nav>Menu</nav><article><h1>Title</h1><p>One &amp; <b>t</b>wo<br>x<p>three<div class='ad'>Buy</div></article><footer>F"
    plain = "<div>Site name</div><p>{}</p><div>All rights</div>"
    rows = [(1, "http://h.org/a", article), (2, "http://h.org/b/1", plain.format("first")),
            (3, "http://h.org/b/2", plain.format("second")), (4, "http://g.org/", plain.format("alone")),
            (5, None, None), (6, "http://h.org/c", ""), (7, None, "<p>no host</p>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    found = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert found == {1: "Title One & two x three", 2: "first", 3: "second", 4: "Site name alone All rights", 5: "", 6: "",
                     7: "no host"}


def test_copied_pages_keep_their_text(spark):
    """The pages are made up for the test."""
    plain = "<div>Site name</div><p>{}</p><div>All rights</div>"
    rows = [(1, "http://h.org/b/1", "first"), (2, "http://h.org/b/1", "first"), (3, "http://h.org/b/1?from=x", "first"),
            (4, "http://h.org/b/2", "second"), (5, "http://h.org/z", "first"), (6, "http://g.org/", "alone"),
            (7, "http://g.org/", "alone")]
    pages = spark.createDataFrame([(i, u, plain.format(t)) for i, u, t in rows], "page_id int, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_texts(pages.repartition(3)).collect()}
    alone = "Site name alone All rights"
    assert found == {1: "first", 2: "first", 3: "first", 4: "second", 5: "first", 6: alone, 7: alone}


@pytest.mark.parametrize("html, lines", [
    ("<body class='has-sidebar'><p>text</p></body>", ["text"]),
    ("<body class='sidebar'><main id='comments'><article class='share'>text</article></main></body>", ["text"]),
    ("<div class='no-sidebar'>text</div><div class='wide Sidebar'>links</div>", ["text"]),
    ("<article class='share-enabled'>text<div id='share'>links</div></article>", ["text"]),
])
def test_only_whole_names_mark_furniture(html, lines):
    assert [line for line, _ in main_text.page_blocks(html)] == lines


@pytest.mark.parametrize("html, lines", [
    ("<html><head><meta charset='utf-8'><title>Name</title><body><p>text", ["text"]),
    ("<head><title>Name</title><script>x</script><p>text", ["text"]),
    ("<head><title>Name</title>text", ["text"]),
    ("<p class='ad'>Buy <b>now<p>one<p class='ad'>Buy<div>two</div>", ["one", "two"]),
    ("<ul><li class='ad'>Buy<ul><li>more</ul><li>one<li class='ad'><p>Buy<li>two</ul>", ["one", "two"]),
    ("<dl><dt class='ad'>Buy<dd>one<dt>two</dl>", ["one", "two"]),
    ("<table><tr class='ad'><td>Buy<table><tr><td>more</table><tr><td class='ad'>Buy<td>one<tbody><tr><td>two</table>",
     ["one", "two"]),
    ("<div class='ad'><p>Buy<p>more<ul><li>and<li>more</ul></div>text", ["text"]),
])
def test_end_tags_may_be_left_out(html, lines):
    assert [line for line, _ in main_text.page_blocks(html)] == lines


def test_common_lines():
    assert main_text.common_lines(list("abcdxe"), list("zbcye")) == [1, 2, 5]
    assert main_text.common_lines([], ["a"]) == []


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(6)
    points = (rng.normal(size=(20, 8))[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 8))).astype(np.float32)
    points[7] = points[8]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (9005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id > 9000")).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for query, near in found.items():
        exact = np.sqrt(((points.astype(float) - points[query].astype(float))**2).sum(1))
        assert all(abs(exact[i] - score) < 1e-12 for i, score in near)
        assert near == sorted(near, key=lambda n: (n[1], n[0])) and len(near) == 10
        hits += len({i for i, _ in near} & set(np.argsort(np.where(np.arange(3000) == query, np.inf, exact))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    few = table.where("vec_id < 4 or vec_id > 9000")
    assert nearest_vectors.nearest_vectors(few, few).count() == 12
    assert nearest_vectors.nearest_vectors(few.where("false"), few).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_and_its_inverse(size):
    order = training_order.Permutation(size, key=5)
    slots = order.slots(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert (order.positions(slots) == np.arange(size)).all()


def test_shards_hold_each_record_at_its_slot(spark, tmp_path):
    rows = [(i, bytes([i % 250 + 1] * (i % 5)), "x") for i in range(700)] + [(700, None, None), (None, b"\0\0", None)]
    spark.createDataFrame(rows, "id int, tokens binary, shard string").repartition(6).write.parquet(f"{tmp_path}/in")
    table = spark.read.parquet(f"{tmp_path}/in").withColumnRenamed("shard", "name")
    found = training_order.write_shards(table, 4, f"{tmp_path}/shards", shards=11, key=3).collect()
    tokens = {i: t or b"" for i, t, _ in rows}
    assert sorted(r.slot for r in found) == list(range(702))
    shards = {r.shard: r for r in spark.read.parquet(f"{tmp_path}/shards").collect()}
    assert len(shards) == 11 and max(s.n_records for s in shards.values()) < 3 * 702 / 11
    for row in found:
        shard = shards[row.shard]
        record = bytes(shard.records[row.byte_offset:row.byte_offset + row.length_bytes])
        assert record == tokens[row.id] and row.length_bytes == shard.lengths[row.byte_offset // 4]
    in_order = sorted(found, key=lambda r: r.slot)
    assert [r.shard for r in in_order] == sorted(r.shard for r in found)
    again = training_order.write_shards(table, 4, f"{tmp_path}/again", shards=5, key=3).collect()
    assert {r.id: r.slot for r in again} == {r.id: r.slot for r in found}
    other = training_order.write_shards(table, 4, f"{tmp_path}/other", shards=5, key=4).collect()
    assert {r.id: r.slot for r in other} != {r.id: r.slot for r in found}
    assert training_order.write_shards(table.where("id < 0"), 4, f"{tmp_path}/none", shards=2).count() == 0


def test_tokens_longer_than_a_record_are_an_error(spark, tmp_path):
    sequences = spark.createDataFrame([(0, b"abcd"), (1, b"abcde")], "id long, tokens binary")
    with pytest.raises(Exception, match="tokens of 5 bytes do not fit a record of 4"):
        training_order.write_shards(sequences, 4, str(tmp_path / "shards"), shards=1)


def test_ids_in_two_bytes(spark):
    rows = spark.createDataFrame([(np.array([0, 7, 65535], "<u4").tobytes(),), (b"",), (None,)], "tokens binary")
    found = [bytes(r[0]) for r in rows.select(training_order.narrow_ids(F.col("tokens"))).collect()]
    assert found == [np.array([0, 7, 65535], "<u2").tobytes(), b"", b""]
