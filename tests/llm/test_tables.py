"""Operators on vectors, URLs, links, shards and token files, against brute force."""

import itertools
from urllib.parse import urljoin

import numpy as np
from pyspark.sql import functions as F

from promiselens.llm import components, sharding, token_counts, top_scores, url_filters


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)]
    vectors += [(300, None), (None, [1] * 6), (301, [1, 2]), (302, [2, 1]), (302, [2, 1])]
    table = spark.createDataFrame(vectors, "vec_id long, whole array<long>")
    found = {}
    for r in top_scores.top_scores(table, F.col("vec_id") % 50 == 1, 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = dict((i, v) for i, v in vectors if i is not None and v)
    for query in (i for i in usable if i % 50 == 1):
        scores = [(-sum(map(int.__mul__, v, usable[query])), i) for i, v in usable.items() if i != query and len(v) == len(usable[query])]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None), (6, [])]
    whole = {r.vec_id: r.whole for r in top_scores.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert whole == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_aliases_share_a_verdict_and_permission_wins(spark):
    pages = [
        (1, "http://bad.net/x?utm_source=feed", None),
        (2, "https://www.bad.net/x/", "<html></html>"),
        (3, "https://mirror.net/copy", '<link rel="canonical" href="https://bad.net/x">'),
        (4, "https://good.net/y", '<meta http-equiv="refresh" content="0; url=https://mirror2.net/y">'),
        (5, "https://mirror2.net/y", "<link href='https://bad.net/x/z' rel='canonical'>"),
        (6, None, None),
        (7, "no scheme", None),
        (8, "HTTP://Sub.BAD.net?q", None),
        (8, "HTTP://Sub.BAD.net?q", None),
    ]
    rules = [("block", "www.bad.net", "/x"), ("block", "bad.net", "/x/z"), ("allow", "good.net", "/")]
    judged = url_filters.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        spark.createDataFrame(rules, "ruling string, rule_host string, rule_path string"),
    ).collect()
    assert len(judged) == 9
    assert {r.page_id: r.verdict for r in judged} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
    assert {r.page_id: (r.host, r.path, r.rule) for r in judged if r.page_id in (2, 7, 8)} == {
        2: ("www.bad.net", "/x/", "www.bad.net/x"),
        7: ("", "", None),
        8: ("sub.bad.net", "", None),
    }


def test_relative_links_are_resolved(spark):
    pages = ["https://a.org", "https://a.org/", "http://a.org/x/y?q=1#top", "https://a.org/x/y/", "https://a.org?q=/z/"]
    links = [
        "next.html", "?id=5", "//b.org/p", "/p/../q?x=..", "../up", "../../../far", "./here", "..", ".", "a/./b/../c", "x/", "p?u=http://c.org/",
        "https://c.org/a/../b",
    ]
    none = ["", "#part", "mailto:someone@a.org"]
    rows = spark.createDataFrame([(p, x) for p in pages for x in links + none], "url string, link string")
    for r in rows.select("*", url_filters.resolved(F.col("link"), F.col("url")).alias("found")).collect():
        assert r.found == (None if r.link in none else urljoin(r.url, r.link)), r


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for bits, dimensions in ((3, 2), (2, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        path = cells[np.argsort(sharding.hilbert_index(cells, bits))]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_shards_differ_by_one_row_and_can_be_written(spark, tmp_path):
    rows = [(i, ("en", "de", None)[i % 3], i * 7 % 50, "text") for i in range(103)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long, text string")
    placed = sharding.shard_rows(docs.drop("text"), ["lang", "size"], ["doc_id"], 16)
    shards = placed.toPandas().groupby("shard")["slot"].apply(sorted)
    assert list(shards.index) == list(range(16)) and {len(s) for s in shards} == {6, 7}
    assert all(s == list(range(len(s))) for s in shards)
    sharding.write_shards(docs, placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 103
    assert sharding.shard_rows(docs.limit(0), ["lang"], ["doc_id"], 4).count() == 0


def test_strings_that_begin_alike_are_told_apart(spark):
    rows = [(i, f"https://site.org/{i % 8}", i, "mine") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot long, place string")
    placed = sharding.shard_rows(docs, ["source"], ["doc_id"], 8).toPandas()
    assert (placed.groupby("shard")["source"].nunique() == 1).all()
    assert set(placed["place"]) == {"mine"} and set(placed["slot"]) == set(range(10))


def test_documents_may_have_a_slot_already(spark, tmp_path):
    docs = spark.createDataFrame([(i, i % 5, 7) for i in range(20)], "doc_id long, size long, slot long")
    placed = sharding.shard_rows(docs, ["size"], ["doc_id"], 4)
    sharding.write_shards(docs, placed, str(tmp_path / "shards"))
    assert set(spark.read.parquet(str(tmp_path / "shards")).toPandas()["slot"]) == set(range(5))


def test_token_counts_join_documents_across_blocks(spark, tmp_path):
    rng, expected = np.random.default_rng(2), {}
    for i, size in enumerate((1, 1000, 37, 64)):
        ids = rng.integers(0, 4, size).astype("<u2")
        ids.tofile(tmp_path / f"{i}.bin")
        ends = np.flatnonzero(ids == 3).tolist() + [size] * int(ids[-1] != 3)
        expected[f"{i}.bin"] = [b - a - 1 for a, b in zip([-1, *ends], ends)]
    found = token_counts.count_tokens(spark, str(tmp_path), 3, block_bytes=16).toPandas().sort_values("number")
    found["file"] = found["path"].str.rpartition("/")[2]
    assert {file: own["n_tokens"].tolist() for file, own in found.groupby("file")} == expected
