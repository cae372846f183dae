"""Benchmark passages in documents against brute force."""

import random
import re

import pytest

from promiselens.llm.benchmark_passages import find_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def by_brute_force(text, items, length):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        asked = words(item)
        for i in range(max(1, len(asked) - length + 1) if asked else 0):
            window = asked[i : i + length]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= {item_id} - {None}
    return len(own), sorted(hit), ids


@pytest.mark.parametrize("at_once", [7, 200_000])
def test_passages_equal_brute_force(spark, at_once):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["Aé", "b", "c3", "D,", "e\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 3, 40, 300]))) for i in range(60)] + [(100, None), (None, "b b c3 b"), (101, "C3"), (101, "b b c3 b")]
    docs += [(102, "q " * 5000 + "zz b b c3 b " * 3)]  # a long one with a rare word
    items = [(i, text(rng.choice([5, 6, 9]))) for i in range(10)] + [(20, "zz b"), (20, "b b c3 b"), (None, "c3"), (21, None), (22, "?!"), (23, "q q q")]
    found = find_passages(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_words string"),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string"),
        length=5,
        at_once=at_once,
    ).collect()
    key = lambda row: (row[0] is None, row[0], row[1], row[2])
    got = sorted(((r.doc_id, r.n_words, list(r.hit_words), set(r.item_ids)) for r in found), key=key)
    assert got == sorted(((i, *by_brute_force(t, items, 5)) for i, t in docs), key=key)


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in find_passages(docs, items.limit(0)).collect()] == [(1, 3, [], [])]
