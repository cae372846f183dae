"""Hard negatives against brute force, and proof that most rows are skipped."""

import numpy as np
from pyspark.sql import functions as F

from promiselens.llm import hard_negatives


def by_brute_force(rows, is_anchor, positives=5, negatives=3):
    found = set()
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(map(int.__mul__, r[2], anchor[2])), r[0], r[1]) for r in rows if len(r[2]) == len(anchor[2]))
        for minus, positive, _ in [x for x in scored if x[2] == anchor[1] and x[1] != anchor[0]][:positives]:
            near = [x for x in scored if x[2] != anchor[1] and -50 * minus <= -100 * x[0] <= -95 * minus]
            found |= {(anchor[0], positive, i, x[1], -minus, -x[0]) for i, x in enumerate(near[:negatives], 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)  # several blocks and parts
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), rng.integers(-2, 7, 5).tolist()) for i in range(400)]
    rows += [(400 + i, 0, [3, 3, 3, 3, 3]) for i in range(60)]  # ties
    rows += [(500, 1, [0] * 5), (510, 2, [-5] * 5), (520, 0, [1, 2]), (521, 0, [2, 2]), (522, 1, [1, 2])]
    odd = [(530, None, [1] * 5), (540, 1, None), (None, 1, [1] * 5), (550, 1, []), rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, whole array<long>, rank string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = by_brute_force(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1, 2])], "vec_id long, label int, whole array<long>")
    for rows in (table, table.limit(0)):
        assert hard_negatives.hard_negatives(rows, F.col("vec_id") % 2 == 0).count() == 0


def test_members_stop_before_the_end_of_the_list():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8)) * 100
    rows = np.repeat(centres, 1000, axis=0) + rng.normal(size=(20_000, 8))
    members = centres[3] + rng.normal(size=(50, 8))
    everything = np.full((50, 1), -np.inf), np.full((50, 1), np.inf)
    for at, places, scores in hard_negatives.walk(members, rows, lambda who, which: np.full((who.size, which.size), True), *everything, 5):
        assert places.size < 5000
        exact = rows @ members[at]
        assert set(np.argsort(-exact)[:5]) <= set(places) and np.allclose(exact[places], scores)
