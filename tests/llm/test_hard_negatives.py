"""The bucketed search for hard negatives against multiplying every pair out."""

from __future__ import annotations

import numpy as np
import pytest

from racelake.llm import hard_negatives as hard

SCHEMA = "id long, label int, vector array<long>, place int, rank int"


def brute_force(rows: list[tuple], anchor) -> set[tuple]:
    known: dict = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and None not in vector:
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    out = set()
    for a, (label, vector) in known.items():
        if anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in known.items() if i != a)
            for positive, p, _ in [s for s in scored if s[2] == label][:5]:
                near = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
                out |= {(a, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return out


def vectors(kind: str) -> list[tuple]:
    rng = np.random.default_rng(8)
    if kind == "few dimensions":  # focus coordinates leave few candidates
        values = (rng.normal(size=(3000, 3)) * rng.gamma(2, 40, (3000, 1))).astype(int)
    elif kind == "one vector":  # a third of all rows alike, so scores tie
        values = rng.integers(-9, 9, (1200, 8))
        values[::3] = values[0]
    else:
        values = rng.integers(-2, 2, (300, 2)) * 1_000_000_000 if kind == "long numbers" else np.zeros((60, 4), int)
    return [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(values)]


@pytest.mark.parametrize("kind", ["few dimensions", "one vector", "long numbers", "zeros"])
def test_the_same_negatives_as_brute_force(spark, kind):
    rows = vectors(kind)
    rows += [(None, 1, [1, 2]), (20_000, None, [1, 2]), (20_020, 1, None), (20_040, 1, [None, 2]), (20_060, 1, []), (20_080, 1, [5]), rows[40], (40, 0, [1])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    got = [tuple(r) for r in hard.hard_negatives(table, lambda i: i % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 20 == 0)


def test_buckets_leave_rows_out_without_losing_one():
    rng = np.random.default_rng(9)
    rows = rng.integers(-90, 90, (900, 3))
    lengths = np.sqrt((rows ** 2).sum(axis=1))
    anchors, bucket = rows[:40], hard.LengthBucket(rows, lengths)
    least = np.array([np.sort(rows @ a)[-8] for a in anchors], float)
    seen = {}
    for asked, among in bucket.candidates(anchors, lengths[:40], least):
        seen |= {int(a): set(np.arange(900)[among].tolist()) for a in asked}
    assert all(set(np.flatnonzero(rows @ a >= t).tolist()) <= seen[i] for i, (a, t) in enumerate(zip(anchors, least)))
    assert np.mean([len(s) for s in seen.values()]) < 200


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1], 0, 0), (2, 0, [1], 0, 0)], SCHEMA)
    assert hard.hard_negatives(table, lambda i: i % 20 == 0).count() == 0
    assert hard.hard_negatives(table.limit(0), lambda i: i % 20 == 0).count() == 0
