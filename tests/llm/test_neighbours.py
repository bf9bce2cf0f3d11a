"""Nearest neighbours: recall against brute force, ties, odd vectors."""

import numpy as np
import pytest

from foldframe.llm import neighbours


def brute(vectors, queries, k=5):
    out = {}
    for q in queries:
        v = vectors[q]
        scores = [(-(v * w).sum() / np.sqrt((v * v).sum()) / np.sqrt((w * w).sum()), i) for i, w in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("spread", [0.3, 100.0])  # close groups; no groups at all
def test_recall_and_scores(spark, spread):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 32))
    rows = [(i, [float(x) for x in centres[i % 40] + spread * rng.standard_normal(32)]) for i in range(4000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 40 = 0"), block_rows=1000).collect()
    want = brute({i: np.array(v) for i, v in rows}, range(0, 4000, 40))
    hits = 0
    for q, near in want.items():
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({i for _, i, _ in mine} & {i for i, _ in near})
    assert hits >= 0.9 * 5 * len(want)


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(300)] + [(1000 + i, [3.0, float(i), -1.0]) for i in range(3)]
    rows += [(2000, None), (2001, []), (2002, [0.0, 0.0, 0.0]), (2003, [1.0, None, 1.0]), (2004, [float("nan"), 1.0, 1.0]), (2005, [float("inf"), 1.0, 1.0]), (None, [1.0, 2.0, 3.0]), (2006, [1.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(vectors, vectors).collect()
    assert {r.query_id for r in got} == {*range(300), 1000, 1001, 1002}
    assert sorted(r.vec_id for r in got if r.query_id == 2) == [0, 1, 3, 4, 5]
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 299] == [0, 1, 2, 3, 4]


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 2)]
    assert neighbours.nearest(vectors.limit(0), vectors).collect() == []
