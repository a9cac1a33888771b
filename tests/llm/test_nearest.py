"""Neighbour search against all pairs.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpistar.llm import nearest

SCHEMA = "vec_id long, embedding array<double>, score int"


def _plain(rows, k):
    usable = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and v and None not in v
              and np.isfinite(np.array(v, float)).all() and any(v)]
    out = set()
    for i, v in usable:
        if i % 5 == 0:
            others = sorted((-round(float((v * w).sum()), 9), j) for j, w in usable if j != i and len(w) == len(v))
            out |= {(i, j) for _, j in others[:k]}
    return out


def _found(spark, rows, **options):
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **options).collect()
    for query in {x.query_id for x in found}:
        own = sorted((x for x in found if x.query_id == query), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == list(range(1, len(own) + 1))
        assert [(-x.score, x.vec_id) for x in own] == sorted((-x.score, x.vec_id) for x in own)
    return {(x.query_id, x.vec_id) for x in found}


def test_recall_over_many_blocks(spark):
    r = np.random.default_rng(5)
    centres = r.standard_normal((40, 16)) * 3
    vectors = centres[r.integers(0, 40, 6000)] + r.standard_normal((6000, 16))
    vectors *= r.uniform(0.5, 2, (6000, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    want = _plain(rows, 10)
    assert len(_found(spark, rows, k=10, block_rows=700, query_rows=500) & want) >= 0.95 * len(want)


def test_copies_ties_and_unusable_vectors(spark):
    copies = [(i, [1.0, 2.0, 2.0], 0) for i in range(900)]
    odd = [(1000, None, 0), (1005, [], 0), (1010, [0.0, 0.0, 0.0], 0), (1015, [1.0, None, 2.0], 0), (1020, [1.0, float("nan"), 2.0], 0),
           (1025, [float("inf"), 1.0, 2.0], 0), (None, [1.0, 1.0, 1.0], 0), (1030, [3.0, 4.0], 0), (1031, [1.0, 0.0], 0), (1035, [7.0], 0)]
    assert _found(spark, copies + odd, k=7, block_rows=100) == _plain(copies + odd, 7)
    assert _found(spark, [], k=7) == set()


@pytest.mark.parametrize("certainty, freedom, value", [(0.95, 10, 18.307), (0.5, 2, 1.386), (0.99, 4, 13.277)])
def test_chi_square_bound(certainty, freedom, value):
    assert nearest.chi_square_bound(certainty, freedom) == pytest.approx(value, abs=1e-3)
