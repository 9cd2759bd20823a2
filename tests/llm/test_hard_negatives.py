"""Hard negatives against comparing every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import hard_negatives
from flightlens.llm.hard_negatives import mine_hard_negatives, pairs_by_sum

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


def expected_negatives(rows, is_anchor):
    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, *_ in rows
             if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for i, label, vector in known:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), j, of) for j, of, other in known if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_negatives_equal_comparing_all_rows(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    random = np.random.default_rng(6)
    centres = random.normal(0, 0.3, (8, 10))
    rows = [(k, (centres[k % 8] + random.normal(0, 0.1, 10)).tolist(), int(random.integers(0, 4)), "x") for k in range(700)]
    rows += [(700 + k, rows[10][1], k % 4, None) for k in range(40)]  # ties
    rows += [(800, None, 1, "x"), (900, [], 1, "x"), (901, [None] * 10, 1, "x"), (902, [float("nan")] * 10, 1, "x"),
             (903, [float("inf")] * 10, 1, "x"), (904, rows[3][1], None, "x"), (905, [0.5, 0.5], 2, "x"), (1000, [0.0] * 10, 1, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(found) > 500
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_negatives(rows, lambda i: i % 20 == 0)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], 3, "x")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(True)).count() == 0
    assert mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0


def test_cells_are_visited_by_descending_bound():
    random = np.random.default_rng(7)
    a, b = random.normal(size=9), random.normal(size=13)
    found = list(pairs_by_sum(a, b))
    assert {(i, j) for _, i, j in found} == {(i, j) for i in range(9) for j in range(13)}
    assert all(x[0] >= y[0] for x, y in zip(found, found[1:]))
