"""Hard negatives against a plain search over all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentgrid.llm import hard_negatives
from rentgrid.llm.hard_negatives import hilbert_key, mine_hard_negatives


def plain(rows, anchors, positives=5, negatives=5):
    found = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in rows:
        if i not in anchors:
            continue
        others = sorted((-score(v, w), j, k) for j, k, w in rows if j != i)
        for p, j, k in [o for o in others if o[2] == label][:positives]:
            near = [o for o in others if o[2] != label and 80 * -p <= 100 * -o[0] <= 100 * -p]
            found |= {(i, j, rank + 1, o[1], -p, -o[0]) for rank, o in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("scale", [20, 1 << 27])
def test_equals_a_plain_search(spark, monkeypatch, scale):
    random.seed(1)
    centres = [[random.randint(-scale, scale) for _ in range(6)] for _ in range(4)]
    rows = [(i, random.randint(0, 2), [c + random.randint(-5, 5) for c in random.choice(centres)]) for i in range(600)]
    rows += [(600 + i, i % 2, centres[0]) for i in range(200)]  # one very common vector
    anchors = {i for i, *_ in rows if i % 20 == 0}
    for name, value in {"ROWS_PER_BLOCK": 50, "ANCHORS_AT_ONCE": 7, "CELLS": 1000}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == plain(rows, anchors)


def test_odd_rows(spark):
    # Made up for the test: missing parts, a repeated row, a short vector.
    rows = [(0, 1, [3, 4]), (0, 1, [3, 4]), (1, 1, [2, 2]), (2, 2, [4]), (3, None, [9, 9]), (4, 2, None), (5, 2, [1, None]), (None, 2, [4, 0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("id", F.lit("x")).withColumn("block", F.lit(1))
    assert [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 14, 12)]
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_the_curve_visits_each_cell_once_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    key = hilbert_key(cells, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[:, np.argsort(key)])).sum(axis=0) == 1).all()
