"""Hard negatives against scoring all rows by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starvote.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def mined(rows, anchors, positives, negatives, low=30, high=90):
    whole = {i: (label, np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int))
             for i, v, label in rows}
    found = []
    for anchor in anchors:
        label, vector = whole[anchor]
        scores = {i: int(vector @ v) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == label and i != anchor][:positives]:
            fit = [i for i in order if whole[i][0] != label
                   and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:negatives]
            found += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_components, scale", [(1 << 20, 1), (400, 1), (400, 3e5)])
def test_negatives_match_brute_force(spark, monkeypatch, block_components, scale):
    monkeypatch.setattr(mining, "BLOCK_COMPONENTS", block_components)
    made = np.random.default_rng(3)
    # Rounded components give many equal scores.
    rows = [(i, (np.round(made.normal(0.5, 1, 8), 1) * scale).tolist(), i % 3) for i in range(200)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = mining.hard_negatives(vectors, F.col("id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == mined(rows, range(0, 200, 10), 3, 4)


def test_packed_scores_are_exact():
    made = np.random.default_rng(4)
    for width, reach in ((1, 1), (64, 300), (700, 40), (5, 2**20), (3, 2**29)):
        anchors, rows = (made.integers(-reach, reach, (n, width)) for n in (7, 11))
        assert (mining.packed_scores(anchors, rows) == anchors @ rows.T).all()


def test_odd_rows(spark):
    rows = [(0, [1.0, 1.0], 1, "a"), (1, [1.0, 1.0], 1, "b"), (1, [9.0, 9.0], 2, "c"), (2, [0.5, 0.5], 2, None),
            (3, [0.5], 2, "d"), (4, None, 2, "e"), (5, [0.5, None], 2, "f"), (6, [0.5, float("nan")], 2, "g"),
            (7, [0.5, float("-inf")], 2, "h"), (8, [0.5, 0.5], None, "i"), (None, [0.5, 0.5], 2, "j"), (9, [], 2, "k")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(vectors, F.col("id") == 0, low=0)
    assert [tuple(r)[:4] for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 3), (0, 1, 3, 9)]
    assert mining.hard_negatives(vectors.where("false"), F.col("id") == 0).count() == 0
    assert mining.hard_negatives(vectors, F.lit(False)).count() == 0
