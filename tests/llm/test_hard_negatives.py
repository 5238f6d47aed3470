"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwater.llm.hard_negatives import _TILE, DIRECTIONS, _Block, mine_hard_negatives, reference_directions

KIND = "vec_id bigint, embedding array<float>, label int, rank string"


@pytest.fixture(scope="module")
def vectors():
    drawn = np.random.default_rng(3)
    centres = drawn.standard_normal((4, 8))
    rows = [(i, (centres[i % 4] * (i % 3 > 0) + drawn.standard_normal(8) * 0.4).astype(np.float32).tolist(), i * 7 % 5, "") for i in range(300)]
    same = rows[20][1]
    rows += [(300 + i, same, i % 2, None) for i in range(40)]  # many ties
    rows += [(400, None, 1, ""), (410, same, None, ""), (420, [1.0, None], 1, ""), (430, [math.nan] * 8, 1, ""), (440, [math.inf, 1.0], 2, "")]
    return [*rows, (450, [], 1, ""), (460, [0.0] * 8, 2, ""), (470, [0.5, -0.5], 3, ""), (480, [3e4] * 8, 1, ""), (481, [3e4] * 8, 2, ""), (482, [2.9e4] * 8, 1, "")]


def _expected(vectors, step):
    good = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, _ in vectors if v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ca in good:
        if a % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, v, strict=False)), i, c) for i, v, c in good)
        for p, positive, _ in [x for x in scores if x[2] == ca and x[1] != a][:5]:
            fits = [(i, -s) for s, i, c in scores if c != ca and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4000, 10_000), (70, 9)])
def test_all_anchors_get_the_same_negatives_as_by_brute_force(spark, vectors, blocks):
    rows = spark.createDataFrame(vectors, KIND).repartition(3)
    found = mine_hard_negatives(rows, F.col("vec_id") % 10 == 0, row_block=blocks[0], anchor_block=blocks[1])
    assert sorted(map(tuple, found.collect())) == _expected(vectors, 10)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], KIND), F.lit(True)).count() == 0


def test_stored_angles_bound_every_score():
    import pyarrow as pa

    drawn = np.random.default_rng(1)
    rows = np.floor(drawn.standard_normal((500, 6)) * 50 + drawn.choice([-90, 0, 90], (500, 1)))
    rows[7] = 0
    length = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ reference_directions(6).T / np.maximum(length, 1e-300)[:, None], -1, 1))
    assert angles.shape[1] == DIRECTIONS
    table = pa.table({"id": np.arange(500), "label": np.zeros(500, np.int64), "length": length, "angles": list(angles), "vector": list(rows)})
    block = _Block(table, 6, 1.0)
    low, high = block.score_bounds(angles, length)
    scores = rows @ block.vectors.T
    for tile in range(len(block.starts)):
        own = scores[:, tile * _TILE : (tile + 1) * _TILE]
        assert (own >= low[:, tile, None]).all() and (own <= high[:, tile, None]).all()
    assert (high - low < 2 * np.outer(length, block.longest) * 0.9).any()  # the bounds tell something
