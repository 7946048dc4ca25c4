"""Hard negatives and exact products against brute force, on made-up vectors."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rxdemand.llm import vector_blocks
from rxdemand.llm.hard_negatives import hard_negatives, packed, unpacked

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _brute_force(rows, anchors, factor=4):
    whole = {i: ([math.floor(x * factor) for x in v], label) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][0], whole[b][0]))
    found = []
    for a in whole.keys() & set(anchors):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for s, p in [(-s, b) for s, b in ranked if whole[b][1] == whole[a][1]][:5]:
            near = [(b, -n) for n, b in ranked if whole[b][1] != whole[a][1] and 50 * s <= -100 * n <= 95 * s][:3]
            found += [(a, p, rank, b, s, n) for rank, (b, n) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    rows = [(i - 100, [rng.choice([-1.0, 0.0, 0.3, 0.5, 1.0, 2.0]) for _ in range(5)], rng.choice([0, 0, 0, 1, 2]), "x") for i in range(300)]
    rows += [(400, None, 0, "x"), (401, [1.0, None], 0, "x"), (402, [float("nan")], 0, "x"), (403, [float("inf")], 1, "x"),
             (404, [1.0], None, "x"), (None, [1.0], 0, "x"), (405, [], 0, "x"), (406, [0.0] * 5, 1, "x"), (407, [9.0, 9.0], 7, "x")]
    anchors = [*range(-100, 200, 9), 400, 405, 406, 407]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(vectors.union(vectors), spark.createDataFrame([(a,) for a in anchors], "vec_id long"), factor=4.0).collect()
    want = _brute_force(rows, anchors)
    assert sorted(map(tuple, got)) == want and len(want) > 100


def test_empty_tables_have_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 0, "x")], SCHEMA)
    assert [hard_negatives(v, a).count() for v, a in ((empty, empty), (one, empty), (one, one))] == [0, 0, 0]


def test_keys_sort_from_the_highest_score_down():
    rows = [(-5, 7, False, 1), (-5, 7, False, 2), (-5, 7, True, 0), (-5, -1, False, -9), (-5, -(2**63), True, 4), (3, 2**63 - 1, False, 4)]
    keys = packed.func(*(pa.array(c) for c in zip(*rows)))
    assert keys.to_pylist() == sorted(keys.to_pylist())
    assert list(unpacked(keys)) == rows


def test_products_are_exact_for_any_size():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(-(1 << 10), 1 << 10, (9, 4)) * (1 << rng.integers(0, 50, (9, 1))) for _ in range(2))
    want = [[max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(p, q)))) for q in b.tolist()] for p in a.tolist()]
    assert vector_blocks.products(a, b).tolist() == want
