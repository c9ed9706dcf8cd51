"""Exact vector searches against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tarifa.llm import blocks, hard_negatives, top_products
from tarifa.llm.hard_negatives import mine_hard_negatives, packed_products
from tarifa.llm.top_products import largest_products, near_by_coordinates

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, rank string"


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of few rows, so that small tables need many of them."""
    for module in (blocks, top_products, hard_negatives):
        monkeypatch.setattr(module, "BLOCK_COMPONENTS", 8 * 40)
        monkeypatch.setattr(module, "QUERY_BLOCK_ROWS", 7)


def made_up_vectors(seed: int, spread: float) -> list[tuple]:
    """Vectors of very different lengths, close ones, repeated rows, and rows that cannot be compared."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(300, 8)) * np.exp(spread * rng.normal(size=(300, 1)))
    vectors[50:90] = vectors[50] * rng.uniform(0.99, 1.01, (40, 8))
    vectors[100:110] = vectors[100]
    vectors[120] = 0
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 4)), 0.5, "x") for i, v in enumerate(vectors)]
    odd = [(400, None, 1), (405, [None] * 8, 1), (410, [math.nan] * 8, 1), (415, [math.inf] * 8, 2), (420, [1.0], 1), (425, [], 1)]
    return rows + rows[10:20] + [(*o, None, None) for o in odd] + [(None, [1.0] * 8, 1, None, None), (430, [1.0] * 8, None, None, None)]


def whole_numbers(rows: list[tuple], need_label: bool) -> dict[int, tuple[list[int], int]]:
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or len(vector) != 8 or (need_label and label is None):
            continue
        if all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    return usable


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_largest_products_equal_brute_force(spark, small_blocks, spread):
    rows = made_up_vectors(1, spread)
    found = largest_products(spark.createDataFrame(rows, SCHEMA), blocks.F.col("vec_id") % 5 == 0, k=4)
    usable = whole_numbers(rows, need_label=False)
    expected = set()
    for query in (i for i in usable if i % 5 == 0):
        best = sorted((-product(usable[query][0], v), i) for i, (v, _) in usable.items() if i != query)[:4]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(expected)
    assert set(rows_found) == expected


def test_largest_products_of_few_or_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (5, [0.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, largest_products(two, blocks.F.lit(True)).collect())) == [(0, 1, 5, 0), (5, 1, 0, 0)]
    assert largest_products(two.limit(0), blocks.F.lit(True)).collect() == []


def test_coordinates_never_rule_out_a_near_vector():
    rng = np.random.default_rng(2)
    query = rng.normal(size=6)
    near = query + rng.normal(size=(4000, 6)) * rng.uniform(0, 0.5, (4000, 1))
    units = near / np.linalg.norm(near, axis=1, keepdims=True)
    for cosine in (0.95, 0.99, 0.999):
        kept = near_by_coordinates(query, units, cosine)
        reach = units @ (query / np.linalg.norm(query)) >= cosine
        assert kept[reach].all() and not kept.all()


@pytest.mark.parametrize("largest", [1, 150, 70_000, 1 << 28])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest + 1, (5, 12)), rng.integers(-largest, largest + 1, (11, 12))
    exact = np.array([[product(x, y) for y in b.tolist()] for x in a.tolist()])
    assert (packed_products(a.astype(float), b.astype(float)) == exact).all()


def test_hard_negatives_equal_brute_force(spark, small_blocks):
    rows = made_up_vectors(3, 0.3)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), blocks.F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    usable = whole_numbers(rows, need_label=True)
    expected = set()
    for anchor in (i for i in usable if i % 10 == 0):
        own, label = usable[anchor]
        scored = sorted((-product(own, v), i, other) for i, (v, other) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:3]:
            fitting = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:4]
            expected |= {(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(fitting, 1)}
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(expected) and expected
    assert set(rows_found) == expected


def test_hard_negatives_of_an_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), blocks.F.lit(True)).collect() == []
