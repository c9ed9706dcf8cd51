"""Vector search and deduplication against brute force on small made-up vectors."""

import numpy as np
import pytest

from tarifa.llm import embedding_dedup
from tarifa.llm.embedding_dedup import near_duplicate_vectors
from tarifa.llm.neighbors import nearest_neighbors

SCHEMA = "vec_id long, embedding array<float>, key int, n int, vector int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + rng.normal(size=12) * 0.12 * (i % 3)).astype(np.float32).tolist()) for i in range(400)]
    return rows + [(400, None), (401, [0.0] * 12), (402, [None] + [1.0] * 11), (403, [float("nan")] + [1.0] * 11), (404, rows[0][1])]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2, 3) for i, v in vectors], SCHEMA)


def comparable(vectors):
    kept = [(i, v) for i, v in vectors if i not in (400, 401, 402, 403)]
    return np.array([i for i, _ in kept]), np.array([v for _, v in kept], float)


def test_links_and_groups_equal_brute_force(spark, table, vectors):
    ids, matrix = comparable(vectors)
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, True)
    labels = ids.copy()
    for _ in ids:
        labels = np.array([labels[row].min() for row in linked])
    expected = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), labels, strict=True)}
    expected |= {i: (0, i) for i in (400, 401, 402, 403)}
    got = near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(vectors)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_of_tiles_are_compared_without_a_shuffle(spark, table, monkeypatch):
    expected = {tuple(r) for r in near_duplicate_vectors(table).collect()}
    compared = []
    links = embedding_dedup.vector_links
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "vector_links", lambda *args: compared.append(links(*args)) or compared[-1])
    assert {tuple(r) for r in near_duplicate_vectors(table).collect()} == expected
    assert "hashpartitioning" not in compared[0]._jdf.queryExecution().executedPlan().toString()


def test_search_finds_nearly_all_neighbours(spark, table, vectors):
    ids, matrix = comparable(vectors)
    found = {}
    for r in nearest_neighbors(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in range(0, 400, 20):
        scores = (matrix * matrix[ids == i]).sum(axis=1)
        others = ids != i
        best = ids[others][np.lexsort([ids[others], -scores[others]])[:10]]
        assert len(found[i]) == 10 and all(s == pytest.approx(scores[ids == v][0]) for v, s in found[i])
        hits += len(set(best.tolist()) & {v for v, _ in found[i]})
    assert len(found) == 20 and hits >= 0.9 * 200
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbors(empty, table).count() == 0 and nearest_neighbors(table, empty).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5, 1.0])
def test_search_among_vectors_of_uneven_length(spark, spread):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(6000, 64))
    matrix *= np.exp(spread * rng.normal(size=6000) - np.log(np.linalg.norm(matrix, axis=1)))[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbors(table, table.where("vec_id % 60 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for i in range(0, 6000, 60):
        scores = matrix @ matrix[i]
        scores[i] = -np.inf
        hits += len(found[i] & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 100 and hits >= 0.9 * 2000


def test_one_longer_vector_changes_nothing(spark, table):
    longer = spark.createDataFrame([(900, [1.0] * 13, 1, 2, 3)], SCHEMA)
    more = table.unionByName(longer)
    expected = {tuple(r) for r in near_duplicate_vectors(table).collect()}
    assert {tuple(r) for r in near_duplicate_vectors(more).collect()} == expected | {(900, 0, 900, True)}
    asked = table.where("vec_id in (20, 40)")
    expected = nearest_neighbors(table, asked, k=5).collect()
    assert len(expected) == 10 and set(nearest_neighbors(more, asked.unionByName(longer), k=5).collect()) == set(expected)
