"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.llm.vectors import as_matrix, comparable_vectors
from tarifa.session import materialize

TABLES = 8
# Each query looks into one bucket in this many of every table, and into twice as many
# where its nearest rows can be further off than this cosine.
PROBED_SHARE = 8
WIDE_COSINE = 0.2
BLOCK_ROWS = 4096
# In a band, the shortest vector has about this share of the longest one's length.
BAND_RATIO = 0.8
# The longest vectors; a query's k-th best score among them tells which bands it can skip.
FIRST_ROWS = 1024
_KEYS = ["table", "bucket", "band", "block", "part"]
_SCHEMA = "table int, bucket int, band int, block int, part int, vec_id bigint, vector array<double>"


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform: a pseudo-random rotation per table."""
    size = vectors.shape[1]
    rng = np.random.default_rng(table)
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], size)
        width = 1
        while width < size:
            pairs = vectors.reshape(len(vectors), -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), size)
            width *= 2
    return vectors / size**1.5


def nearest_axes(vectors: np.ndarray, table: int, axes: int, longest: np.ndarray | None = None) -> np.ndarray:
    """The ``axes`` nearest signed axes of each rotated vector, nearest first.

    ``longest`` is given for candidates: per vector, the greatest length in its
    band. They get one more component that makes them all as long as that, and
    queries a zero there; so within a band the largest inner product becomes the
    smallest angle.
    """
    norms = np.linalg.norm(vectors, axis=1)
    size = 1 << int(vectors.shape[1]).bit_length()
    units = np.zeros((len(vectors), size))
    units[:, : vectors.shape[1]] = vectors / (norms if longest is None else longest)[:, None]
    if longest is not None:
        units[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
    rotated = rotate(units, table)
    signed = np.concatenate([rotated, -rotated], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :axes]


def buckets_of(vectors: np.ndarray) -> int:
    """The number of buckets of a table: two per axis of the padded vectors."""
    return 2 << int(vectors.shape[1]).bit_length()


def _spread(ids: np.ndarray, among: np.ndarray | int) -> np.ndarray:
    """A number below ``among`` for each id, evenly spread whatever the pattern of the ids."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return mixed.astype(np.int64) % among


def _with_places(rows: pa.RecordBatch, table: int, places: dict[str, np.ndarray], of_row: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows ``of_row``, each with the place it is sent to, in batches of bounded size."""
    for first in range(0, len(of_row), BLOCK_ROWS):
        some = of_row[first : first + BLOCK_ROWS]
        picked = rows.select(["vec_id", "vector"]).take(pa.array(some))
        columns = [np.full(len(some), table), *(places[k][first : first + BLOCK_ROWS] for k in _KEYS[1:])]
        yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int32)) for c in columns), *picked.columns], [*_KEYS, "vec_id", "vector"])


def _hashed_candidates(vectors: DataFrame, bands: dict[int, tuple[float, int]], tables: int, parts: int) -> DataFrame:
    """One row per vector, table and part of the queries, with the vector's bucket and block."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                some = batch.slice(first, 1024)
                matrix, ids, band = as_matrix(some["vector"]), some["vec_id"].to_numpy(), some["band"].to_numpy()
                longest, blocks = (np.array([bands[b][i] for b in band.tolist()]) for i in (0, 1))
                rows = np.repeat(np.arange(len(ids)), parts)
                place = {"band": band[rows], "block": _spread(ids, blocks)[rows], "part": np.tile(np.arange(parts), len(ids))}
                for table in range(tables):
                    yield from _with_places(some, table, place | {"bucket": nearest_axes(matrix, table, 1, longest)[rows, 0]}, rows)

    return vectors.mapInArrow(buckets, _SCHEMA)


def _hashed_queries(vectors: DataFrame, bands: dict[int, tuple[float, int]], longest: pa.Table, k: int, tables: int, parts: int) -> DataFrame:
    """One row per query, table, probed bucket and block of the bands that can hold one of its ``k`` nearest."""
    blocks = np.array([(band, block) for band, (_, n) in sorted(bands.items()) for block in range(n)])
    reach = np.array([bands[band][0] for band in blocks[:, 0].tolist()])
    first_ids, first_rows = longest["vec_id"].to_numpy(), as_matrix(longest["vector"].combine_chunks())

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                matrix, ids = as_matrix(some["vector"]), some["vec_id"].to_numpy()
                scores = matrix @ first_rows.T
                scores[ids[:, None] == first_ids] = -np.inf
                floor = np.partition(scores, -k, axis=1)[:, -k] if len(first_ids) >= k else np.full(len(ids), -np.inf)
                needed = floor[:, None] / (np.linalg.norm(matrix, axis=1)[:, None] * reach)
                axes = max(1, buckets_of(matrix) // PROBED_SHARE)
                probed = np.where(needed < WIDE_COSINE, 2 * axes, np.where(needed <= 1 + 1e-9, axes, 0))
                rows, at, nth = np.nonzero(np.arange(2 * axes) < probed[:, :, None])
                place = {"band": blocks[at, 0], "block": blocks[at, 1], "part": _spread(ids, parts)[rows]}
                for table in range(tables):
                    nearest = nearest_axes(matrix, table, 2 * axes)
                    yield from _with_places(some, table, place | {"bucket": nearest[rows, nth]}, rows)

    return vectors.mapInArrow(buckets, _SCHEMA)


def _search(queries: DataFrame, candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best candidates of each query among those with the same keys."""

    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and found.num_rows:
            ids = found["vec_id"].to_numpy()
            theirs = as_matrix(found["vector"].combine_chunks())
            for first in range(0, asked.num_rows, 256):
                some = asked.slice(first, 256)
                own = as_matrix(some["vector"].combine_chunks())
                rough = own @ theirs.T
                for query, vector, scores in zip(some["vec_id"].to_pylist(), own, rough, strict=True):
                    scores[ids == query] = -np.inf
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    near = np.flatnonzero((scores >= least - 1e-9 * abs(least)) & (scores > -np.inf))
                    exact = (theirs[near] * vector).sum(axis=1)
                    order = np.lexsort([ids[near], -exact])[:k]
                    out["query_id"].append(np.full(len(order), query))
                    out["vec_id"].append(ids[near][order])
                    out["score"].append(exact[order])
        types = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate(v).astype(types[c]) if v else np.empty(0, types[c]) for c, v in out.items()})

    grouped = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
    return grouped.applyInArrow(best, "query_id bigint, vec_id bigint, score double")


def nearest_neighbors(embeddings: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES) -> DataFrame:
    """For each of ``queries``, its ``k`` approximate nearest rows of ``embeddings`` by inner product.

    Both have ``vec_id`` and ``embedding``. Vectors are put into bands of similar
    length. Every vector is hashed to the nearest signed axis after a
    pseudo-random rotation, once per table. A query looks into the buckets of
    its nearest axes, in each band long enough to hold one of its nearest rows,
    and what it meets there is ranked by the exact inner product. Large buckets
    are split into blocks, and the queries that meet one into parts, so a task
    holds a bounded number of both. Queries that meet fewer than ``k`` rows are
    compared with all rows, block by block.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a row is never its own neighbour. Vectors that
    cannot be compared take no part. Rows with the same ``vec_id`` count once.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = materialize(_one_per_id(comparable_vectors(embeddings)).withColumn("length", norm), "vectors")
    longest = rows.agg(F.max("length")).first()[0]
    size = rows.select(F.size("vector")).first()
    asked = materialize(_one_per_id(comparable_vectors(queries, size and size[0])), "queries")
    if longest is None:
        return asked.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score").limit(0)
    banded = rows.withColumn("band", F.floor(F.log(F.lit(longest) / F.col("length")) / -log(BAND_RATIO)).cast("int"))
    buckets = buckets_of(np.empty((0, size[0])))
    # There are few bands: their number grows with the logarithm of the lengths' range.
    found = banded.groupBy("band").agg(F.max("length").alias("longest"), F.count("*").alias("n")).collect()
    total = sum(r["n"] for r in found)
    bands = {r["band"]: (r["longest"], ceil(r["n"] / (buckets * BLOCK_ROWS))) for r in found}
    parts = max(1, ceil(asked.count() / (PROBED_SHARE * BLOCK_ROWS)))
    first = rows.orderBy(F.desc("length"), "vec_id").limit(FIRST_ROWS).select("vec_id", "vector").toArrow()
    hashed = _hashed_candidates(banded, bands, tables, parts)
    probes = _hashed_queries(asked, bands, first, k, tables, parts)
    found = materialize(_search(probes, hashed, _KEYS, k).distinct(), "neighbors")

    enough = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n")).where(F.col("n") >= min(k, total - 1))
    short = asked.join(enough, "vec_id", "left_anti")
    blocks = ceil(total / BLOCK_ROWS)
    everywhere = short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    everything = rows.select("vec_id", "vector", F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"))
    whole = _search(everywhere, everything, ["block"], k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.unionByName(whole).distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_per_id(vectors: DataFrame) -> DataFrame:
    return vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
