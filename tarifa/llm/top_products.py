"""Exact search for the largest inner products, in groups of vectors of similar length."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.llm.blocks import BLOCK_COMPONENTS, QUERY_BLOCK_ROWS, best_rows, compare_blocks, in_blocks, integer_vectors
from tarifa.session import materialize

# The longest vectors, compared with every query first for a lower bound of its scores.
FIRST_ROWS = 4096
# In a group, the shortest vector has at least this share of the longest one's length.
LENGTH_RATIO = 0.9
# From this cosine on, single coordinates rule out most vectors.
COORDINATE_COSINE = 0.95
COORDINATES = 4
_ROUNDING = 1e-9
_NO_LENGTH = -(1 << 20)


def length_group(lengths: np.ndarray) -> np.ndarray:
    """The number of each length's group; longer vectors have higher numbers, and zero vectors the lowest."""
    logs = np.log(np.maximum(lengths, 1e-300)) / -log(LENGTH_RATIO)
    return np.where(lengths > 0, np.floor(logs), _NO_LENGTH).astype(np.int32)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def near_by_coordinates(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have at least ``cosine`` with ``query``, judged by its strongest coordinates.

    If two vectors are at most some angle apart, so are their angles to each axis.
    """
    unit = query / np.sqrt(query @ query)
    apart = np.arccos(min(1.0, cosine)) + 1e-6
    near = np.ones(len(units), bool)
    for axis in np.argsort(-np.abs(unit))[:COORDINATES]:
        angle = np.arccos(np.clip(unit[axis], -1, 1))
        low, high = np.cos(min(np.pi, angle + apart)), np.cos(max(0.0, angle - apart))
        near &= (units[:, axis] >= low - _ROUNDING) & (units[:, axis] <= high + _ROUNDING)
    return near


def search_block(asked: dict[str, np.ndarray], found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The rows of one block that can be among the ``k`` best of each query, with their scores.

    A query's ``floor`` is a score that its ``k`` best rows reach. Divided by
    the lengths of the query and of the block's longest vector, it is the cosine
    that a vector of this block must have. Above 1 the block holds nothing for
    the query. A high cosine prunes by coordinates, a lower one by length.
    """
    lengths = _lengths(found["vector"])
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = found["vec_id"][order], found["vector"][order], lengths[order]
    own = _lengths(asked["vector"])
    needed = np.divide(np.maximum(asked["floor"], 0), own, out=np.zeros(len(own)), where=own > 0) * (1 - _ROUNDING)
    cosines = needed / max(lengths[0], 1e-300)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(query: int, places: np.ndarray, scores: np.ndarray) -> None:
        allowed = (scores >= asked["floor"][query]) & (ids[places] != asked["vec_id"][query])
        best = best_rows(scores, ids[places], allowed, k)
        out.append((np.full(len(best), asked["vec_id"][query]), ids[places][best], scores[best]))

    by_coordinate = np.flatnonzero((cosines >= COORDINATE_COSINE) & (cosines <= 1))
    if len(by_coordinate):
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        for query in by_coordinate:
            places = np.flatnonzero(near_by_coordinates(asked["vector"][query], units, cosines[query]))
            keep(query, places, vectors[places] @ asked["vector"][query])
    by_length = np.flatnonzero(cosines < COORDINATE_COSINE)
    by_length = by_length[np.argsort(-needed[by_length])]
    for first in range(0, len(by_length), 64):
        some = by_length[first : first + 64]
        places = np.arange(np.searchsorted(-lengths, -needed[some].min(), "right"))
        for query, scores in zip(some, asked["vector"][some] @ vectors[places].T, strict=True):
            keep(query, places, scores)
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0)] * 3
    return {name: c.astype(np.int64) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)}


def _with_floors(queries: DataFrame, longest: pa.Table, k: int) -> DataFrame:
    """Add each query's ``floor``, its k-th best score among the ``longest`` vectors, and the length group from which on it must look."""
    ids = longest["vec_id"].to_numpy()
    vectors = longest["vector"].combine_chunks().flatten().to_numpy().reshape(max(1, len(ids)), -1)

    def floors(parts):
        for part in parts:
            for first in range(0, part.num_rows, 256):
                some = part.slice(first, 256)
                own = some["vector"].flatten().to_numpy().reshape(some.num_rows, -1)
                scores = own @ vectors.T
                scores[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(own), -np.inf)
                lengths = _lengths(own)
                needed = np.divide(np.maximum(floor, 0), lengths, out=np.zeros(len(own)), where=lengths > 0) * (1 - _ROUNDING)
                columns = [some["vec_id"], some["vector"], pa.array(floor), pa.array(length_group(needed))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "floor", "length_group"])

    schema = "vec_id bigint, vector array<double>, floor double, length_group int"
    return queries.select("vec_id", "vector").mapInArrow(floors, schema)


def largest_products(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row where ``is_query`` holds for ``vec_id``, the ``k`` other rows with the largest inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``. The search is exact, on
    vectors of whole numbers (see ``integer_vectors``, also for the rows that
    take no part). Vectors are grouped by length. The longest ones give each
    query a first lower bound, and groups too short to reach it are never sent
    to the query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a row is never its own result. A zero query
    scores 0 everywhere. Without any usable rows the result is empty.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    group = F.when(length > 0, F.floor(F.log(length) / -log(LENGTH_RATIO))).otherwise(_NO_LENGTH).cast("int")
    rows = materialize(integer_vectors(embeddings).withColumn("length", length).withColumn("length_group", group), "vectors")
    components = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    most_rows = max(1, BLOCK_COMPONENTS // components)
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(min(FIRST_ROWS, most_rows)).select("vec_id", "vector").toArrow()
    asked, _ = in_blocks(materialize(_with_floors(rows.where(is_query), longest, k), "queries"), "length_group", QUERY_BLOCK_ROWS)
    blocks, sizes = in_blocks(rows.drop("length"), "length_group", most_rows)
    found = compare_blocks(
        asked,
        blocks,
        sizes,
        "length_group",
        lambda own, others: search_block(own, others, k),
        "query_id bigint, vec_id bigint, score bigint",
        F.col("length_group") - 1,  # one lower, in case of rounding at a group's edge
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
