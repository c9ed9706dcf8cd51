"""Near-duplicate vectors by exact cosine, compared tile by tile in PCA order."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.components import connected_components
from tarifa.llm.vectors import as_matrix, comparable_vectors
from tarifa.session import materialize

TILE_ROWS = 2048
# Leading components are added in steps of this many.
STEP = 16
_TILE = "cell int, tile int, keys binary, weights binary, vectors binary"


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The axes of all unit vectors, as columns, from the largest to the smallest variance."""

    def products(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in parts:
            units = _units(as_matrix(part.column(0)))
            total = total + units.T @ units
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(products, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("v"))
    values = np.array([r["v"] for r in sums.orderBy("place").collect()])
    size = round(sqrt(len(values)))
    return np.linalg.eigh(values.reshape(size, size))[1][:, ::-1].copy()


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors in PCA order) that have partners, and which of them are partners.

    The inner products grow component by component. What the rest can still add
    is at most the product of the rests' norms; rows and columns without a pair
    that can reach the threshold are dropped after each step.
    """
    rows, columns = np.arange(len(left)), np.arange(len(right))
    a, b = left.astype(np.float32), right.astype(np.float32)
    sums = np.zeros((len(a), len(b)), np.float32)
    for done in range(0, a.shape[1], STEP):
        sums += a[rows, done : done + STEP] @ b[columns, done : done + STEP].T
        rest_a = np.linalg.norm(a[rows, done + STEP :], axis=1)
        rest_b = np.linalg.norm(b[columns, done + STEP :], axis=1)
        open_ = sums + np.outer(rest_a, rest_b) >= threshold - 1e-4
        stay_a, stay_b = open_.any(axis=1), open_.any(axis=0)
        rows, columns, sums = rows[stay_a], columns[stay_b], sums[np.ix_(stay_a, stay_b)]
        if not len(rows):
            break
    return rows, columns, left[rows] @ right[columns].T >= threshold


def _local_links(keys_a: np.ndarray, keys_b: np.ndarray, partners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same keys as all partners do, at most one per key."""
    label_a, label_b = keys_a.copy(), keys_b.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(label_a, np.where(partners, label_b[None, :], top).min(axis=1, initial=top))
        new_b = np.minimum(label_b, np.where(partners, new_a[:, None], top).min(axis=0, initial=top))
        if (new_a == label_a).all() and (new_b == label_b).all():
            return np.concatenate([keys_a, keys_b]), np.concatenate([label_a, label_b])
        label_a, label_b = new_a, new_b


def _tiles(classes: DataFrame, axes: np.ndarray, cell_width: float) -> DataFrame:
    """Rotated vectors, written in tiles of about ``TILE_ROWS``.

    A tile's vectors lie in one cell of the first component. Cells are as wide
    as similar vectors can be apart, so only neighbouring cells need comparing.
    """

    def rotated(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            units = _units(as_matrix(part.column(2))) @ axes
            cells = np.floor(units[:, 0] / cell_width).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, units.size + 1, units.shape[1], np.int32)), pa.array(units.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists, pa.array(cells)], ["key", "n", "vector", "cell"])

    def packed(rows: pa.Table) -> pa.Table:
        fields = [rows["key"].to_numpy(), rows["n"].to_numpy(), as_matrix(rows["vector"].combine_chunks())]
        return pa.table(
            {
                "cell": rows["cell"][:1],
                "tile": rows["tile"][:1],
                **{name: pa.array([f.tobytes()], pa.binary()) for name, f in zip(("keys", "weights", "vectors"), fields, strict=True)},
            }
        )

    placed = materialize(
        classes.select("key", "n", "vector").mapInArrow(rotated, "key bigint, n bigint, vector array<double>, cell int"), "rotated"
    )
    sizes = {r["cell"]: ceil(r["n"] / TILE_ROWS) for r in placed.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    tiles_of = F.create_map(*[F.lit(x) for pair in sorted(sizes.items()) for x in pair])
    numbered = placed.withColumn("tile", F.pmod(F.hash("key"), tiles_of[F.col("cell")]).cast("int"))
    return materialize(numbered.groupBy("cell", "tile").applyInArrow(packed, _TILE), "tiles")


def _pairs_to_compare(tiles: DataFrame) -> DataFrame:
    """Each two tiles ``a`` and ``b`` of one cell or of neighbouring cells, once, and each tile with itself.

    The condition has no equality to deal tiles by, so Spark reads the written
    tiles again for each pair instead of shuffling a copy of them, which would
    take disk in proportion to the square of the vectors.
    """
    near = F.expr("b.cell - a.cell BETWEEN 0 AND 1 AND (b.cell > a.cell OR b.tile >= a.tile)")
    return tiles.alias("a").join(tiles.alias("b"), near).select(F.struct("a.*").alias("a"), F.struct("b.*").alias("b"))


def vector_links(classes: DataFrame, threshold: float) -> DataFrame:
    """For distinct vectors (``key``, ``n`` copies, ``vector``): ``a``, ``b`` and ``n_links``.

    Rows with ``n_links`` say how many vectors ``a`` is linked to in one pair of
    tiles; ``b`` is a key that ``a`` is connected to.
    """

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for tiles in zip(part.column(0), part.column(1), strict=True):
                first, second = (t.as_py() for t in tiles)
                same = (first["cell"], first["tile"]) == (second["cell"], second["tile"])
                (keys_a, weights_a, a), (keys_b, weights_b, b) = (
                    [np.frombuffer(t[c], kind) for c, kind in (("keys", np.int64), ("weights", np.int64), ("vectors", np.float64))]
                    for t in (first, second)
                )
                rows, columns, partners = similar_pairs(a.reshape(len(keys_a), -1), b.reshape(len(keys_b), -1), threshold)
                keys_a, keys_b, weights_a, weights_b = keys_a[rows], keys_b[columns], weights_a[rows], weights_b[columns]
                if same:
                    partners &= keys_a[:, None] != keys_b[None, :]
                nodes, labels = _local_links(keys_a, keys_b, partners)
                found = np.concatenate([partners @ weights_b, (partners.T @ weights_a) * (not same)])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(labels), pa.array(found)], ["a", "b", "n_links"])

    tiles = _tiles(classes, principal_axes(classes), sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6)
    return _pairs_to_compare(tiles).mapInArrow(compare, "a bigint, b bigint, n_links bigint")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold`` and keep one of each group.

    Returns per row of ``embeddings``: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable over
    links, itself included) and ``kept``, true for that smallest one. Equal
    vectors are compared once. Two vectors are compared only if their first
    principal components are close enough for the threshold. Vectors that
    cannot be compared have no links and are kept.
    """
    usable = comparable_vectors(embeddings).withColumn("key", F.xxhash64("vector"))
    usable = materialize(usable, "vectors")
    classes = usable.groupBy("key").agg(F.count("*").alias("n"), F.min("vector").alias("vector"), F.min("vec_id").alias("first_id"))
    classes = materialize(classes, "vectors")
    others = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    if classes.isEmpty():
        return others.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = materialize(vector_links(classes, threshold), "links")
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("near"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    rooted = classes.join(counts, "key", "left").join(roots, "key", "left")
    rooted = materialize(rooted.withColumn("component", F.coalesce("component", "key")).drop("vector"), "vectors")
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(smallest, "component").select("key", (F.coalesce("near", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    linked = usable.join(found, "key").select("vec_id", "n_links", "component_id")
    alone = others.join(usable.select("vec_id").distinct(), others["vec_id"].eqNullSafe(usable["vec_id"]), "left_anti")
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
