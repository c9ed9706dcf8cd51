"""Comparing a set of query vectors with all vectors, one block of each at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block holds about this many vector components, 8 MB as doubles.
BLOCK_COMPONENTS = 1 << 20
QUERY_BLOCK_ROWS = 2048


def integer_vectors(embeddings: DataFrame, *columns: str, scale: int = 256) -> DataFrame:
    """``vec_id``, ``columns`` and ``vector``: each component times ``scale``, rounded down.

    The whole numbers are stored as doubles, which hold them exactly up to
    2**53. NULL vectors, those with a NULL or non-finite component, and those
    with another number of components than most are left out. Rows with the
    same ``vec_id`` count once, and rows without one do not count.
    """
    original = F.col("embedding").cast("array<double>")
    bad = F.exists(original, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    vector = F.transform(original, lambda x: F.floor(x * scale).cast("double"))
    named = usable.where(F.size("embedding") == F.lit(most)).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), *columns)
    one = named.groupBy("vec_id").agg(F.min(F.struct("vector", *columns)).alias("r"))
    return one.select("vec_id", "r.*")


def in_blocks(rows: DataFrame, group: str, most_rows: int) -> tuple[DataFrame, dict[int, int]]:
    """Rows packed into blocks of about ``most_rows``, and how many blocks each group has.

    All rows of a block have the same value of ``group``, an INT column with few
    distinct values. A large group is split by a hash of ``vec_id``. Each block
    is one row: ``group``, ``block``, and every other column as the bytes of its
    values in ascending order of ``vec_id``.
    """
    sizes = {r[group]: ceil(r["n"] / most_rows) for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect()}
    columns = [c for c in rows.columns if c != group]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        packed = {c: table[c][:1] for c in (group, "block")}
        for name in columns:
            values = table[name].combine_chunks()
            values = values.flatten() if pa.types.is_list(values.type) else values
            packed[name] = pa.array([values.to_numpy().tobytes()], pa.binary())
        return pa.table(packed)

    if not sizes:
        sizes = {0: 0}
    block = F.pmod(F.xxhash64("vec_id"), _blocks_of(sizes, F.col(group))).cast("int")
    schema = f"{group} int, block int, " + ", ".join(f"{c} binary" for c in columns)
    return rows.withColumn("block", block).groupBy(group, "block").applyInArrow(pack, schema), sizes


def _blocks_of(sizes: dict[int, int], group: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in sorted(sizes.items()) for x in pair])[group]


def compare_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    sizes: dict[int, int],
    group: str,
    compare: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], dict[str, np.ndarray]],
    schema: str,
    least_group: Column | None = None,
) -> DataFrame:
    """Call ``compare`` on each block of queries with each block of candidates, from ``least_group`` on.

    Both tables and ``sizes`` come from ``in_blocks``. Query blocks are copied
    to the candidate blocks, as the queries are the smaller set. A task holds
    one block of each at a time. ``compare`` gets the columns as arrays of
    8-byte numbers and returns the columns of ``schema``.
    """
    groups = F.array(*[F.lit(g) for g in sorted(sizes)])
    wanted = groups if least_group is None else F.filter(groups, lambda g: g >= least_group)
    places = F.flatten(
        F.transform(wanted, lambda g: F.transform(F.sequence(F.lit(0), _blocks_of(sizes, g) - 1), lambda b: F.struct(g.alias("g"), b.alias("b"))))
    )
    asked_columns = [c for c in queries.columns if c not in (group, "block")]
    found_columns = [c for c in candidates.columns if c not in (group, "block")]
    asked = queries.select(F.struct(*asked_columns).alias("asked"), F.explode(places).alias("place"))
    found = candidates.select(F.struct(F.col(group).alias("g"), F.col("block").alias("b")).alias("place"), F.struct(*found_columns).alias("found"))

    def arrays(block: pa.StructScalar) -> dict[str, np.ndarray]:
        read = {c: np.frombuffer(block[c].as_buffer(), np.float64 if c in ("vector", "floor") else np.int64) for c in block}
        return read | {"vector": read["vector"].reshape(len(read["vec_id"]), -1)}

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for own, others in zip(part.column(0), part.column(1), strict=True):
                result = compare(arrays(own), arrays(others))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in result.values()], list(result))

    return asked.join(found, "place").select("asked", "found").mapInArrow(batches, schema)


def best_rows(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest allowed scores, highest first, ties to the smaller id."""
    found = np.flatnonzero(allowed)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.lexsort([ids[found], -scores[found]])[:k]]
