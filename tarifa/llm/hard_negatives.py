"""Mining of hard negatives: similar vectors of other classes, by exact integer products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.llm.blocks import BLOCK_COMPONENTS, QUERY_BLOCK_ROWS, best_rows, compare_blocks, in_blocks, integer_vectors
from tarifa.session import materialize

# A double holds whole numbers of this many bits exactly.
WORD_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner products of all rows of two whole-number matrices, as 64-bit integers.

    Components are shifted so that none is negative. Then one wide number holds
    the same component of several candidates, each in a bit field that the whole
    inner product fits into. So one multiplication per anchor component serves
    all of them, and the sums are read from their fields and shifted back.
    """
    size = anchors.shape[1]
    low = min(anchors.min(initial=0), candidates.min(initial=0))
    above, others = anchors - low, candidates - low
    width = int(size * above.max(initial=0) * others.max(initial=0)).bit_length()
    fields = WORD_BITS // max(width, 1)
    if not fields:
        return anchors.astype(np.int64) @ candidates.astype(np.int64).T
    fields = min(fields, max(1, len(candidates)))
    each = -(-len(candidates) // fields)
    padded = np.zeros((fields * each, size))
    padded[: len(others)] = others
    wide = sum(padded[i * each : (i + 1) * each] * float(1 << (i * width)) for i in range(fields))
    sums = (above @ wide.T).astype(np.int64)
    shifted = np.concatenate([(sums >> (i * width)) & ((1 << width) - 1) for i in range(fields)], axis=1)[:, : len(others)]
    bias = low * (above.sum(axis=1)[:, None] + others.sum(axis=1)[None, :]) + size * low * low
    return shifted + bias.astype(np.int64)


def _columns(found: list[tuple], names: tuple[str, ...]) -> dict[str, np.ndarray]:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0)] * len(names)
    return {name: c.astype(np.int64) for name, c in zip(names, columns, strict=True)}


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For each anchor, its nearest rows of the same label, and for each of these the hard negatives.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; anchors are the
    rows where ``is_anchor`` holds for ``vec_id``. Scores are inner products of
    whole-number vectors (see ``integer_vectors``). An anchor's positives are
    the best ``positives`` other rows of its label. Negatives have another label
    and a score between ``least_percent`` and ``most_percent`` of the positive's
    score; the best ``negatives`` of them are returned. All ties go to the
    smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL label or an
    unusable vector take no part. A positive without negatives has no row, and
    one with a negative score never has any.
    """
    labelled = embeddings.where("label is not null").withColumn("label", F.col("label").cast("long"))
    rows = materialize(integer_vectors(labelled, "label").withColumn("part", F.lit(0)), "vectors")
    components = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks, sizes = in_blocks(rows, "part", max(1, BLOCK_COMPONENTS // components))
    blocks = materialize(blocks, "blocks")

    def near_same_label(own: dict[str, np.ndarray], others: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        found = []
        for first in range(0, len(own["vec_id"]), 256):
            scores = packed_products(own["vector"][first : first + 256], others["vector"])
            for anchor, label, row in zip(own["vec_id"][first:], own["label"][first:], scores, strict=False):
                best = best_rows(row, others["vec_id"], (others["label"] == label) & (others["vec_id"] != anchor), positives)
                found.append((np.full(len(best), anchor), others["vec_id"][best], row[best]))
        return _columns(found, ("anchor_id", "positive_id", "positive_score"))

    anchors = rows.where(is_anchor)
    asked, _ = in_blocks(anchors, "part", QUERY_BLOCK_ROWS)
    near = compare_blocks(asked, blocks, sizes, "part", near_same_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives).drop("nth")
    near = materialize(near.where("positive_score >= 0"), "positives")

    def between(own: dict[str, np.ndarray], others: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        found = []
        for first in range(0, len(own["vec_id"]), 256):
            some = {name: column[first : first + 256] for name, column in own.items()}
            # The positives of an anchor stand together, so its products are computed once.
            _, at, codes = np.unique(some["vec_id"], return_index=True, return_inverse=True)
            scores = packed_products(some["vector"][at], others["vector"])
            for i, code in enumerate(codes):
                row, positive = scores[code], some["positive_score"][i]
                allowed = (100 * row >= least_percent * positive) & (100 * row <= most_percent * positive)
                best = best_rows(row, others["vec_id"], allowed & (others["label"] != some["label"][i]), negatives)
                copies = [np.full(len(best), some[name][i]) for name in ("vec_id", "positive_id", "positive_score")]
                found.append((*copies, others["vec_id"][best], row[best]))
        return _columns(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    pairs = anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    asked, _ = in_blocks(pairs, "part", QUERY_BLOCK_ROWS)
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    mined = compare_blocks(asked, blocks, sizes, "part", between, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
