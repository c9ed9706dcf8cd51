"""Uniform random sharding with exact shard sizes."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.llm.numbering import number_within
from tarifa.session import materialize

BLOCKS = 512


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken at random from ``good`` + ``bad`` are good; totals may exceed 10**9.

    Inverts the distribution over the values within twelve standard deviations
    of its mode, outside of which no probability is left in double precision.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    mode = (drawn + 1) * (good + 1) // (total + 2)
    reach = 12 * int(np.sqrt(drawn * (good / total) * (bad / total)) + 2)
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratios = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    logs = np.append(0, np.cumsum(ratios))
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], "right")])


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard, as in a uniform shuffle of all rows.

    Shard sizes differ by at most one.
    """
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for rows in block_rows:
        sent, free = [], sum(room)
        for shard in range(shards):
            free -= room[shard]
            sent.append(draw_hypergeometric(rng, room[shard], free, rows - sum(sent)))
        room = [r - s for r, s in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def assign_shards(rows: DataFrame, key: Column, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows``.

    Rows are dealt to blocks by a hash of ``key``. The numbers of rows that each
    block sends to each shard are drawn from the multivariate hypergeometric
    distribution, so they sum to shard sizes at most one apart. Each block is
    permuted and cut accordingly, and each shard is permuted again. The driver
    only sees the number of rows per block.

    ``key`` should tell rows apart; rows with equal keys, NULL included, share a
    block. ``rows`` should be slim: it is written to the shared folder.
    """
    order = F.xxhash64(F.lit(seed), key)
    dealt = materialize(rows.withColumn("_order", order).withColumn("_block", F.pmod("_order", F.lit(BLOCKS))), "blocks")
    sizes = {r["_block"]: r["n"] for r in dealt.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    blocks = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in blocks], shards, seed)
    ends = [{"_block": b, "_ends": np.cumsum(sent).tolist()} for b, sent in zip(blocks, matrix, strict=True)]
    parsed = F.from_json(F.lit(json.dumps(ends)), "array<struct<_block:bigint,_ends:array<bigint>>>")
    table = rows.sparkSession.range(1).select(F.explode(parsed).alias("b")).select("b.*")
    place = F.row_number().over(Window.partitionBy("_block").orderBy(F.xxhash64("_order")))
    sent = dealt.withColumn("_place", place).join(F.broadcast(table), "_block")
    shard = F.size(F.filter("_ends", lambda end: end < F.col("_place"))).alias("shard")
    assigned = materialize(sent.select(*rows.columns, "_order", shard), "shards")
    return number_within(assigned, "shard", F.col("_order"), "slot").select(*rows.columns, "shard", "slot")
