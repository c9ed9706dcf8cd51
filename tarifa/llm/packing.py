"""Packing of tokenized documents into as few fixed-size training sequences as possible."""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.numbering import number_within
from tarifa.llm.textarrays import text_slices
from tarifa.llm.tokens import word_tokenizer
from tarifa.session import materialize


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The token ids of each document and an end id, cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut, and only their last piece
    is shorter. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids``
    and ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers.
    """

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for part in parts:
            for rows, data, offsets in text_slices(part.column(1)):
                ids, bounds = tokenizer.encode(data, offsets)
                yield _cut(part.column(0)[rows], ids, bounds, capacity, end_id)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>, ids_crc32 bigint"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def _cut(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int, end_id: int) -> pa.RecordBatch:
    totals = np.diff(bounds) + 1
    ends = np.cumsum(totals)
    stream = np.full(ends[-1], end_id, "<u4")
    inner = np.ones(len(stream), bool)
    inner[ends - 1] = False
    stream[inner] = ids[: bounds[-1]]
    counts = -(-totals // capacity)
    owner = np.repeat(np.arange(len(totals)), counts)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * capacity
    length = np.minimum(totals[owner] - start, capacity)
    edges = np.append(0, np.cumsum(length))
    checksums = [crc32(stream[first:last]) for first, last in zip(edges.tolist(), edges[1:].tolist(), strict=False)]
    columns = {
        "doc_id": doc_ids.take(pa.array(owner)),
        "piece": pa.array(piece, pa.int32()),
        "start": pa.array(start),
        "length": pa.array(length),
        "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(stream.view(np.int32))),
        "ids_crc32": pa.array(checksums, pa.int64()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Which available lengths, and how many of each, fill a sequence best.

    The longest available length is always taken, since it is the hardest to
    place. Bit s of a bitset is set if some choice among the lengths so far adds
    up to s; the steps are kept to trace back the choice behind the highest sum.
    """
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        taken = 1
        while left > 0:
            taken = min(taken, left)
            grown = (reached | reached << (taken * length)) & mask
            if grown != reached:
                steps.append((reached, length, taken))
                reached = grown
            left -= taken
            taken *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= taken * length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths, each with the number of sequences it is used for, until no piece is left.

    Removing a combination leaves it the fullest one until one of its lengths
    runs out, so it is repeated at once. The work depends on ``capacity``, not
    on the number of pieces.
    """
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        plan.append((times, chosen))
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and combination: its pieces' first and last number, how many a sequence takes, the first sequence and the offset."""
    used: dict[int, int] = {}
    places, sequence = [], 0
    for times, chosen in plan:
        offset = 0
        for length, n in chosen.items():
            first = used.get(length, 0)
            used[length] = first + n * times
            places.append((length, first, used[length] - 1, n, sequence, offset))
            offset += length * n
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Minimum bin slack: each sequence gets the fullest combination of the lengths
    still available. The plan is made from the number of pieces of each length,
    a table of at most ``capacity`` rows. Pieces of equal length are then
    numbered, and a piece's number tells its place in the plan.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(packing_plan(counts, capacity))
    schema = "array<struct<length:bigint,first:bigint,last:bigint,each:bigint,sequence:bigint,at:bigint>>"
    names = ("length", "first", "last", "each", "sequence", "at")
    text = json.dumps([dict(zip(names, place, strict=True)) for place in places])
    one = pieces.sparkSession.range(1).select(F.explode(F.from_json(F.lit(text), schema)).alias("p")).select("p.*")
    by_length = one.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "last", "each", "sequence", "at"))).alias("places"))
    numbered = number_within(pieces, "length", F.struct("doc_id", "piece"), "number")
    found = numbered.join(F.broadcast(by_length), "length", "left")
    inside = F.filter("places", lambda p: (p["first"] <= F.col("number")) & (F.col("number") <= p["last"]))
    found = found.withColumn("p", F.get(inside, F.lit(0))).withColumn("nth", F.col("number") - F.col("p.first"))
    sequence = F.col("p.sequence") + F.floor(F.col("nth") / F.col("p.each"))
    offset = F.col("p.at") + (F.col("nth") % F.col("p.each")) * F.col("length")
    return found.select(*pieces.columns, sequence.alias("sequence_id"), offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece, with its ids and its place in a sequence.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``. NULL and empty texts make a piece that holds
    the end id alone. Repeated rows are packed as often as they occur.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces"), capacity)
