"""Token id files compressed with a grammar per shard, readable document by document."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifa.llm.textarrays import text_slices
from tarifa.llm.tokens import word_tokenizer
from tarifa.session import materialize

# Token ids are below this; symbols from here on stand for pairs.
FIRST_RULE = 1 << 18
_SYMBOL_BITS = 19
LEAST_REPEATS = 8
# Replacing goes on while a round shortens the shard by at least this share.
LEAST_SAVING = 0.01

_FILE_SCHEMA = (
    "part int, shard int, n_tokens bigint, doc_ids array<bigint>, doc_symbols array<int>, "
    "symbols array<int>, rules array<bigint>, rule_tokens array<int>"
)


def _distinct_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs, how often each occurs, and which of them stands at each place.

    Places are sorted along with the pairs, in the low bits, as one sort of
    integers is much faster than sorting indices or looking pairs up.
    """
    place_bits = len(pairs).bit_length()
    if place_bits + 2 * _SYMBOL_BITS > 63:
        kinds, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        return kinds, counts, codes
    both = np.sort((pairs << place_bits) | np.arange(len(pairs)))
    ordered = both >> place_bits
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(first, len(pairs)))
    codes = np.empty(len(pairs), np.int64)
    codes[both & ((1 << place_bits) - 1)] = np.repeat(np.arange(len(first)), counts)
    return ordered[first], counts, codes


def compress(symbols: np.ndarray, is_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: replace frequent neighbouring pairs by new symbols, until it no longer pays.

    Pairs do not reach past a symbol that ends a document (``is_end``). Each
    round counts all pairs and replaces every frequent one; where two
    occurrences overlap, the more frequent pair wins. Returns the shortened
    symbols, the rules (left symbol in the high, right one in the low 32 bits,
    for symbols from ``FIRST_RULE`` on) and which symbols end a document.
    """
    rules = np.empty(0, np.int64)
    while len(symbols) > 1 and len(rules) < FIRST_RULE // 2:
        pairs = (symbols[:-1].astype(np.int64) << _SYMBOL_BITS) | symbols[1:]
        pairs[is_end[:-1]] = 0
        kinds, counts, at = _distinct_pairs(pairs)
        order = np.argsort(counts, kind="stable")
        ranks = np.empty(len(kinds), np.int64)
        ranks[order] = np.arange(1, len(kinds) + 1)
        ranks[(counts < LEAST_REPEATS) | (kinds == 0)] = 0
        rank = ranks[at]
        around = np.concatenate([[0], rank, [0]])
        chosen = np.flatnonzero((rank > around[:-2]) & (rank >= around[2:]))
        if len(chosen) <= LEAST_SAVING * len(symbols):
            break
        used, names = np.unique(at[chosen], return_inverse=True)
        symbols, is_end = symbols.copy(), is_end.copy()
        symbols[chosen] = FIRST_RULE + len(rules) + names
        is_end[chosen] = is_end[chosen + 1]
        rules = np.append(rules, kinds[used] >> _SYMBOL_BITS << 32 | kinds[used] & ((1 << _SYMBOL_BITS) - 1))
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, is_end = symbols[stays], is_end[stays]
    return symbols, rules, is_end


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that a run of symbols stands for."""
    while len(made := np.flatnonzero(symbols >= FIRST_RULE)):
        pair = rules[symbols[made] - FIRST_RULE]
        sizes = np.ones(len(symbols), np.int64)
        sizes[made] = 2
        first = (np.cumsum(sizes) - sizes)[made]
        symbols = np.repeat(symbols, sizes)
        symbols[first], symbols[first + 1] = pair >> 32, pair & 0xFFFFFFFF
    return symbols


def _rule_tokens(rules: np.ndarray) -> np.ndarray:
    """How many tokens each rule stands for; a rule only refers to earlier ones."""
    sizes: list[int] = []
    for pair in rules.tolist():
        sides = (pair >> 32, pair & 0xFFFFFFFF)
        sizes.append(sum(sizes[s - FIRST_RULE] if s >= FIRST_RULE else 1 for s in sides))
    return np.array(sizes, np.int32)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Tokenize ``docs`` and write the ids, in ascending ``doc_id`` order, as Parquet files below ``path``.

    An ``end_id`` follows each document. Each row is a shard: a run of
    documents with its own grammar. ``symbols`` holds the compressed ids,
    ``doc_symbols`` how many of them belong to each document, ``rules`` the
    pairs behind the symbols from ``FIRST_RULE`` on, and ``rule_tokens`` their
    expanded lengths, so a document is found and decoded without its neighbours.
    NULL texts count as empty, and rows without ``doc_id`` come first. The order
    of rows with the same ``doc_id`` is the one they were written in.
    """

    def shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = word_tokenizer(tokenizer_path), 0
        for part in parts:
            for rows, data, offsets in text_slices(part.column(1)):
                ids, bounds = tokenizer.encode(data, offsets)
                ends = bounds[1:] + np.arange(1, len(bounds))
                stream = np.full(ends[-1], end_id, np.int32)
                is_end = np.zeros(len(stream), bool)
                is_end[ends - 1] = True
                stream[~is_end] = ids
                symbols, rules, last = compress(stream, is_end)
                doc_symbols = np.diff(np.append(-1, np.flatnonzero(last)))
                row = {
                    "part": TaskContext.get().partitionId(),
                    "shard": number,
                    "n_tokens": len(stream),
                    "doc_ids": part.column(0)[rows],
                    "doc_symbols": doc_symbols.astype(np.int32),
                    "symbols": symbols.astype(np.int32),
                    "rules": rules,
                    "rule_tokens": _rule_tokens(rules),
                }
                yield _one_row(row)
                number += 1

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _FILE_SCHEMA).write.parquet(path)


def _one_row(row: dict) -> pa.RecordBatch:
    def column(name: str, value: object) -> pa.Array:
        if isinstance(value, int):
            return pa.array([value], pa.int64() if name == "n_tokens" else pa.int32())
        values = value if isinstance(value, pa.Array) else pa.array(value)
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays([column(k, v) for k, v in row.items()], list(row))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers.
    """

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start, doc_ids, doc_symbols, symbols, rules, rule_tokens in zip(*part.columns, strict=True):
                symbols, rules = symbols.values.to_numpy(), rules.values.to_numpy()
                made = symbols >= FIRST_RULE
                sizes = np.ones(len(symbols), np.int64)
                sizes[made] = rule_tokens.values.to_numpy()[symbols[made] - FIRST_RULE]
                ends = np.cumsum(sizes)[np.cumsum(doc_symbols.values.to_numpy()) - 1]
                bounds = np.append(0, ends)
                ids = expand(symbols, rules).astype("<u4")
                checks = [crc32(ids[a:b]) for a, b in zip(bounds.tolist(), ends.tolist(), strict=False)]
                columns = {
                    "doc_id": doc_ids.values,
                    "start": pa.array(bounds[:-1] + start.as_py()),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32))),
                    "ids_crc32": pa.array(checks, pa.int64()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    files = spark.read.schema(_FILE_SCHEMA).parquet(path)
    first = Window.unboundedPreceding
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(first, -1)), F.lit(0)).alias("p0"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard").rowsBetween(first, -1))
    starts = files.select("part", "shard", F.coalesce(inside, F.lit(0)).alias("s0")).join(parts, "part")
    # Written first, so the planner knows that it is small and leaves the files in place.
    starts = materialize(starts.select("part", "shard", (F.col("p0") + F.col("s0")).alias("start")), "shard-starts")
    placed = files.join(starts, ["part", "shard"])
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids array<int>, ids_crc32 bigint"
    return placed.select("start", "doc_ids", "doc_symbols", "symbols", "rules", "rule_tokens").mapInArrow(documents, schema)
