"""Byte-pair encoding that encodes passages shared by several documents once, and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.textarrays import text_slices
from tarifa.llm.tokens import WordTokenizer, cut_points, word_tokenizer

# A chunk ends at one byte in this many, on average.
CHUNK_BYTES = 512
REMEMBERED_CHUNKS = 60_000
_GEAR = np.random.default_rng(8).integers(0, 1 << 64, 256, np.uint64)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Offsets where a rolling hash of the last 16 bytes ends a chunk, wherever the passage stands."""
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + rolling[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
    return np.flatnonzero((rolling >> np.uint64(40)) % np.uint64(CHUNK_BYTES) == 0) + 1


class ChunkTokenizer(WordTokenizer):
    """Encodes like ``WordTokenizer``, but reuses whole chunks of text.

    A chunk encoded by itself can differ from the whole text's encoding only
    near its ends. So at every join, the text from the last sure token boundary
    of the left chunk to the first one of the right chunk is encoded anew; the
    tokens agree from there on. Chunks are remembered per worker process; when
    the memory is full, it starts again.
    """

    forgets = True

    def __init__(self, path: str, remembered_chunks: int = REMEMBERED_CHUNKS):
        super().__init__(path, remembered_chunks)
        self.words = word_tokenizer(path)

    def span_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The starts of chunks without their ends, and of the joins between them."""
        sure = np.unique(np.concatenate([cut_points(data), offsets]))
        joins = chunk_ends(data)
        after = np.searchsorted(sure, joins[joins < len(data)])
        before = np.searchsorted(sure, joins[joins < len(data)], "right") - 1
        starts = np.unique(np.concatenate([sure[after], sure[before], offsets]))
        return starts[starts < len(data)]

    def encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.append(0, np.cumsum(ends - starts))
        picks = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        ids, bounds = self.words.encode(data[picks], offsets)
        return ids, np.diff(bounds)


@lru_cache(maxsize=4)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


class ByteDecoder:
    """Turns ids of a byte-level tokenizer back into UTF-8 bytes."""

    def __init__(self, path: str):
        tokenizer = word_tokenizer(path).tokenizer
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {i: word for word, i in tokenizer.get_vocab().items()}
        spellings = [
            special.get(i, b"") or bytes(spelled[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)
        ]
        self.sizes = np.array([len(x) for x in spellings])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(spellings), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in one array and each text's offset in it; ``bounds`` are the texts' offsets in ``ids``."""
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        return self.pool[np.arange(ends[-1]) + np.repeat(self.first[ids] - ends[:-1], sizes)], ends[bounds]


@lru_cache(maxsize=4)
def byte_decoder(path: str) -> ByteDecoder:
    return ByteDecoder(path)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text with a byte-level tokenizer, and decode the ids again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers as
    bytes), ``n_tokens`` and ``decoded``, one row per row of ``docs``. A NULL
    text counts as empty and has no ids. Other columns are ignored.
    """

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, decoder = chunk_tokenizer(tokenizer_path), byte_decoder(tokenizer_path)
        for part in parts:
            for rows, data, offsets in text_slices(part.column(1)):
                ids, bounds = tokenizer.encode(data, offsets)
                decoded = _binary(*decoder.decode(ids, bounds)).cast(pa.string())
                columns = [part.column(0)[rows], _binary(ids.astype("<u4").view(np.uint8), bounds * 4), pa.array(np.diff(bounds)), decoded]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "decoded"])

    schema = "doc_id bigint, ids binary, n_tokens bigint, decoded string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
