"""Exact tokenization of large text batches that encodes each distinct word once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
from tokenizers import Tokenizer

# Spark gives a task one core, and threads of the library would each take memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Words that a worker process remembers, about 35 bytes each.
REMEMBERED_WORDS = 500_000
# Text is encoded in windows of about this many bytes.
WINDOW_BYTES = 1 << 18
_WORDS_PER_CALL = 1024

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PRINTED = (np.arange(256) > 32) & (np.arange(256) < 127)
_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) >= 65) & (np.arange(256) < 123)
_STOP = np.isin(np.arange(256), list(b".,;:!?"))
_STEP, _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTE_HASHES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's one ``WordTokenizer`` for a tokenizer file, so tasks share its remembered words."""
    return WordTokenizer(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Offsets where UTF-8 text can be cut without changing its tokens.

    Byte-pair tokenizers first split text into words, and no word spans the
    place before a run of white space, or the place between an ASCII letter and
    a stop. Places after characters that could be Unicode white space are left
    out, since such runs do span them.
    """
    if len(data) < 2:
        return np.empty(0, np.int64)
    before, here = data[:-1], data[1:]
    two_byte = np.zeros(len(before), bool)
    two_byte[1:] = (before[1:] >= 0x80) & (before[:-1] >= 0xC3) & (before[:-1] < 0xE0)
    word_end = _SPACE[here] & (_PRINTED[before] | two_byte)
    return np.flatnonzero(word_end | (_LETTER[before] & _STOP[here])) + 1


def word_keys(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each word; ``starts`` are the words' offsets in ``data``.

    Each byte is mixed with its place in the word before the sum, so no pattern
    of letters cancels out.
    """
    lengths = np.diff(np.append(starts, len(data)))
    mixed = _BYTE_HASHES[data]
    mixed += np.arange(len(data), dtype=np.uint64) * _STEP
    mixed -= np.repeat(starts.astype(np.uint64) * _STEP, lengths)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    keys = np.add.reduceat(mixed, starts)
    mixed ^= mixed >> np.uint64(29)
    return keys, np.add.reduceat(mixed, starts)


class WordTokenizer:
    """Encodes as the tokenizers library does with ``add_special_tokens=False``, word by word.

    Texts are cut where no token can span the cut, and only words not seen
    before go to the library. Known words are kept as arrays sorted by their
    first hash, about 35 bytes a word; the second hash has to agree as well.
    Once ``remembered_words`` are known, further ones are encoded each time.
    """

    forgets = False

    def __init__(self, path: str, remembered_words: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered_words = remembered_words
        self.forget()

    def forget(self) -> None:
        """Start with no known words."""
        self.keys, self.checks = np.empty(0, np.uint64), np.empty(0, np.uint64)
        self.first, self.size = np.empty(0, np.uint32), np.empty(0, np.uint32)
        self.pool = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's offset in it, with the end as last offset.

        Only a window of the text is worked on at a time, however long one text is.
        """
        parts, bounds, first, done = [np.empty(0, np.uint32)], np.zeros(len(offsets), np.int64), 0, 0
        while first < len(data):
            last = self._window_end(data, offsets, first)
            own = slice(np.searchsorted(offsets, first), np.searchsorted(offsets, last))
            inner = np.unique(np.concatenate([[0], offsets[own] - first, [last - first]]))
            ids, ends = self._encode_window(data[first:last], inner)
            bounds[own] = done + ends[np.searchsorted(inner, offsets[own] - first)]
            parts.append(ids)
            first, done = last, done + len(ids)
        bounds[np.searchsorted(offsets, len(data)) :] = done
        return np.concatenate(parts), bounds

    @staticmethod
    def _window_end(data: np.ndarray, offsets: np.ndarray, first: int) -> int:
        """The last place within the window where text can be cut, or the first one beyond it."""
        size = WINDOW_BYTES
        while first + size < len(data):
            text_start = offsets[np.searchsorted(offsets, first + size, "right") - 1]
            cuts = cut_points(data[first : first + size])
            last = max(int(text_start), first + int(cuts[-1]) if len(cuts) else 0)
            if last > first:
                return last
            size *= 2
        return len(data)

    def _encode_window(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.span_starts(data, offsets)
        keys, checks = word_keys(data, starts)
        distinct, sample, codes = np.unique(keys, return_index=True, return_inverse=True)
        if not np.array_equal(checks[sample][codes], checks):
            # Different words share the first hash, so both hashes tell them apart.
            both = np.stack([keys, checks], axis=1)
            distinct, sample, codes = np.unique(both, axis=0, return_index=True, return_inverse=True)
            distinct = distinct[:, 0]
        first, size, pool = self._look_up(data, np.append(starts, len(data)), distinct, checks[sample], sample)
        lengths = size[codes].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        picks = np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], lengths)
        return pool[picks], ends[np.searchsorted(starts, offsets)]

    def span_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the spans start that are encoded and remembered as a whole: the words."""
        cut = np.zeros(len(data) + 1, bool)
        cut[cut_points(data)] = True
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def _look_up(
        self, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray, checks: np.ndarray, sample: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each distinct word's ids are in the returned pool, and how many they are."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = (self.keys[at[inside]] == keys[inside]) & (self.checks[at[inside]] == checks[inside])
        first, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[known], size[known] = self.first[at[known]], self.size[at[known]]
        new = np.flatnonzero(~known)
        ids, sizes = self.encode_new(data, bounds[sample[new]], bounds[sample[new] + 1])
        pool = np.concatenate([self.pool, ids])
        first[new], size[new] = np.cumsum(sizes) - sizes + len(self.pool), sizes
        if len(self.keys) + len(new) <= self.remembered_words:
            self.keys, self.checks = np.insert(self.keys, at[new], keys[new]), np.insert(self.checks, at[new], checks[new])
            self.first, self.size = np.insert(self.first, at[new], first[new]), np.insert(self.size, at[new], size[new])
            self.pool = pool
        elif self.forgets:
            self.forget()
        return first, size, pool

    def encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given spans in one array, and how many each has."""
        ids, sizes = array("I"), []
        text = data.tobytes()
        for some in batched(zip(starts.tolist(), ends.tolist(), strict=True), _WORDS_PER_CALL):
            words = [text[first:last].decode() for first, last in some]
            for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
                own = encoding.ids
                ids.extend(own)
                sizes.append(len(own))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)
