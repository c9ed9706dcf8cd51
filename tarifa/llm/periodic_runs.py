"""Runs of periodically repeated words in texts, and texts without the repetitions."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run repeats its period at least this often, and has at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
# Words of a long text are split off in slices of about this many bytes.
SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\t-\r ]")

Run = tuple[int, int, int]


class BlockCatcher:
    """Waits for the next occurrence of a completed block of words.

    ``borders`` tells, for each start of the block, the longest one that it also
    ends with. So each appended word moves ``matched``, the number of words in
    which the text's end agrees with the block's start, in constant time on
    average. A block met again within its own length makes a square.
    """

    def __init__(self, words: array, start: int, size: int):
        self.words, self.start, self.size = words, start, size
        self.borders = array("i", [-1, 0])
        for place in range(start + 1, start + size):
            self.matched = self.borders[-1]
            self.append(words[place])
            self.borders.append(self.matched)
        self.matched = self.borders[size]

    def append(self, word: int) -> bool:
        """Take the text's next word; true if the whole block has come again."""
        matched = self.matched
        while matched >= 0 and (matched == self.size or self.words[self.start + matched] != word):
            matched = self.borders[matched]
        self.matched = matched + 1
        return self.matched == self.size


def catch_runs(words: array, size: int) -> Iterator[Run]:
    """Read ``words`` one after another and report runs with periods up to ``size``, a power of two.

    A run is ``(start, length, period)``. Those with periods above ``size / 2``
    that repeat at least three times are all found. Every half block that is completed
    sets up a catcher for the last ``size`` words. A caught square opens a run,
    or belongs to the open run of the same period, which ends with the first
    word that breaks the period.
    """
    step = max(1, size // 2)
    catchers: list[BlockCatcher] = []
    open_runs: dict[int, int] = {}
    for place, word in enumerate(words):
        for period in [p for p in open_runs if words[place - p] != word]:
            start = open_runs.pop(period)
            yield start, place - start, period
        waiting = []
        for catcher in catchers:
            if catcher.append(word):
                period = place + 1 - size - catcher.start
                if period not in open_runs:
                    start = catcher.start
                    while start and words[start - 1] == words[start - 1 + period]:
                        start -= 1
                    open_runs[period] = start
            elif place + 1 < catcher.start + 2 * size:
                waiting.append(catcher)
        catchers = waiting
        if (place + 1) % step == 0 and place + 1 >= size:
            catchers.append(BlockCatcher(words, place + 1 - size, size))
    yield from ((start, len(words) - start, period) for period, start in open_runs.items())


def _steps_back(codes: np.ndarray) -> np.ndarray:
    """How many words before each word the same one stands, or the number of words if it is new."""
    order = np.argsort(codes.astype(np.uint16) if len(codes) <= 1 << 16 else codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    steps = np.full(len(codes), len(codes))
    steps[order[1:][again]] = np.diff(order)[again]
    return steps


def find_runs(codes: np.ndarray) -> list[Run]:
    """All maximal runs of a text, sorted by start and period; equal words have equal ``codes``.

    After its first period, every word of a run has stood at most one period
    before. Only stretches where that holds for long enough are searched.
    """
    steps, found, size = _steps_back(codes), set(), 1
    while LEAST_REPEATS * (size // 2 + 1) <= len(codes):
        period = size // 2 + 1
        recent = np.concatenate([[False], steps <= size, [False]])
        edges = np.flatnonzero(recent[1:] != recent[:-1]).reshape(-1, 2)
        long_enough = edges[:, 1] - edges[:, 0] >= max(LEAST_WORDS - period, (LEAST_REPEATS - 1) * period)
        for first, end in edges[long_enough].tolist():
            # A stretch inside a run of a shorter period can't hold another run.
            if any(start <= first and end <= start + length for start, length, _ in found):
                continue
            first = max(0, first - size)
            for start, length, caught in catch_runs(array("i", codes[first:end].astype(np.int32).tobytes()), size):
                if length >= max(LEAST_WORDS, LEAST_REPEATS * caught):
                    found.add((first + start, length, caught))
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _word_slices(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def collapse_text(text: bytes) -> tuple[list[Run], bytes]:
    """The runs of a text, and its words joined by single spaces, without those that only repeat."""
    seen: dict[bytes, int] = {}
    numbers = count()
    codes = [np.fromiter(map(seen.setdefault, words, numbers), np.int64) for words in _word_slices(text)]
    runs = find_runs(np.concatenate(codes)) if codes else []
    if not runs:
        return runs, b" ".join(b" ".join(words) for words in _word_slices(text) if words)
    kept = np.ones(sum(map(len, codes)), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    flags = iter(kept.tolist())
    slices = ([word for word, keep in zip(words, flags, strict=False) if keep] for words in _word_slices(text))
    return runs, b" ".join(b" ".join(words) for words in slices if words)


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every ``text``, as generators and broken pages leave them, and drop the repeats.

    Words are runs of characters other than ASCII white space. A run is a
    stretch of words that repeats its first ``period`` words at least
    ``LEAST_REPEATS`` times, as far as they are repeated. Returns ``doc_id``,
    ``runs`` (``start``, ``length`` and ``period`` in words, sorted by start and
    period) and ``collapsed``, the text with only the first period of each run,
    one row per row of ``docs``. NULL and empty texts have no runs and give an
    empty text. Other columns are ignored.
    """

    def collapse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, texts = part.columns
            for first in range(0, part.num_rows, 256):
                results = [collapse_text((text.as_py() or "").encode()) for text in texts[first : first + 256]]
                ends = np.cumsum([0] + [len(runs) for runs, _ in results])
                fields = np.array([run for runs, _ in results for run in runs], np.int64).reshape(-1, 3)
                spans = pa.StructArray.from_arrays([pa.array(fields[:, i]) for i in range(3)], ["start", "length", "period"])
                columns = [ids[first : first + 256], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)]
                collapsed = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*columns, collapsed], ["doc_id", "runs", "collapsed"])

    schema = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, schema)


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document, its number of runs, the most repeated one, and checksums of all runs and of the collapsed text.

    ``collapsed`` comes from ``collapse_periodic_runs``. The most repeated run
    has the greatest length per period; ties go to the first one.
    ``exponent_milli`` is that ratio in thousandths, rounded down.
    """
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda most, run: F.when(run["length"] * most["period"] > most["length"] * run["period"], run).otherwise(most),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapsed.withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
