"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tarifa.llm import periodic_runs
from tarifa.llm.periodic_runs import collapse_periodic_runs, collapse_text, find_runs, run_report


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a smallest period that it repeats four times, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for place in range(period, len(words) + 1):
            if place == len(words) or words[place] != words[place - period]:
                length = place - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = place - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def first_places(words: list) -> np.ndarray:
    return np.array([words.index(w) for w in words], np.int64)


repeated_pieces = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9), st.integers(0, 8)), max_size=6
)


@settings(max_examples=1500, deadline=None)
@given(repeated_pieces)
def test_runs_equal_brute_force(pieces):
    words = [w for piece, times, cut in pieces for w in (piece * times)[: len(piece) * times - min(cut, len(piece) - 1)]]
    assert find_runs(first_places(words)) == all_runs(words)


def test_long_periods_and_runs_beside_each_other():
    rng = np.random.default_rng(5)
    parts = [rng.integers(0, 50, size).tolist() for size in (130, 1, 64, 65, 33)]
    words = parts[0] * 5 + parts[1] * 900 + parts[2] * 4 + parts[3] * 4 + parts[4] * 3
    assert find_runs(first_places(words)) == all_runs(words)
    assert len(all_runs(words)) == 4


def test_long_texts_are_read_in_slices(monkeypatch):
    text = "  one two\tthree ".join(["x"] * 40).encode() + b" end \xc2\xa0 x"
    whole = collapse_text(text)
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", 7)
    assert collapse_text(text) == whole
    assert whole == ([(0, 157, 4)], b"x one two three end \xc2\xa0 x")


def test_collapsed_texts_of_odd_rows(spark):
    texts = [None, "", " \n", "a b", "a " * 5, "a " * 6, "go on " * 4 + "go, stop", "go on " * 4 + "go, stop"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "b\n" * 9, None)], "doc_id int, text string, runs string")
    found = {r["doc_id"]: (list(map(tuple, r["runs"])), r["collapsed"]) for r in collapse_periodic_runs(docs).collect()}
    assert found == {
        0: ([], ""),
        1: ([], ""),
        2: ([], ""),
        3: ([], "a b"),
        4: ([], "a a a a a"),
        5: ([(0, 6, 1)], "a"),
        6: ([(0, 8, 2)], "go on go, stop"),
        7: ([(0, 8, 2)], "go on go, stop"),
        None: ([(0, 9, 1)], "b"),
    }
    assert collapse_periodic_runs(docs.limit(0)).collect() == []


def test_report_names_the_most_repeated_run(spark):
    text = "a b " * 5 + "c " * 7 + "d e " * 8 + "f " * 8
    report = run_report(collapse_periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")))
    first, second = sorted(report.collect())
    spans = all_runs(text.split())
    best = max(spans, key=lambda r: r[1] / r[2])
    assert tuple(first)[:6] == (1, 4, *best, math.floor(1000 * best[1] / best[2]))
    assert first["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in spans).encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
