"""Text operators against plain Python on small made-up documents, odd rows included."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tarifa.llm.bpe import ChunkTokenizer, encode_and_decode
from tarifa.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tarifa.llm.licenses import scan_licenses
from tarifa.llm.line_dedup import remove_repeated_lines
from tarifa.llm.packing import pack_documents, packing_plan
from tarifa.llm.sharding import assign_shards, communication_matrix, draw_hypergeometric
from tarifa.llm.simhash import drop_near_duplicates, simhash_groups
from tarifa.llm.token_files import FIRST_RULE, compress, expand, read_token_files, write_token_files

# All texts are made up for the tests.
LONG = " ".join(f"word{i % 97} text{i % 31}" for i in range(3000))
ODD = [
    (1, "The MIT License.\nApache License, CC-BY; cc by cc by"),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, LONG),
    (6, LONG + " end"),
    (7, LONG),
    (7, LONG),
    (None, "no id  here　a  b"),
    (8, "É<|endoftext|> don't, it's.\r\n\r\n x"),
    (9, "12 34 !!"),
]
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, key int, id int, hash string, n int, row string, spans int, component int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, 2, "h", 3, "r", 4, 5) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))


def test_simhash_groups_equal_brute_force(docs, no_docs):
    prints = [(i, plain_fingerprint(t)) for i, t in ODD]
    got = simhash_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter(prints)
    near = {(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= 2}
    for r in got:
        assert (r.doc_id, r.component_id) in near or r.doc_id is None
    assert {r.doc_id: r.component_id for r in got}[7] == 5
    assert simhash_groups(no_docs).count() == 0


def test_links_in_a_large_bucket(spark):
    from tarifa.llm.components import connected_components
    from tarifa.llm.simhash import fingerprint_links

    rng = np.random.default_rng(3)
    prints = sorted({int(x) for x in rng.integers(0, 2**62, 30)} | {1 << a | 1 << b for a in range(12) for b in range(12)} | {0})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.component for r in connected_components(fingerprint_links(table)).collect()}
    expected = {p: p for p in prints}
    for _ in prints:
        expected = {p: min(expected[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    assert {p: roots.get(p, p) for p in prints} == expected


def test_one_near_duplicate_stays(docs, no_docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and not {6, 7} & set(ids) and ids.count(2) == 1 and not {3, 4} & set(ids)
    assert drop_near_duplicates(no_docs).count() == 0


def test_repeated_passages_are_removed_once(spark, docs, no_docs):
    passage = [f"Shared line {i} of the passage." for i in range(40)]
    rows = [(1, "\n".join(["own start", *passage])), (2, "\n".join(["other start", "more", *passage, "own end"])), (3, "alone\nat all")]
    cleaned = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[1] == rows[0][1] and cleaned[3] == rows[2][1]
    left = cleaned[2].split("\n")
    assert {"other start", "own end"} <= set(left) and len(left) < 20
    odd = remove_repeated_lines(docs)
    assert odd.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in odd.collect())
    assert texts[5, LONG] == 1 and texts[7, ""] == 2 and texts[2, None] == 1
    assert remove_repeated_lines(no_docs).count() == 0


def test_short_passages_are_removed_to_their_ends(spark):
    rows, kept = [], {}
    for i in range(12):
        passage = [" ".join(f"p{i}w{line}x{n}" for n in range(60 // (2 + i % 5) + 1)) for line in range(2 + i % 5)]
        few = f"few words of {i}"
        rows.append((i, "\n".join([f"start {i}", *passage, f"middle {i}", few, f"end {i}"])))
        rows.append((100 + i, "\n".join([f"other start {i}", "more", *passage, "", few, f"other end {i}"])))
        kept[i] = rows[-2][1]
        kept[100 + i] = "\n".join([f"other start {i}", "more", "", few, f"other end {i}"])
    rows.append((200, "\n".join(["same"] * 120)))
    cleaned = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned.pop(200).split("\n") == ["same"] * 50
    assert cleaned == kept


def test_texts_that_share_only_brackets_stay_whole(spark):
    close = "        return a;\n    }\n\n}\n\n\n"
    rows = [(i, "".join(f"int f{i}x{n}(int a{n}) {{\n    if (a{n} > {i}) {{\n{close}" for n in range(9))) for i in range(30)]
    cleaned = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, cleaned.collect())) == rows


def lines_repeated_from(earlier, text, least_words):
    """Which lines of ``text`` lie in a run of lines of an earlier text that has enough words."""
    lines, repeated = text.split("\n"), set()
    for start in range(len(lines)):
        for other in earlier:
            for first in range(len(other)):
                length = 0
                while start + length < len(lines) and other[first + length : first + length + 1] == [lines[start + length]]:
                    length += 1
                if sum(len(line.split()) for line in lines[start : start + length]) >= least_words:
                    repeated |= set(range(start, start + length))
    return repeated


def test_removed_lines_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    pool = [[" ".join(f"p{p}l{line}w{w}" for w in range(rng.integers(1, 14))) for line in range(rng.integers(2, 25))] for p in range(8)]
    rows = []
    for i in range(40):
        parts = [[f"own {i} line {n}" for n in range(3)], pool[rng.integers(8)], ["", "}"], [f"more of {i}"], pool[rng.integers(8)]]
        rows.append((i, "\n".join(line for part in parts for line in part)))
    cleaned = {r.doc_id: r.text.split("\n") for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        earlier, lines = [t.split("\n") for _, t in rows[:i]], text.split("\n")
        certain, possible = lines_repeated_from(earlier, text, 50), lines_repeated_from([*earlier, lines[: len(lines) // 2]], text, 20)
        wordy = Counter(line for n, line in enumerate(lines) if n not in possible)
        assert not wordy - Counter(cleaned[i])
        once = {line for n, line in enumerate(lines) if n in certain and line.split()}
        assert not once & set(cleaned[i])


def test_languages_are_told_apart(spark, docs, no_docs):
    words = {"aa": "bada lomi reka tulo".split(), "bb": "quix zorf wekk jynd".split()}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words[k], 9)), k) for i in range(60) for k in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(table.where("doc_id < 40"))
    found = identify_languages(table.where("doc_id >= 40"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    signs = spark.createDataFrame([(1, "½ ² ①"), (2, "½ a")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == UNDETERMINED for r in identify_languages(signs, model).collect()} == {1: True, 2: False}
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert odd[2] == odd[3] == odd[4] == odd[9] == UNDETERMINED != odd[5]
    unlabelled = fit_language_model(table.limit(0))
    assert {r.lang_pred for r in identify_languages(table, unlabelled).collect()} == {UNDETERMINED}
    assert identify_languages(no_docs, model).count() == 0


def test_unlabelled_documents_are_kept(spark):
    from corpus_pipeline import keep_identified_languages

    rows = [(1, "some words", None), (2, "12 34 !!", None), (3, None, None), (4, "слово", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified_languages(spark, table, "").collect()} == {1, 4}


def test_license_places(docs, no_docs):
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    first = found[1]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (11, 5, 1, 9)
    assert (first.base_labels, first.score) == ("apache,cc-by,mit", 1.0)
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert scan_licenses(no_docs).count() == 0


def test_license_notice_without_phrase(spark):
    notice = "x\n(c) Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met:"
    (row,) = scan_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).collect()
    assert (row.base_labels, row.labels) == ("", "bsd") and 0.8 <= row.score < 1


def test_wrapped_license_notices(spark):
    from textwrap import fill

    from tarifa.llm.licenses import NOTICES

    filler = " ".join(f"filler{i}" for i in range(41))
    rows = [(label, f"{filler[: 90 * i]}\n{fill(text, 70, initial_indent=' * ', subsequent_indent=' * ')}\n{filler}") for i, (label, text) in enumerate(NOTICES.items())]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(table, phrases={"no such phrase": "none"}).collect()}
    assert all(label in found[i].labels.split(",") and found[i].score == 1 for i, (label, _) in enumerate(rows))


def test_licenses_named_in_passing_or_related(spark):
    texts = {
        "This file is licensed under the GNU General Public License, version 2.0.": "gpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0, and licensed under version 2.0": "mpl",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation": "lgpl",
        "Licensed under the Apache License, Version 2.0": "apache",
    }
    rows = list(enumerate(texts))
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(texts.values()))


def test_packing_plan_uses_every_piece_once():
    counts = {2048: 3, 1500: 4, 548: 3, 300: 9, 7: 50}
    plan = packing_plan(counts, 2048)
    assert all(sum(length * n for length, n in chosen.items()) <= 2048 for _, chosen in plan)
    used = Counter()
    for times, chosen in plan:
        used.update({length: n * times for length, n in chosen.items()})
    assert used == Counter(counts)


def test_packed_ids_equal_the_tokenizers(docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in ODD if i != 7)
    pieces, sequences = {}, {}
    for r in pack_documents(docs, path, 512).collect():
        pieces.setdefault(r.doc_id, {})[r.start] = r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    joined = Counter((i, tuple(x for start in sorted(p) for x in p[start])) for i, p in pieces.items() if i != 7)
    assert joined == expected
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert pack_documents(no_docs, path, 512).count() == 0


def test_byte_round_trip(docs, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in encode_and_decode(docs, path).collect())
    expected = Counter()
    for i, text in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert got == expected
    assert encode_and_decode(no_docs, path).count() == 0


def test_chunks_are_reused_and_forgotten():
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = ChunkTokenizer(path, remembered_chunks=60)
    plain = Tokenizer.from_file(path)
    for text in [LONG, "new start " + LONG, "a" * 3000 + " ünd " + LONG[:999]]:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, bounds = tokenizer.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and bounds.tolist() == [0, len(ids)]


def test_grammar_expands_to_the_same_ids():
    ids = np.array([1, 2, 3, 1, 2, 3, 1, 2, 9] * 30 + [5, 5, 5, 5, 9], np.int32)
    symbols, rules, ends = compress(ids, ids == 9)
    assert len(symbols) < len(ids) / 2 and symbols.max() >= FIRST_RULE and ends.sum() == 31
    assert expand(symbols, rules).tolist() == ids.tolist()


def test_token_files_keep_order_and_ids(spark, docs, no_docs, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(docs, path, 2, f"{tmp_path}/files")
    rows = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: i or 0)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in ODD)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == expected
    write_token_files(no_docs, path, 2, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_shards_are_exact_and_gapless(spark, docs, no_docs):
    from pyspark.sql import functions as F

    placed = assign_shards(spark.range(1003).withColumnRenamed("id", "doc_id"), F.col("doc_id"), 7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = assign_shards(docs, F.struct("doc_id"), 3).collect()
    assert sorted(Counter(r.shard for r in odd).values()) == [3, 4, 4]
    assert assign_shards(no_docs, F.col("doc_id"), 3).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert abs(draw_hypergeometric(rng, 10**11, 10**11, 10**10) - 5 * 10**9) < 10**6
    matrix = communication_matrix([5, 0, 12], 4, 0)
    assert [sum(row) for row in matrix] == [5, 0, 12] and sorted(map(sum, zip(*matrix, strict=True))) == [4, 4, 4, 5]
