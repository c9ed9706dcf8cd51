"""License mentions in documents: exact phrases, and notices found by set similarity."""

from __future__ import annotations

import json
import re
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.session import materialize

# Phrases whose words stand for a license wherever they follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of common license notices.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU Affero General Public License as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}
# Words without which a text is not about this license, however much of the notice it holds.
REQUIRED = {
    "apache": ["apache"],
    "mpl": ["mozilla"],
    "gpl": ["gnu"],
    "lgpl": ["gnu", "lesser"],
    "agpl": ["gnu", "affero"],
    "cc-by": ["attribution"],
    "cc-by-sa": ["sharealike"],
    "cc-by-nd": ["noderivatives"],
    "cc-by-nc": ["noncommercial"],
    "cc-by-nc-sa": ["noncommercial", "sharealike"],
    "cc-by-nc-nd": ["noncommercial", "noderivatives"],
}
# Words that make it the notice of a related license instead.
EXCLUDED = {
    "gpl": ["lesser", "affero"],
    "cc-by": ["noncommercial", "noderivatives", "sharealike"],
    "cc-by-sa": ["noncommercial"],
    "cc-by-nd": ["noncommercial"],
    "cc-by-nc": ["noderivatives", "sharealike"],
}
CONTAINMENT = 0.8
# A block has this many pieces, each half as long as the longest notice; one block starts at each piece.
PIECES = 4

_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"0-9A-Za-z\x80-\x{10FFFF}"


def _phrase_pattern(phrase: str) -> str:
    return rf"(?={rf'[{_GAP}]+'.join(phrase.split())}(?![{_WORD}]))(?<![{_WORD}])"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(rf"[{_WORD}]+")).cast("long")


def _phrases(text: Column, phrases: dict[str, str]) -> Column:
    """The number of places, first and last word and labels of the phrases in a text, or NULL if it has none."""
    patterns = {phrase: F.lit(f"(?i){_phrase_pattern(phrase)}") for phrase in phrases}
    either = "|".join(map(_phrase_pattern, phrases))
    places = sum((F.regexp_count(text, p) for p in patterns.values()), F.lit(0)).cast("long")
    before_first = F.regexp_extract(text, rf"(?is)^(.*?)(?:{either})", 1)
    before_last = F.regexp_extract(text, rf"(?is)^(.*)(?:{either})", 1)
    labels = F.array_compact(F.array(*[F.when(text.rlike(f"(?i){_phrase_pattern(p)}"), label) for p, label in phrases.items()]))
    found = F.struct(
        places.alias("n"), _count_words(before_first).alias("first"), _count_words(before_last).alias("last"), labels.alias("labels")
    )
    lowered = F.lower(text)
    hinted = reduce(or_, (lowered.contains(max(phrase.split(), key=len)) for phrase in phrases))
    return F.when(hinted & text.rlike(f"(?i)(?:{either})"), found)


def _words(text: str) -> list[str]:
    return sorted(set(re.findall(rf"[^{_GAP}]+", text.lower())))


def _vocabulary(notices: dict[str, str]) -> set[str]:
    """All words of the notices, and those that decide between related licenses."""
    deciding = {w for label in notices for w in REQUIRED.get(label, []) + EXCLUDED.get(label, [])}
    return deciding.union(*map(_words, notices.values()))


def _telling_words(notice: str, containment: float) -> list[str]:
    """The longest words of a notice, so many that a block with enough of its words has one of them."""
    words = sorted(_words(notice), key=len, reverse=True)
    return words[: len(words) - ceil(containment * len(words)) + 1]


def _matching_blocks(blocks: DataFrame, notices: dict[str, str], containment: float) -> DataFrame:
    """Blocks that hold at least ``containment`` of a notice's distinct words, with its label and their share.

    The words are ordered from the rarest to the most frequent one in the
    corpus. If enough words of a notice are in a block, one of its first
    ``size - needed + 1`` words is, so only blocks with such a word are joined. A
    pair is dropped if too few words are left after the first common one, and
    the others are compared word by word. A block must also hold the license's
    own words, and none that name a related license.
    """
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    frequency = {r["word"]: r["n"] for r in counts}
    order = sorted(_vocabulary(notices), key=lambda w: (frequency.get(w, 0), w))
    rank = {word: i + 1 for i, word in enumerate(order)}
    entries = []
    for label, text in notices.items():
        ranks = sorted(rank[w] for w in _words(text))
        needed = ceil(containment * len(ranks))
        for i, word in enumerate(ranks[: len(ranks) - needed + 1]):
            entry = {"label": label, "word": word, "skipped": i, "after": len(ranks) - i, "needed": needed, "ranks": ranks}
            entries.append(entry | {"required": [rank[w] for w in REQUIRED.get(label, [])], "excluded": [rank[w] for w in EXCLUDED.get(label, [])]})
    numbers = "".join(f",{name}:array<int>" for name in ("ranks", "required", "excluded"))
    schema = f"array<struct<label:string,word:int,skipped:int,after:int,needed:int{numbers}>>"
    index = blocks.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(entries)), schema)).alias("e")).select("e.*")
    ranks_of = F.array(*[F.lit(w) for w in order])
    ranked = blocks.withColumn("block", F.array_sort(F.transform("words", lambda w: F.array_position(ranks_of, w).cast("int"))))
    starts = F.array(*[F.lit(r) for r in sorted({e["word"] for e in entries})])
    entered = ranked.withColumn("word", F.explode(F.array_intersect("block", starts))).where(F.size("block") > 0)
    pairs = entered.join(F.broadcast(index), "word")
    left = F.size("block") - F.array_position("block", F.col("word")).cast("int") + 1
    common = F.size(F.array_intersect("block", "ranks"))
    return (
        pairs.where((F.size("block") >= F.col("needed")) & (F.least(left, F.col("after")) >= F.col("needed") - F.col("skipped")))
        .where((common >= F.col("needed")) & (F.size(F.array_except("required", "block")) == 0) & ~F.arrays_overlap("block", "excluded"))
        .select("id", "key", "label", (common / F.size("ranks")).alias("share"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Find license phrases and license notices in every whole ``text`` of ``docs``.

    Words are runs of letters and digits, with A-Z lower-cased. Returns per row
    ``doc_id``, ``n_words``, ``n_base`` (places where the words of a phrase
    follow each other), ``first_word`` and ``last_word`` (the first and last
    such place in words from 0, or NULL), ``base_labels`` (of the phrases),
    ``labels`` (also of notices whose distinct words are found to at least
    ``containment`` in one block, see ``REQUIRED`` and ``EXCLUDED`` for the words that decide), both sorted and joined by commas, and ``score``: 1
    with a phrase, else the best share of a notice, or 0.

    Blocks are overlapping runs of words, twice as long as the longest notice and
    whatever the line breaks, so a wrapped notice is found like one on one line.

    NULL texts count as empty. Repeated rows each keep their row. Other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    vocabulary = F.array(*[F.lit(w) for w in sorted(_vocabulary(notices))])
    least = min(ceil(containment * len(_words(t))) for t in notices.values())
    telling = F.array(*[F.lit(w) for w in sorted({w for t in notices.values() for w in _telling_words(t, containment)})])
    piece = ceil(max(len(re.findall(rf"[^{_GAP}]+", t)) for t in notices.values()) / 2)
    split = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("key"),
        _count_words(text).alias("n_words"),
        _phrases(text, phrases).alias("base"),
        F.split(F.lower(text), rf"[{_GAP}]+").alias("words"),
    )
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(piece))
    pieces = F.transform(starts, lambda at: F.array_intersect(F.slice("words", at, F.lit(piece)), vocabulary))
    pieced = split.select("id", "key", "n_words", "base", pieces.alias("pieces"))
    runs = F.transform("pieces", lambda _, i: F.array_distinct(F.flatten(F.slice("pieces", i + 1, F.lit(PIECES)))))
    runs = F.filter(runs, lambda words: (F.size(words) >= least) & F.arrays_overlap(words, telling))
    scanned = materialize(pieced.select("id", "key", "n_words", "base", runs.alias("blocks")), "licenses")
    blocks = scanned.select("id", "key", F.explode("blocks").alias("words"))
    found = _matching_blocks(blocks, notices, containment).groupBy(F.col("id").alias("of"), F.col("key").alias("of_key"))
    found = found.agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    same = scanned["id"].eqNullSafe(found["of"]) & (scanned["key"] == found["of_key"])
    none = F.array().cast("array<string>")
    base = F.coalesce("base.labels", none)
    labels = F.array_union(base, F.coalesce("noticed", none))
    return scanned.join(found, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("base.n", F.lit(0)).cast("long").alias("n_base"),
        F.col("base.first").alias("first_word"),
        F.col("base.last").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("base").isNotNull(), 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
