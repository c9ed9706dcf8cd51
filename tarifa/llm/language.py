"""Language identification with a string kernel over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_NGRAM = 4
FEATURES = 1 << 15
LANDMARKS = 256
RIDGE = 1e-2
# Labelled texts per language that the classifier is fitted on.
SAMPLE_PER_LANGUAGE = 400
_ROWS_PER_PRODUCT = 32


def _folded_code_points() -> np.ndarray:
    """For each code point of the basic plane: its lower-case letter, or 32 for anything else."""
    table = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


_FOLDED = _folded_code_points()


def ngram_presence(texts: list[str]) -> np.ndarray:
    """One row per text: which hashed character n-grams, from 1 to 4 characters, it holds.

    Rows are scaled to length 1, so the product of two rows is the normalised
    blended-spectrum presence kernel of their texts. Letters are lower-cased;
    other characters count as spaces.
    """
    present = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(present, texts, strict=True):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        codes = _FOLDED[np.minimum(codes, 0xFFFF)]
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, min(MAX_NGRAM, len(codes)) + 1):
            grams = grams[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1 :] + np.uint32(n)
            row[(grams ^ (grams >> np.uint32(15))) & np.uint32(FEATURES - 1)] = 1
    return present / np.maximum(np.sqrt(present.sum(axis=1, keepdims=True)), 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the n-gram weights of each one's one-versus-rest regression."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index of the best language of each text, and its score from 0 to 1."""
        claims = ngram_presence(texts) @ self.weights + self.offsets
        best = claims.argmax(axis=1)
        return best, np.clip((claims[np.arange(len(best)), best] + 1) / 2, 0, 1)


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """The distinct texts with the smallest hashes, ``per_language`` of each language."""
    usable = labelled.select("lang", "text", F.xxhash64("text").alias("key"))
    usable = usable.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    first = usable.select("lang", "key").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language)
    limits = first.groupBy("lang").agg(F.max("key").alias("limit"))
    chosen = usable.join(F.broadcast(limits), "lang").where(F.col("key") <= F.col("limit"))
    return chosen.groupBy("lang", "key").agg(F.first("text").alias("text"))


def _scaled(packed: np.ndarray) -> np.ndarray:
    """Packed n-gram rows as rows of length 1."""
    present = np.unpackbits(packed, axis=1).astype(np.float32)
    return present / np.sqrt(present.sum(axis=1, keepdims=True))


def fit_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of at most ``sample_per_language`` distinct texts per language.

    The sample takes the texts with the smallest hashes. Executors turn them,
    whole, into n-gram rows of fixed size, so the driver gets a bounded matrix.
    Rows without a language or a letter teach nothing and are left out; without
    any usable row, the model knows no language.

    Kernel ridge regression runs on Nystroem features: each text is described by
    its kernel values with the landmark texts. Those are products of n-gram
    rows, so the solution folds into one weight per n-gram and language.
    """

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = [np.packbits(ngram_presence([t.as_py()])[0] > 0).tobytes() for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits, pa.binary())], ["lang", "grams"])

    sample = _sample(labelled, sample_per_language).select("lang", "text").mapInArrow(rows, "lang string, grams binary")
    collected = sorted((r.lang, bytes(r.grams)) for r in sample.collect())
    if not collected:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    packed = np.frombuffer(b"".join(g for _, g in collected), np.uint8).reshape(len(collected), -1)
    landmarks = _scaled(packed[np.linspace(0, len(packed) - 1, min(LANDMARKS, len(packed))).astype(int)])
    blocks = range(0, len(packed), _ROWS_PER_PRODUCT)
    kernel = np.concatenate([_scaled(packed[i : i + _ROWS_PER_PRODUCT]) @ landmarks.T for i in blocks]).astype(np.float64)
    between = (landmarks @ landmarks.T).astype(np.float64)
    languages = sorted({lang for lang, _ in collected})
    target = np.array([[1.0 if lang == x else -1.0 for x in languages] for lang, _ in collected])
    offsets = target.mean(axis=0)
    normal = kernel.T @ kernel + RIDGE * len(packed) * between / len(landmarks)
    solution = np.linalg.lstsq(normal, kernel.T @ (target - offsets), rcond=None)[0]
    return LanguageModel(languages, (landmarks.T @ solution).astype(np.float32), offsets.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from the whole ``text``, to every row of ``docs``.

    NULL texts, texts without a letter and, if the model knows no language, all
    texts get ``und`` and score 0. Columns of
    ``docs`` with these two names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)})
        names, scores = [], []
        for first in range(0, len(texts), _ROWS_PER_PRODUCT):
            some = texts[first : first + _ROWS_PER_PRODUCT]
            best, score = model.predict(some)
            lettered = [any(map(str.isalpha, text)) for text in some]
            names += [model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)]
            scores += [float(s) if known else 0.0 for s, known in zip(score, lettered, strict=True)]
        return pd.DataFrame({"lang_pred": names, "score": scores})

    others = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predict("text").alias("_language")).select(*others, "_language.*")
