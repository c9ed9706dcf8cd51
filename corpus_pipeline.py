"""From raw documents to packed training sequences: a chain of corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.llm.jobs import SEQUENCE_TOKENS
from tarifa.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tarifa.llm.line_dedup import remove_repeated_lines
from tarifa.llm.packing import pack_documents
from tarifa.llm.simhash import drop_near_duplicates
from tarifa.llm.tokens import tokenizer_file
from tarifa.session import materialize


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told.

    If no document has a language to learn from, all others are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return found.where(found["lang_pred"] != UNDETERMINED).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents without any other text go."""
    shorter = remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_identified_languages),
    ("repeated_lines", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; each one's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
