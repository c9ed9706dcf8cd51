"""Corpus preparation jobs: each reads tables below a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.llm.bpe import encode_and_decode
from tarifa.llm.embedding_dedup import near_duplicate_vectors
from tarifa.llm.language import fit_language_model, identify_languages
from tarifa.llm.licenses import scan_licenses
from tarifa.llm.line_dedup import remove_repeated_lines
from tarifa.llm.neighbors import nearest_neighbors
from tarifa.llm.packing import pack_documents
from tarifa.llm.sharding import assign_shards
from tarifa.llm.simhash import simhash_groups
from tarifa.llm.token_files import read_token_files, write_token_files
from tarifa.llm.tokens import tokenizer_file
from tarifa.llm.top_products import largest_products
from tarifa.session import new_work_dir

SEQUENCE_TOKENS = 2048
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group, to keep one document of each."""
    groups = simhash_groups(_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, predicted from its text.

    A fifth of the documents, by a hash of their id, is held out: the classifier
    never learns from them, so their ``lang`` measures its accuracy.
    """
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def repeated_line_removal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that already occurred in an earlier one."""
    docs = _documents(spark, tables_dir)
    cleaned = remove_repeated_lines(docs.select("doc_id", "text", F.length("text").alias("n_chars_before")))
    return cleaned.select("doc_id", "text", "n_chars_before", F.length("text").alias("n_chars"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes in training sequences of 2048 tokens."""
    packed = pack_documents(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    encoded = encode_and_decode(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    decoded_sha256 = F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), decoded_sha256)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, and list each document as read back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), 2, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document, to sort out texts with terms of use."""
    return scan_licenses(_documents(spark, tables_dir))


def shard_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniformly shuffled place for every document in 40 shards, whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    slim = _documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = assign_shards(slim, F.struct("doc_id", "text_crc32"), SHARDS)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near-duplicates at a cosine of 0.95, and which vectors to keep."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def largest_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five other embeddings with the largest inner product, for every fiftieth one."""
    return largest_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
