"""The corpus jobs: each reads its raw table under ``root`` whole and applies one operator with its usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontaminate, language, mixing, packing, passages, quality, resampling, sharding, simhash, suffixes, token_files, tokens, url_filter, whitening)
from tidewater.llm.common import unsigned_hex
from tidewater.session import job_folder
from tidewater.sources.tables import read_table

END_ID = 2
SEQUENCE = 1024


def tokenizer() -> str:
    """Definition of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out(key: str = "doc_id") -> Column:
    """The third of the documents that the language models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or paraphrased, with the evidence for each."""
    return decontaminate.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of at most 1024 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer(), END_ID, SEQUENCE)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier document has too."""
    found = passages.remove_repeats(read_table(spark, root, "documents"), passages.words(13))
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    samples = language.learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=2)
    return found.select("doc_id", unsigned_hex(F.col("bits")).alias("fingerprint"), F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept after its text and its host have been judged."""
    return quality.judge_documents(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL; the labels rate the page with the same id, and toxic or poor pages are bad."""
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), F.coalesce(bad, F.lit(False)).alias("bad"))
    return url_filter.judge_urls(read_table(spark, root, "pages"), labels, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place in it for every document, on 24 shards; key and shard count alone decide."""
    placed = sharding.shard_records(read_table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to compressed files and read back from them."""
    path = job_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer(), END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the strings of 50 bytes or more that an earlier document has too."""
    found = passages.remove_repeats(read_table(spark, root, "documents"), suffixes.text_bytes(50))
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark's texts, and the tenth drawn by these weights."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 main components of all distinct ones, scaled to unit variance."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    return mixing.taken_words(mixing.mix(read_table(spark, root, "documents"))).select("doc_id", "size", "source_size", "target", "taken")
