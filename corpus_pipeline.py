"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept, as stored rows, and returns
documents again; the last one returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, jobs, language, packing, passages, simhash
from tidewater.llm.common import written
from tidewater.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it) and set ``lang`` to the predicted one.

    Where no document has a label, there is nothing to predict: all with a letter stay as they are.
    """
    samples = language.learn(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify(F.col("text"), samples))
    return found.where(F.col("_found.lang") != language.UNKNOWN).withColumn("lang", F.col("_found.lang")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are told apart by id and text, as unrelated ones may share an id.
    """
    marked = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(marked, key="_row", shingle=3, distance=2)
    kept = marked.join(groups.where("component <> _row").select("_row"), "_row", "left_anti")
    twice = written(groups.where("component = _row").groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    if not twice.isEmpty():  # rows repeated with their id
        kept = kept.join(twice, "_row", "left_anti").unionByName(kept.join(twice, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has too; documents of nothing else go."""
    found = passages.remove_repeats(docs, passages.words(13), carry=tuple(docs.columns), group_bytes=4 << 20)  # they hold each text twice
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("carried.text"))
    rows = found.where("n_removed = 0 or n_removed < n_units").withColumn("_text", text).select("carried.*", "_text")
    return rows.withColumn("text", F.col("_text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = decontaminate.find_items(marked, read_table(spark, sf_dir, "benchmark"), key="_row")
    return marked.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024 tokens."""
    return packing.pack(docs, jobs.tokenizer(), jobs.END_ID, jobs.SEQUENCE)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; what each keeps is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
