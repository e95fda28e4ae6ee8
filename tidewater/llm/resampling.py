"""Drawing documents that resemble a target text collection.

Words are hashed into buckets, in the corpus and in the target texts.  A bucket
that is more frequent in the target has a positive gain.  A document weighs the
sum of its features' gains, and random noise added to the weights turns "take
the highest" into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tidewater.llm.common import written
from tidewater.operators.global_windows import row_numbers

# Everything in ASCII but digits and lower-case letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PART = 1_000_000  # characters split together


def _lowered_parts(text: str) -> Iterator[str]:
    """``text`` with A-Z lower-cased, long ones cut between words."""
    text = text.encode().lower().decode()  # bytes know the case of ASCII letters only
    gap, at = re.compile(BETWEEN_WORDS), 0
    while at < len(text):
        cut = gap.search(text, at + _PART)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def text_features(text: str | None, splitter: pre_tokenizers.Split, order: int) -> tuple[int, list[str]]:
    """Number of words, and all runs of 1 to ``order`` consecutive words, each joined by one space."""
    words = [word for part in _lowered_parts(text or "") for word, _ in splitter.pre_tokenize_str(part)]
    features = list(words)
    if order > 1:
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        starts, line = [0, *(ends[:-1] + 1).tolist()], " ".join(words)
        for run in range(2, order + 1):
            features += [line[a:b] for a, b in zip(starts, ends[run - 1:].tolist(), strict=False)]
    return len(words), features


def hashed(texts: DataFrame, key: str | None, text: str, order: int, buckets: int) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``found`` (the bucket of every feature, as packed unsigned integers)."""
    rows = texts.select((F.col(key) if key else F.lit(None).cast("long")).alias("key"), F.col(text).alias("text"))
    kind = np.dtype(np.min_scalar_type(buckets - 1))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        for batch in batches:
            n_words, n_features, found = [], [], []
            for value in batch.column(1):
                words, features = text_features(value.as_py(), splitter, order)
                n_words.append(words)
                n_features.append(len(features))
                found.append(np.fromiter((crc32(f.encode()) % buckets for f in features), kind, len(features)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(found, pa.binary())],
                ["key", "n_words", "n_features", "found"])

    schema = rows.select("key", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_features"),
                         F.lit(b"").alias("found")).schema
    return rows.mapInArrow(split, schema)


def histogram(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``rows`` fell into each bucket."""
    kind = np.dtype(np.min_scalar_type(buckets - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), kind), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in rows.select("found").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's log ratio of smoothed frequencies, target over corpus, in whole thousandths."""
    corpus_all, target_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_all / ((s + 1) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths that depends on ``key`` and ``seed`` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, order: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the rows with at least ``least_words`` words are drawn; they
    are ranked from 1 by falling score, then by key, and all other rows have a
    null rank.  Null texts have no words and weigh 0.  Rows of equal key stay
    apart.  Each text is split once: later steps read its packed buckets.
    """
    rows = written(hashed(docs, key, text, order, buckets), "resampling-features")
    gain = gains(histogram(rows, buckets), histogram(hashed(target, None, text, order, buckets), buckets))
    kind = np.dtype(np.min_scalar_type(buckets - 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gain[np.frombuffer(x.as_py(), kind)].sum()) for x in batch.column("found")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], ["key", "n_words", "n_features", "weight"])

    schema = rows.drop("found").withColumn("weight", F.lit(0).cast("long")).schema
    scored = written(rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise(F.col("key"), seed))
                     .withColumn("short", F.col("n_words") < least_words), "resampling-scores")
    drawn = percent * scored.where(~F.col("short")).count() // 100
    ranked = row_numbers(scored, [F.asc("short"), F.desc("score"), F.asc("key")], "place")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
