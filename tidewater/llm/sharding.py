"""Placement of records on weighted shards by rendezvous hashing.

Every shard draws a score from a record's key and the highest score wins.  A
further shard takes only the records that it wins; all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import written

_NUMBERED_TOGETHER = 200_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of each key; shard i gets a share of the keys in proportion to ``weights[i]``.

    Equal keys share a shard; null is a key like any other.
    """

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_in_shards(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (with ``shard``) and ``slot``, counting up from 0 without gaps within each shard.

    A shard is numbered in parts of bounded size, side by side, and each part
    then starts where the parts before it end.
    """
    parts = max(1, -(-rows.count() // _NUMBERED_TOGETHER))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
              .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return (rows.withColumn("_place", place).join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_part", "_start", "_place"))


def shard_records(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of each row on equally weighted shards: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes and 8 for the key; a null text has no
    bytes.  ``grown_shard`` is the shard after one more has been added.
    """
    text_ = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key), (F.octet_length(text_) + 8).cast("long").alias("size"), F.crc32(text_).alias("text_crc32"),
        shard_of(F.col(key), [1.0] * shards).alias("shard"), shard_of(F.col(key), [1.0] * (shards + 1)).alias("grown_shard"))
    return number_in_shards(written(placed, "shards"), key)


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id") -> None:
    """Write whole rows to one folder per shard, ``path/shard=N``; an existing ``path`` is an error."""
    docs.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)
