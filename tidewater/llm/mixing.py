"""Mixing text sources to target weights.

The words of each source, in order of its documents, are cut into blocks of
fixed length.  The mix is a row of slots for such blocks, divided into output
shards.  Each shard draws how many blocks it takes from each source.  A slot's
block follows from a pseudorandom permutation of its source's blocks, which is
computed and not stored; a source that is used up begins again in another
order.  So slots and blocks meet in one join on the block's number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written
from tidewater.operators.global_windows import prefix_sums

WORDS = r"[^\x20\x09-\x0D]+"
_DRAWS = "shard int, slot long, source_no int, block long"


class Mix(NamedTuple):
    """``documents``: every document with its source's target.  ``passages``: what fills the slots.

    A document is known by ``source_no`` and ``begin``, the number of words of
    its source before it; documents without words share a ``begin``.
    """

    documents: DataFrame
    passages: DataFrame


def targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Words to take from each source: shares of the total by weight, none above ``most`` times its size.

    What a full source can't take is shared among the others by weight.
    """
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = most * float(sizes[i]) if full else weights[i] * unit
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def draw_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard (shards x sources), by multinomial draws that use up ``quotas`` exactly.

    The chances follow what is left of the quotas.  A draw beyond a source's
    rest is drawn again among the others.
    """
    draws, left = np.random.default_rng(seed), quotas.astype(np.int64)
    ends = np.arange(1, shards + 1) * int(left.sum()) // shards
    out = np.zeros((shards, len(left)), np.int64)
    for shard, room in enumerate(np.diff(ends, prepend=0).tolist()):
        while room:
            found = np.minimum(draws.multinomial(room, left / left.sum()), left)
            out[shard] += found
            left = left - found
            room -= int(found.sum())
    return out


def permuted(index: np.ndarray, size: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in pseudorandom order number ``order`` of 0 .. ``size`` - 1.

    A Feistel network permutes the next larger power of four; values beyond
    ``size`` go through it again until they fall inside.
    """
    half = ((np.frexp(size.astype(float))[1] + 1) // 2).astype(np.uint64)
    mask, out, rest = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(rest):
        width, low = half[rest], mask[rest]
        left, right = out[rest] >> width, out[rest] & low
        for turn in range(4):
            mixed = (right + np.uint64(turn + 1) + order[rest].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[rest] = left << width | right
        rest = rest[out[rest] >= size[rest].astype(np.uint64)]
    return out.astype(np.int64)


def drawn_slots(rows: DataFrame, blocks: np.ndarray, counts: np.ndarray) -> DataFrame:
    """The block in every slot: ``shard``, ``slot``, ``source_no``, ``block``; ``rows`` has one ``id`` for each slot."""
    sources = len(blocks)
    cell_ends = counts.ravel().cumsum()
    shard_ends = counts.sum(1).cumsum()
    drawn_before = (counts.cumsum(0) - counts).ravel()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            shard = np.searchsorted(shard_ends, place, "right")
            room = counts.sum(1)[shard]
            first = shard_ends[shard] - room
            mixed = first + permuted(place - first, room, shard)
            cell = np.searchsorted(cell_ends, mixed, "right")
            source = cell % sources
            number = drawn_before[cell] + mixed - (cell_ends[cell] - counts.ravel()[cell])
            turn, within = np.divmod(number, blocks[source])
            block = permuted(within, blocks[source], (turn + 1) * sources + source)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(place - first), pa.array(source, pa.int32()), pa.array(block)],
                ["shard", "slot", "source_no", "block"])

    return rows.mapInArrow(fill, _DRAWS)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block: int = 32, shards: int = 64, seed: int = 2024,
        key: str = "doc_id", source: str = "source", text: str = "text") -> Mix:
    """Mix the sources of ``docs`` to as many words as they hold together.

    Sources take ``weights`` in turn, in code point order, null last.  None is
    taken more than ``most`` times over, and no document either.  A source
    comes within about a block of its target.  ``passages`` holds ``shard``,
    ``slot``, the document, and ``start`` and ``length`` of its words there; a
    slot's passages follow each other by ``begin``.  Null texts have no words.
    The totals of all sources pass through the driver, one row each.
    """
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                                F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "mixing-sizes")
    totals = sorted(((r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    sources = docs.sparkSession.createDataFrame(
        [(i, name, size, target) for i, ((name, size), target) in enumerate(zip(totals, wanted, strict=True))],
        "source_no int, _name string, source_size long, target double")
    known = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    documents = prefix_sums(known, [F.asc("key"), F.asc("size")], {"end": "size"}, ["source_no"]).withColumn("begin", F.col("end") - F.col("size"))

    blocks = np.array([-(-size // block) for size in sizes], np.int64)
    quotas = np.array([min(round(t / s * b), most * b) if s else 0 for t, s, b in zip(wanted, sizes, blocks.tolist(), strict=True)], np.int64)
    slots = drawn_slots(docs.sparkSession.range(int(quotas.sum())), blocks, draw_counts(quotas, shards, seed))
    cut = documents.where("size > 0").select(
        "key", "source_no", "begin", "end", F.explode(F.sequence(F.expr(f"begin div {block}"), F.expr(f"(end - 1) div {block}"))).alias("block"))
    start = F.greatest(F.col("begin"), F.col("block") * block)
    pieces = cut.select("key", "source_no", "begin", "block", (start - F.col("begin")).alias("start"),
                        (F.least(F.col("end"), (F.col("block") + 1) * block) - start).alias("length"))
    passages = slots.join(pieces, ["source_no", "block"]).select("shard", "slot", "source_no", "begin", F.col("key").alias(key), "start", "length")
    return Mix(documents.select(F.col("key").alias(key), "source_no", "begin", "size", "source_size", "target"), passages)


def taken_words(mixed: Mix) -> DataFrame:
    """``documents`` with ``taken``: how many words the mix takes from each, repeats counted."""
    taken = mixed.passages.groupBy("source_no", "begin").agg(F.sum("length").alias("_taken"))
    words = F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long")
    return mixed.documents.join(taken, ["source_no", "begin"], "left").withColumn("taken", words).drop("_taken")
