"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints that differ in few bits are linked.  A pair within the distance
has some blocks of bits in common, so fingerprints meet under every choice of
blocks that could be the common ones.  There a table of distances to many
reference fingerprints rules pairs out (the distances of two fingerprints to
one reference differ by no more than the two differ), and the exact distance
decides on those that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import release, written
from tidewater.llm.components import components

_CHUNK = 1 << 15
_LONG_RUN = 3000


def fingerprint_of(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    totals = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(starts[at: at + _CHUNK], ends[at: at + _CHUNK], strict=True)], "<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(totals * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each whole text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series(np.array([fingerprint_of(t, shingle, seed) for t in texts], np.uint64).view(np.int64))

    return compute(text.cast("binary"))


def block_keys(value: Column, distance: int) -> Column:
    """Keys of which fingerprints within ``distance`` bits share at least one: all choices of 3 out of ``distance`` + 3 blocks."""
    count = distance + 3
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [int(np.uint64(sum(masks[i] for i in chosen)).view(np.int64)) for chosen in combinations(range(count), 3)]
    return F.array(*[F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def _one_flip(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints at most 2 bits apart, through the values one flipped bit away that they share."""
    flips = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    values = (prints[:, None] ^ flips).ravel()
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    return order[:-1][same] // 65, order[1:][same] // 65


def close_pairs(keys: np.ndarray, prints: np.ndarray, pivots: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints among rows sorted by key, or of a chain of links that joins the same ones.

    Rows of one key are compared at growing offsets.  Only a run of thousands
    of fingerprints takes the way over shared values instead (for distances up
    to 2), whose work grows in proportion to the run.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    long = lengths > _LONG_RUN if distance == 2 else np.zeros(len(lengths), bool)
    left, right = [], []
    for start, length in zip(starts[long], lengths[long], strict=True):
        a, b = _one_flip(prints[start: start + length])
        left.append(a + start)
        right.append(b + start)
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    run_end = np.repeat(starts + np.where(long, 0, lengths), lengths)
    at, offset = np.arange(len(keys)), 1
    while len(at := at[at + offset < run_end[at]]):
        near = at[np.abs(table[at] - table[at + offset]).max(1) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + offset]) <= distance]
        left.append(near)
        right.append(near + offset)
        offset += 1
    return np.concatenate([*left, np.empty(0, np.int64)]).astype(np.int64), np.concatenate([*right, np.empty(0, np.int64)]).astype(np.int64)


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest linked position for each of ``count`` positions."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def link_blocks(prints: DataFrame, distance: int = 2, references: int = 16) -> DataFrame:
    """Links (``node``, ``near``) that join all distinct fingerprints of ``prints`` (``bits``, ``node``) within ``distance`` bits.

    At most 2**28 distinct fingerprints share the blocks of one key, and a run
    of them keeps 16 bytes each.
    """
    pivots = np.random.default_rng(64).integers(0, 2**64, references, np.uint64)
    keyed = prints.select(F.explode(block_keys(F.col("bits"), distance)).alias("key"), "bits", "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 4

        def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
            choice, key, bits, node = rows
            left, right = close_pairs(key ^ (choice << 58), bits.view(np.uint64), pivots, distance)
            root = _roots(len(node), left, right)
            moved = np.flatnonzero(root != np.arange(len(node)))
            return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["node", "near"])

        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for h, c in zip(held, batch.columns, strict=True)]
            new = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1]))
            cut = int(new[-1]) + 1 if len(new) else 0
            if cut:
                yield linked([r[:cut] for r in rows])
            held = [r[cut:] for r in rows]
        if len(held[0]):
            yield linked(held)

    return (keyed.select("key.choice", F.col("key.bits").alias("key"), "bits", "node")
            .repartition("choice", "key").sortWithinPartitions("choice", "key", "bits")
            .mapInArrow(link, "node long, near long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``key``, ``bits`` (fingerprint) and ``component`` (smallest key reachable over links) of every row.

    Rows without words, null texts included, have fingerprint zero and are
    linked like any others.  Keys must not be null; rows with a repeated key
    each keep their own fingerprint and group.  A key may be a struct.
    """
    rows = written(docs.select(F.col(key).alias("_key"), fingerprint(F.col(text), shingle).alias("bits")), "fingerprints")
    prints = written(rows.groupBy("bits").agg(F.min("_key").alias("first")).withColumn("node", F.col("bits")), "distinct-fingerprints")
    found = components(link_blocks(prints, distance))
    linked = prints.join(found, "node", "left").select("bits", "first", F.coalesce("component", "node").alias("group"))
    classes = linked.select("bits", "group").join(linked.groupBy("group").agg(F.min("first").alias("component")), "group")
    return rows.join(classes, "bits").select(F.col("_key").alias(key), "bits", "component")
