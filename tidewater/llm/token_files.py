"""Token ids of a corpus in compressed files.

A dataset is a folder with two Parquet tables.  ``code`` holds the bits that
each id takes in a canonical Huffman code of limited length, made from the
counts of all ids.  ``blocks`` holds the encoded ids in ascending key order,
whole documents to a block.  Blocks are independent, and in each the bit
offset of every 256th id is kept, from which its stretches are decoded side by
side through one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import summed, written
from tidewater.llm.tokens import encoder

LONGEST_CODE = 20
STRETCH = 256
BLOCK_IDS = 1 << 20
_ID_BITS = 27
_AT_ONCE = 1 << 14  # ids encoded in one go, small enough for a processor's cache
BLOCKS = "part int, start long, keys binary, counts binary, offsets binary, bits binary"


def code_lengths(counts: np.ndarray, limit: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol in the best prefix code with codes of at most ``limit`` bits; 0 for absent symbols."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights, pairs, rounds = counts[used].astype(np.float64), np.empty(0), []
    for _ in range(limit):  # package-merge: pair up what each level offers and hand the pairs on
        offered = np.concatenate([weights, pairs])
        order = np.argsort(offered, kind="stable")
        rounds.append(order < len(used))
        offered = offered[order]
        pairs = offered[: len(offered) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(used) - 2
    for single in reversed(rounds):
        singles = int(single[:taken].sum())
        lengths[used[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """Canonical code with the given lengths: codes ascend by length and then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        share = 1 << (LONGEST_CODE - lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(share) - share) >> (LONGEST_CODE - lengths[used])
        self.table = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.table[: share.sum()] = np.repeat(used | lengths[used] << _ID_BITS, share)  # the id and its bits, read in one go

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Bits of ``ids``, and the bit offset of each stretch."""
        size = self.lengths[ids]
        end = np.cumsum(size)
        start = end - size
        words = np.zeros(int(end[-1]) // 64 + 2 if len(ids) else 1, np.uint64)
        for at in range(0, len(ids), _AT_ONCE):
            part = slice(at, at + _AT_ONCE)
            code, word, after = self.codes[ids[part]], (start[part] >> np.uint64(6)).astype(np.int64), (start[part] & np.uint64(63)) + size[part]
            split = np.flatnonzero(after > 64)
            over = after[split] - np.uint64(64)
            after[split] = 64
            head = code << (np.uint64(64) - after)
            head[split] = code[split] >> over
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            words[word[first]] |= np.bitwise_or.reduceat(head, first)
            words[word[split] + 1] |= code[split] << (np.uint64(64) - over)
        return words.astype(">u8").tobytes(), start[::STRETCH].astype("<u8").tobytes()

    def decode(self, bits: bytes, offsets: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a block; all stretches advance together, one id a step."""
        at = np.frombuffer(offsets, "<u8").astype(np.uint64)
        words = np.concatenate([np.frombuffer(bits, ">u8").astype(np.uint64), np.zeros(STRETCH * LONGEST_CODE // 64 + 2, np.uint64)])
        out = np.empty((STRETCH, len(at)), np.uint32)
        for step in range(min(STRETCH, count)):
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            seen = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
            index = (seen >> np.uint64(64 - LONGEST_CODE)).astype(np.int64)
            found = self.table[index]
            out[step] = found & np.uint32((1 << _ID_BITS) - 1)
            at = at + (found >> np.uint32(_ID_BITS))
        return out.T.ravel()[:count]


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text (null: empty), end it with ``end_id`` and write all ids to ``path`` in ascending key order.

    Plain ids are stored in order first, as the code needs the counts of all.
    Keys must not be null; rows with an equal key stay next to each other.
    """
    symbols = max(end_id + 1, encoder(definition, end_id).tokenizer.get_vocab_size())
    plain = "<u2" if symbols <= 1 << 16 else "<u4"

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, tokens = TaskContext.get().partitionId(), 0, encoder(definition, end_id)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                rows = batch.slice(i, 1000)
                ids = [np.frombuffer(x, "<u4").astype(plain).tobytes() for x in tokens.encode(rows.column(1))]
                ends = start + np.cumsum([len(x) // np.dtype(plain).itemsize for x in ids])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ids), part, np.int32)), pa.array(np.concatenate([[start], ends[:-1]])), rows.column(0),
                    pa.array(ids, pa.binary())], ["part", "start", "key", "ids"])
                start = int(ends[-1])

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    stored = written(texts.repartitionByRange("key").sortWithinPartitions("key")
                     .mapInArrow(ids_of, "part int, start long, key long, ids binary"), "plain-ids", compression="zstd")

    def count(total: np.ndarray, ids: list[bytes]) -> None:
        total[:, 0] += np.bincount(np.frombuffer(b"".join(ids), plain), minlength=symbols)

    lengths = code_lengths(summed(stored.select("ids"), symbols, 1, count)[:, 0])
    code_rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    docs.sparkSession.createDataFrame(code_rows, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        held: list[tuple[int, int, int, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            parts, starts, keys, ids = zip(*held, strict=True)
            bits, offsets = code.encode(np.concatenate(ids))
            return pa.RecordBatch.from_arrays([
                pa.array([parts[0]], pa.int32()), pa.array([starts[0]], pa.int64()),
                *(pa.array([x], pa.binary()) for x in (np.array(keys, "<i8").tobytes(), np.array([len(x) for x in ids], "<u4").tobytes(), offsets, bits))],
                ["part", "start", "keys", "counts", "offsets", "bits"])

        size = end = 0
        for batch in batches:
            for part, start, key_, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (size >= BLOCK_IDS or part != held[0][0] or start != end):  # a block holds neighbours only
                    yield block()
                    size, held = 0, []
                held.append((part, start, key_, np.frombuffer(ids, plain)))
                size, end = size + len(held[-1][3]), start + len(held[-1][3])
        if held:
            yield block()

    stored.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) of every document."""
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        lengths[row["id"]] = row["bits"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One number for each file: the ids in it.
    ends = blocks.groupBy("part").agg(F.max(F.struct("start", "counts")).alias("last")).select("part", "last.*").collect()
    starts, total = {}, 0
    for row in sorted(ends, key=lambda r: r["part"]):
        starts[row["part"]] = total
        total += row["start"] + int(np.frombuffer(row["counts"], "<u4").sum(dtype=np.int64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                ends_ = np.cumsum(counts)
                ids = code.decode(row["bits"], row["offsets"], int(ends_[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["keys"], "<i8")), pa.array(ends_ - counts + row["start"] + starts[row["part"]]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends_ - counts, ends_, strict=True)], pa.binary())],
                    [key, "start", "ids"])

    return blocks.mapInArrow(read, f"`{key}` long, start long, ids binary")
