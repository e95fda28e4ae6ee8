"""Packing of documents into training sequences of a fixed number of tokens.

A document longer than a sequence is cut into full pieces, of which the first
may be shorter.  Shorter pieces are placed by best fit and then improved by
local search: the emptiest sequences trade pieces with fuller ones, or hand
them over, whenever that increases the sum of squared fills, until they are
empty or no trade is left.  Tasks pack a mixture of all documents, and what they
can't fill is packed once more, across tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import give_back, send_small_batches, written
from tidewater.llm.tokens import encoder

SCHEMA = "{key} long, piece int, start long, length long, ids binary, sequence_id long, offset long, underfull boolean"
_SENT = 1000  # rows sent at once
_SECOND = 1 << 62  # sequence numbers of the second round begin here


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``length`` tokens."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each piece, longest first, each into the fullest sequence with room."""
    place = np.empty(len(lengths), np.int64)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = count = 0  # rooms: bit r is set while some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, count = capacity, count, count + 1
        place[i] = bin_
        left = room - length
        if left:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return place


def trade(lengths: np.ndarray, place: np.ndarray, capacity: int, passes: int = 3) -> np.ndarray:
    """Improve a placement by moves and by one-for-one and two-for-one exchanges between underfull sequences.

    Sequences take turns as donors, the emptiest first.  In each step a donor
    gives one or two pieces for at most one smaller piece of a sequence at
    least as full, choosing what fills that one most.  The search ends after
    ``passes`` turns each, when no trade is left, or once no sequence fewer could hold all pieces.
    """
    place = place.copy()
    fill = np.bincount(place, lengths).astype(np.int64)
    spare = int((capacity - fill).sum()) // capacity
    if not spare:
        return place
    open_ = fill < capacity
    pieces = np.flatnonzero(open_[place])
    size, home = lengths[pieces], place[pieces]
    order, goal = np.argsort(fill, kind="stable"), np.count_nonzero(fill) - spare
    turns, idle = order[open_[order]].tolist(), 0
    for donor in turns * passes:
        if np.count_nonzero(fill) == goal or idle == len(turns):
            break
        idle += 1
        while fill[donor]:
            own = np.flatnonzero(home == donor)
            others = np.flatnonzero((home != donor) & (fill[home] >= fill[donor]) & (fill[home] < capacity))
            if not len(others):
                break
            room = capacity - fill[home[others]]
            singles = np.unique(size[own], return_index=True)[1]
            offers = [(own[i],) for i in singles]
            offers += [(own[a], own[b]) for n, a in enumerate(singles) for b in [*singles[n + 1:], *([a + 1] if a + 1 < len(own) and size[own[a + 1]] == size[own[a]] else [])]]
            best = (0, None, None, None)
            for offer in offers:
                given = int(size[list(offer)].sum())
                if given <= room.max():  # a move fills more than any exchange of the same pieces
                    target = others[np.argmin(np.where(room >= given, room, capacity + 1))]
                    best = max(best, (given, offer, None, int(home[target])), key=lambda x: x[0])
                gain = given - size[others]
                gain[(gain > room) | (gain <= 0)] = 0
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (int(gain[at]), offer, int(others[at]), int(home[others[at]]))
            gained, offer, back, target = best
            if not gained:
                break
            idle = 0
            home[list(offer)] = target
            if back is not None:
                home[back] = donor
            fill[target] += gained
            fill[donor] -= gained
    place[pieces] = home
    return place


def _placed(pieces: Iterator[tuple], capacity: int, together: int, next_id: int, key: str) -> Iterator[pa.RecordBatch]:
    """Rows of ``SCHEMA`` for all pieces (key, piece, start, length, ids), ``together`` at a time."""
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    while rows := list(islice(pieces, together)):
        lengths = np.array([r[3] for r in rows], np.int64)
        place = trade(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(place, kind="stable")
        sizes, homes = lengths[order], place[order]
        before = np.cumsum(sizes) - sizes
        first = np.concatenate([[True], homes[1:] != homes[:-1]])
        offset = before - np.maximum.accumulate(np.where(first, before, 0))
        columns = [list(c) for c in zip(*(rows[i] for i in order), strict=True)]
        ids = next_id + np.cumsum(first) - 1
        next_id = int(ids[-1]) + 1
        underfull = np.bincount(homes, sizes)[homes] < capacity
        rows.clear()
        for at in range(0, len(ids), _SENT):  # the receiver holds what is sent at once, too
            part = slice(at, at + _SENT)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[part], t) for c, t in zip(columns, kinds, strict=True)), pa.array(ids[part]), pa.array(offset[part]), pa.array(underfull[part])],
                [key, "piece", "start", "length", "ids", "sequence_id", "offset", "underfull"])
        columns.clear()  # before the next pieces come


def pack(docs: DataFrame, definition: str, end_id: int = 2, capacity: int = 1024, key: str = "doc_id",
         text: str = "text", together: int = 20_000) -> DataFrame:
    """Pieces of all documents with their ids and their place in a sequence.

    Each document's ids are those of its whole text (null: none) and then
    ``end_id``.  Documents are dealt out and ordered by hashes of their key, so that
    neighbours of like length don't stay together.  Every task packs ``together`` pieces at a
    time, so memory does not grow with the table.  The pieces of all sequences
    that are still underfull then go through a second round.
    """
    send_small_batches(docs.sparkSession)
    schema = SCHEMA.format(key=key)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokens = encoder(definition, end_id)
        for batch in batches:
            give_back()
            encoded = (ids for part in range(0, len(batch), 1000) for ids in tokens.encode(batch.column(1)[part: part + 1000]))
            for doc, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    yield doc, piece, start, length, ids[4 * start: 4 * (start + length)]

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _placed(encode(batches), capacity, together, TaskContext.get().partitionId() << 36, key)

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        yield from _placed(pieces, capacity, together, _SECOND + (TaskContext.get().partitionId() << 36), key)

    mixed = docs.select(key, text).repartition(key).sortWithinPartitions(F.xxhash64(key))
    packed = written(mixed.mapInArrow(first_round, schema), "packed-pieces")
    left = packed.where("underfull").select(key, "piece", "start", "length", "ids")
    tasks = -(-left.count() * 4 // (3 * together)) or 1  # three quarters of a batch each, as hashing deals unevenly
    again = left.repartition(tasks, F.col(key), F.col("piece")).mapInArrow(second_round, schema)
    return packed.where("not underfull").union(again).drop("underfull")
