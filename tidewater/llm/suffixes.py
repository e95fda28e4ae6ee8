"""Repeated byte strings found by merging Burrows-Wheeler transforms.

Strings come in shards.  Each shard's suffixes are sorted on their own.  The
shards are then merged without comparing suffixes again: what stands before
each suffix is read through the shards' transforms, twice as many bytes a step
as in the one before.  Suffixes that are still in one interval after ``window``
bytes have a common prefix of that length.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.passages import Scheme

SHARD_BYTES = 1 << 14  # small enough for a processor's cache


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense rank of each value from 0, and the order of the values."""
    bits = len(values).bit_length()
    if int(values.max()) >> (62 - bits):
        order = np.argsort(values)
        ordered = values[order]
    else:  # numbers that carry their own place need no argsort, which takes three times as long
        ordered = np.sort((values << bits) | np.arange(len(values)))
        order = ordered & ((1 << bits) - 1)
        ordered >>= bits
    rank = np.empty(len(values), np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return rank, order


def transform(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of strings that each end in their own end mark.

    Returns the symbol before each suffix (0: the mark), the place of the
    suffix that begins with that symbol, and each suffix's position in the
    strings laid end to end.  Suffixes are sorted by ``depth`` symbols at least.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    text = np.zeros(ends[-1], np.int64)
    inner = np.ones(ends[-1], bool)
    inner[ends - 1] = False
    text[inner] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    ahead = np.arange(ends[-1]) + 1  # one symbol on, from an end mark back to the string's begin
    ahead[ends - 1] = ends - sizes
    used = np.bincount(text) > 0  # numbers made of used symbols only are mostly small enough for the faster sort
    symbols, count = (np.cumsum(used) - 1)[text], int(used.sum())
    rank, on, width = np.zeros(len(text), np.int64), np.arange(ends[-1]), 7  # seven symbols fit into one number
    for _ in range(width):
        rank, on = rank * count + symbols[on], ahead[on]
    ahead = on
    rank, order = _ranks(rank)
    while width < depth:
        rank, order = _ranks(rank * len(text) + rank[ahead])
        ahead, width = ahead[ahead], 2 * width
    back = np.arange(ends[-1]) - 1
    back[ends - sizes] = ends - 1
    before = text[back[order]].astype(np.int16)
    row = np.empty(len(text), np.int64)
    row[order] = np.arange(len(text))
    return before, row[back[order]], order


def merge(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All shards' suffixes in the order of their first ``depth`` symbols, and the interval of equal ones that each is in."""
    offset = np.cumsum([0, *(len(s[0]) for s in shards)])
    before = np.concatenate([s[0] for s in shards])
    place = np.concatenate([s[1] + o for s, o in zip(shards, offset, strict=False)]).astype(np.int32)
    position = np.concatenate([s[2] + o for s, o in zip(shards, offset, strict=False)])
    used = np.bincount(before) > 0

    def both(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """One number for two neighbouring stretches; the earlier one counts first."""
        if (int(later.max()) + 1) * (int(earlier.max()) + 1) >> 62:
            later, earlier = _ranks(later)[0], _ranks(earlier)[0]
        return earlier * (int(later.max()) + 1) + later

    symbols, onward, width = (np.cumsum(used) - 1)[before], place, 1  # the ``width`` symbols before each suffix, and the suffix they begin
    read, merged = np.zeros(len(before), np.int64), np.arange(len(before), dtype=np.int32)
    while True:
        if depth & width:
            read, merged = both(read, symbols[merged]), onward[merged]
        width *= 2
        if width > depth:
            break
        if (int(symbols.max()) + 1) ** 2 >> 62:
            symbols = _ranks(symbols)[0]  # one sort serves both stretches, which are the same ones in another order
        symbols, onward = both(symbols, symbols[onward]), onward[onward]
    interval, order = _ranks(read)
    return position[merged[order]], interval[order]


def earliest_by_merging(strings: list[bytes], docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each string, the smallest document of each of its windows, from the merged transforms of all strings."""
    shards, held, size = [], [], 0
    for text in strings:
        held.append(text)
        size += len(text) + 1
        if size >= SHARD_BYTES:
            shards.append(transform(held, window))
            held, size = [], 0
    if held:
        shards.append(transform(held, window))
    position, interval = merge(shards, window)
    sizes = np.array([len(s) + 1 for s in strings])
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(strings)), sizes)[position]
    whole = position - begin[owner] <= sizes[owner] - 1 - window  # the window ends before the end mark
    least = np.full(interval[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval[whole], docs[owner[whole]])
    first = np.empty(len(position), np.int64)
    first[position] = least[interval]
    return [first[b: b + n - window] for b, n in zip(begin.tolist(), sizes.tolist(), strict=True)]


def text_bytes(window: int = 50, run: int = 16) -> Scheme:
    """Windows of UTF-8 bytes; the kept bytes are joined as they are."""
    return Scheme(window, run, bytes, lambda text: np.frombuffer(text, np.uint8), bytes, b"".join, earliest_by_merging)
