"""Removal of long passages that repeat across documents, by super-k-mers.

A passage repeats if a window of a fixed number of units (words here) also
starts in a document with a smaller key.  Each window is known by its
minimiser, the smallest hash of the short runs of units inside it; equal
windows have equal minimisers, and neighbouring windows mostly share theirs.
Such neighbours travel as one packed string, a super-k-mer, to the bucket of
their minimiser, where sorting brings equal windows together exactly.

Most minimisers occur in one document only.  They are counted first, as bare
hashes, and only super-k-mers with a minimiser seen in several documents
travel at all.  Where a minimiser is very frequent, its windows are dealt out
one by one by their own hash, so no bucket grows with a common passage.

The texts are dealt out once into groups by key; all steps read that exchange.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.common import give_back, kept, part_count, send_small_batches

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_AT_ONCE = 1 << 20
_BUNDLE = 1 << 16  # strings sent as one row
SOLVED_AT_ONCE = 1 << 16  # bytes of packed strings; all strings of one minimiser stay together
FREQUENT = 2000  # documents with a minimiser from which its windows are dealt out one by one


class Scheme(NamedTuple):
    """What a unit and a window are: ``units`` splits a text, ``hashes`` gives a number per unit, ``join`` packs units."""

    window: int
    run: int  # units hashed together for a minimiser, a power of two
    units: Callable[[bytes], list[bytes] | bytes]
    hashes: Callable[[list[bytes] | bytes], np.ndarray]
    join: Callable[[list[bytes] | bytes], bytes]
    restore: Callable[[list], bytes]  # text of the kept parts
    earliest: Callable[[list[bytes], np.ndarray, int], list[np.ndarray]]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(kept("word hashes", _WordHashes).__getitem__, words), np.uint64, len(words))


def minimisers(values: np.ndarray, window: int, run: int) -> np.ndarray:
    """Smallest hash of ``run`` neighbouring units in each window of ``values``."""
    mixed, width = values.astype(np.uint64), 1
    while width < run:
        mixed = (mixed[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)) ^ (mixed[width:] + np.uint64(width))
        mixed ^= mixed >> np.uint64(29)
        width *= 2
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    span, width = window - run + 1, 1
    while width < span:
        step = min(width, span - width)
        mixed = np.minimum(mixed[:-step], mixed[step:])
        width += step
    return mixed


def super_kmers(values: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and window count of each run of windows that share a minimiser."""
    found = []
    for at in range(0, len(values) - scheme.window + 1, _AT_ONCE):
        least = minimisers(values[at: at + _AT_ONCE + scheme.window - 1], scheme.window, scheme.run)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        spread = least[first] * np.uint64(0xD6E8FEB86659FD93)  # smallest hashes lie close together; buckets want them apart
        found.append((spread ^ (spread >> np.uint64(32)), first + at, np.diff(np.append(first, len(least)))))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def earliest_by_sorting(strings: list[bytes], docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each packed string, the smallest document of each of its windows, from the sorted windows of all strings."""
    windows, owner = [], []
    for text, doc in zip(strings, docs.tolist(), strict=True):
        ends = [m.end() for m in _WORD.finditer(text)]
        starts = [0, *(e + 1 for e in ends[:-1])]
        count = len(ends) - window + 1
        windows += [text[a:b] for a, b in zip(starts[:count], ends[window - 1:], strict=True)]
        owner.append(np.full(count, doc))
    docs_of, least = np.concatenate(owner), np.empty(len(windows), np.int64)
    order = sorted(range(len(windows)), key=windows.__getitem__)
    begin = 0
    for i in range(1, len(order) + 1):
        if i == len(order) or windows[order[i]] != windows[order[begin]]:
            group = order[begin:i]
            least[group] = docs_of[group].min()
            begin = i
    return np.split(least, np.cumsum([len(o) for o in owner])[:-1])


def words(window: int = 13, run: int = 4) -> Scheme:
    """Windows of words between ASCII white space; kept words are joined by one space."""
    return Scheme(window, run, bytes.split, word_hashes, b" ".join,
                  lambda parts: b" ".join(word for part in parts for word in part), earliest_by_sorting)


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _texts(table: pa.Table, scheme: Scheme) -> list[tuple[int, list[bytes] | bytes]]:
    return [(key, scheme.units(text or b"")) for key, text in
            zip(table["_key"].to_pylist(), table["_text"].to_pylist(), strict=True)]


def _packed(units: list[bytes] | bytes, wanted: np.ndarray, frequent: np.ndarray, scheme: Scheme):
    """Super-k-mers with a wanted minimiser: first window, packed string, minimiser, and whether it is a window dealt out alone."""
    least, first, count = super_kmers(scheme.hashes(units), scheme)
    at = np.searchsorted(wanted, least)
    at[at == len(wanted)] = 0
    hit = np.flatnonzero(wanted[at] == least)
    for value, alone, start, n in zip(least[hit].tolist(), frequent[at[hit]].tolist(), first[hit].tolist(), count[hit].tolist(), strict=True):
        if alone:
            for one in range(start, start + n):
                yield one, scheme.join(units[one: one + scheme.window]), value, True
        else:
            yield start, scheme.join(units[start: start + n + scheme.window - 1]), value, False


def _runs(firsts: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """For each string, runs of windows with the same earliest document as (end, document) pairs, and the smallest of these documents."""
    flat, sizes = np.concatenate(firsts), np.array([len(f) for f in firsts])
    ends = np.cumsum(sizes)
    last = np.append(flat[1:] != flat[:-1], True)
    last[ends - 1] = True
    at = np.flatnonzero(last)
    owner = np.searchsorted(ends, at, side="right")
    pairs = np.stack([at + 1 - (ends - sizes)[owner], flat[at]], 1).astype(np.int64).tobytes()
    cuts = (16 * np.searchsorted(at, ends)).tolist()
    return [pairs[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], np.minimum.reduceat(flat, ends - sizes)


def _bundled(to: str, place: np.ndarray, columns: dict[str, np.ndarray | list[bytes]]) -> pa.Table:
    """Rows that go to the same ``place`` as one row: numbers side by side, byte strings joined and compressed.

    Millions of short strings then cost little more than their own bytes on their way.
    """
    order = np.argsort(place, kind="stable")
    new = np.concatenate([[True], np.diff(place[order]) != 0])[: len(order)]
    new[::_BUNDLE] = True
    begins = np.flatnonzero(new)
    spans = list(zip(begins.tolist(), [*begins[1:].tolist(), len(order)], strict=False))
    out = {to: pa.array(place[order][begins].astype(np.int32))}
    for name, values in columns.items():
        if isinstance(values, np.ndarray):
            values = values[order]
            parts = [values[a:b].tobytes() for a, b in spans]
        else:
            parts = [pa.compress(b"".join([values[i] for i in order[a:b].tolist()]), "zstd", asbytes=True) for a, b in spans]
        out[name] = pa.array(parts, pa.binary())
    return pa.table(out)


def _numbers(bundles: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(bundles[column].to_pylist()), kind)


def _strings(bundles: pa.Table, column: str) -> list[bytes]:
    """The byte strings of a column, whose lengths are in ``_sizes``."""
    found: list[bytes] = []
    for packed, sizes in zip(bundles[column].to_pylist(), bundles["_sizes"].to_pylist(), strict=True):
        ends = np.cumsum(np.frombuffer(sizes, np.int32), dtype=np.int64).tolist()
        joined = pa.decompress(packed, ends[-1], "zstd", asbytes=True)
        found += [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    return found


def _whole_groups(group: np.ndarray, size: np.ndarray, most: int) -> list[slice]:
    """Slices of about ``most`` bytes that keep equal neighbours in ``group`` together."""
    if not len(group):
        return []
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    before = (np.cumsum(size) - size)[begins] // most
    cuts = begins[np.concatenate([[True], before[1:] != before[:-1]])].tolist()
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(group)], strict=True)]


def remove_repeats(docs: DataFrame, scheme: Scheme, key: str = "doc_id", text: str = "text",
                   carry: tuple[str, ...] = (), group_bytes: int = 8 << 20) -> DataFrame:
    """``key``, ``kept`` (the remaining units, binary), ``n_units``, ``n_removed`` and ``n_spans`` of every document.

    A unit goes if a window that covers it also starts in a document with a
    smaller key; windows are judged on the input, and documents without a
    window keep all.  Null texts count as empty.  Keys must not be null; rows
    with an equal key never remove from one another.  Columns named in ``carry`` come
    along unchanged in the struct ``carried``.
    """
    send_small_batches(docs.sparkSession)
    groups = part_count(docs, text, group_bytes)
    carried = F.struct(F.lit(True).alias("_row"), *(F.col(c) for c in carry))
    dealt = (docs.select(F.col(key).cast("long").alias("_key"), F.col(text).cast("binary").alias("_text"), carried.alias("_carried"))
             .withColumn("_group", F.pmod(F.xxhash64("_key"), F.lit(groups)).cast("int"))
             .repartition("_group"))

    def hashes(table: pa.Table) -> pa.Table:
        give_back()
        least, doc = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for key_, units in _texts(table, scheme):
            own = np.unique(super_kmers(scheme.hashes(units), scheme)[0])
            least.append(own)
            doc.append(np.full(len(own), key_))
        least, doc = np.concatenate(least), np.concatenate(doc)
        order = np.lexsort((doc, least))
        least, doc = least[order], doc[order]
        new = np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])[: len(least)]
        values, count = np.unique(least[new], return_counts=True)
        count = np.minimum(count, 65535).astype(np.uint16)
        bucket = _bucket(values, groups)
        cuts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(values)]]) if len(values) else np.zeros(1, int)
        parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return pa.table({
            "_bucket": pa.array([int(bucket[a]) for a, _ in parts], pa.int32()),
            "_group": pa.array([table["_group"][0].as_py()] * len(parts), pa.int32()),
            "_hashes": pa.array([values[a:b].tobytes() for a, b in parts], pa.binary()),
            "_counts": pa.array([count[a:b].tobytes() for a, b in parts], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint64) for x in table["_hashes"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table["_counts"].to_pylist()])
        values, at = np.unique(np.concatenate(each), return_inverse=True)
        total = np.bincount(at, counts)[at]
        keep = [(total[b - len(x): b] > 1) for x, b in zip(each, np.cumsum([len(x) for x in each]), strict=True)]
        often = [(total[b - len(x): b] > FREQUENT) for x, b in zip(each, np.cumsum([len(x) for x in each]), strict=True)]
        rows = [(g, x[k].tobytes(), o[k].tobytes()) for g, x, k, o in zip(table["_group"].to_pylist(), each, keep, often, strict=True) if k.any()]
        return pa.table({"_group": pa.array([r[0] for r in rows], pa.int32()),
                         "_hashes": pa.array([r[1] for r in rows], pa.binary()),
                         "_frequent": pa.array([r[2] for r in rows], pa.binary())})

    def pack(texts: pa.Table, answer: pa.Table) -> pa.Table:
        give_back()
        values = np.frombuffer(b"".join(answer["_hashes"].to_pylist()), np.uint64)
        often = np.frombuffer(b"".join(answer["_frequent"].to_pylist()), bool)
        order = np.argsort(values)
        values, often = values[order], often[order]
        found: dict[bytes, list] = {}
        for doc, units in _texts(texts, scheme) if len(values) else ():
            for _, packed, value, alone in _packed(units, values, often, scheme):
                known = found.setdefault(packed, [value, alone, doc, doc])
                known[2], known[3] = min(known[2], doc), max(known[3], doc)
        rows = list(found.values())
        to = np.array([xxhash.xxh3_64_intdigest(p) if r[1] else r[0] for p, r in found.items()], np.uint64)
        sent = _bundled("_bucket", _bucket(to, groups), {
            "_packed": list(found),
            "_sizes": np.array([len(p) for p in found], np.int32),
            "_minimiser": np.array([r[0] for r in rows], np.uint64),
            "_alone": np.array([r[1] for r in rows], bool),
            "_least": np.array([r[2] for r in rows], np.int64),
            "_most": np.array([r[3] for r in rows], np.int64)})
        group = answer["_group"][0].as_py() if len(answer) else 0
        return sent.add_column(1, "_group", pa.array(np.full(len(sent), group, np.int32)))

    def decide(table: pa.Table) -> pa.Table:
        give_back()
        strings, minimiser, alone = _strings(table, "_packed"), _numbers(table, "_minimiser", np.uint64), _numbers(table, "_alone", bool)
        group = np.repeat(table["_group"].to_numpy(), [len(x) // 4 for x in table["_sizes"].to_pylist()])
        known: dict[bytes, int] = {}
        number = np.array([known.setdefault(s, len(known)) for s in strings])
        distinct = list(known)
        earliest, of = np.full(len(known), np.iinfo(np.int64).max), np.empty(len(known), np.uint64)
        single = np.zeros(len(known), bool)
        np.minimum.at(earliest, number, _numbers(table, "_least", np.int64))
        of[number], single[number] = minimiser, alone
        # Windows are shared by strings with one minimiser only, so a string that has its own, or is one window, is solved as a whole.
        whole = np.stack([np.zeros(len(known), np.int64), earliest], 1).tobytes()
        first, smallest = [whole[i: i + 16] for i in range(0, len(whole), 16)], earliest.copy()
        _, back, times = np.unique(of, return_inverse=True, return_counts=True)
        together = np.flatnonzero((times[back] > 1) & ~single)
        together = together[np.argsort(back[together], kind="stable")]
        for batch in _whole_groups(back[together], np.array([len(distinct[i]) for i in together]), SOLVED_AT_ONCE):
            some = together[batch]
            runs, smallest[some] = _runs(scheme.earliest([distinct[i] for i in some], earliest[some], scheme.window))
            for i, run in zip(some.tolist(), runs, strict=True):
                first[i] = run
        hit = np.flatnonzero(smallest[number] < _numbers(table, "_most", np.int64))
        found = number[hit].tolist()
        digest = {n: xxhash.xxh3_128_digest(distinct[n]) for n in set(found)}
        return _bundled("_group", group[hit], {
            "_minimiser": minimiser[hit], "_alone": alone[hit],
            "_digest": np.frombuffer(b"".join([digest[n] for n in found]), np.uint64).reshape(-1, 2),
            "_sizes": np.array([len(first[n]) for n in found], np.int32), "_first": [first[n] for n in found]})

    def remove(texts: pa.Table, verdict: pa.Table) -> pa.Table:
        give_back()
        values, at = np.unique(_numbers(verdict, "_minimiser", np.uint64), return_index=True)
        alone, digests = _numbers(verdict, "_alone", bool)[at], b"".join(verdict["_digest"].to_pylist())
        first = dict(zip([digests[i: i + 16] for i in range(0, len(digests), 16)], _strings(verdict, "_first"), strict=True))
        rows = []
        for doc, units in _texts(texts, scheme):
            change = np.zeros(len(units) + 1, np.int64)
            for start, packed, _, _ in _packed(units, values, alone, scheme) if first else ():
                begin = 0
                for end, earliest in np.frombuffer(first.get(xxhash.xxh3_128_digest(packed), b""), np.int64).reshape(-1, 2).tolist():
                    if earliest < doc:
                        change[start + begin] += 1
                        change[start + (end + scheme.window - 1 if end else len(scheme.units(packed)))] -= 1
                    begin = end
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
            bounds = [0, *edges, len(units)]
            parts = [units[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)]
            rows.append((doc, scheme.restore(parts), len(units), int(gone.sum()), len(edges) // 2))
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)],
                                    [key, "kept", "n_units", "n_removed", "n_spans"]).append_column("carried", texts["_carried"])

    answers = (dealt.groupBy("_group").applyInArrow(hashes, "_bucket int, _group int, _hashes binary, _counts binary")
               .groupBy("_bucket").applyInArrow(shared, "_group int, _hashes binary, _frequent binary"))
    verdicts = (dealt.groupBy("_group").cogroup(answers.groupBy("_group"))
                .applyInArrow(pack, "_bucket int, _group int, _packed binary, _sizes binary, _minimiser binary, _alone binary, _least binary, _most binary")
                .groupBy("_bucket")
                .applyInArrow(decide, "_group int, _minimiser binary, _alone binary, _digest binary, _sizes binary, _first binary"))
    return (dealt.groupBy("_group").cogroup(verdicts.groupBy("_group"))
            .applyInArrow(remove, StructType.fromDDL(f"`{key}` long, kept binary, n_units long, n_removed long, n_spans long")
                          .add("carried", dealt.schema["_carried"].dataType)))
