"""Finding benchmark items in a corpus, verbatim or paraphrased, by latent semantic retrieval.

Passages are overlapping windows of words, weighted by TF-IDF over the words
that the benchmark uses.  A randomised singular value decomposition of all the
corpus's passages, computed in distributed passes, gives a small latent space
in which passages and items, long ones in parts of a passage's length, are
compared by cosine.  Passages that share a few
words in a row with an item are compared whatever their words weigh; they take
no part in the weights and the latent space, or an item with many copies would
make its own words common.  The longest common subsequence of words confirms a
hit, for paraphrases together with the item's answer or, without one, its rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import kept, summed, written

_MARKS = b".,;:!?\"'()[]{}*_"
_WORDS = 1 << 15  # words of one or several texts that are worked on together
_ODD = np.random.default_rng(11).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class Settings(NamedTuple):
    """Parameters of the search; shares are of an item's words."""

    rank: int = 96
    half_window: int = 16  # words; a passage is two neighbouring halves
    common_word: int = 50  # a word in more than one of so many half passages weighs nothing
    in_a_row: int = 5  # words; any copy of 90% of an item has so many in a row (or all, if the item is shorter)
    cosine: float = 0.3
    shared: float = 0.3  # words with weight that a passage must have in common with a part of the item before texts are compared
    verbatim: float = 0.9  # longest common subsequence that needs no other evidence
    paraphrase: float = 0.6  # longest common subsequence that needs other evidence too
    answer_found: float = 0.8
    weight_found: float = 0.5  # of the weight of all words, for an item that has no answer of its own
    items_at_once: int = 5000


class Terms(dict):
    """Word -> term number, -1 for words outside the benchmark; case and punctuation at the edges don't count."""

    def __init__(self, terms: tuple[bytes, ...]):
        super().__init__()
        self.terms = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = self.terms.get(plain(word), -1)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def plain(word: bytes) -> bytes:
    return word.strip(_MARKS).lower() or word


def halves(terms: np.ndarray, part: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the table's rows over each part (ascending numbers beside the terms): the sums and where each begins.

    The rows are gathered some at a time, as those of a long text would fill the memory.
    """
    new = np.concatenate([[True], part[1:] != part[:-1]])[: len(part)]
    first, number = np.flatnonzero(new), np.cumsum(new) - 1
    sums = np.zeros((len(first), table.shape[1]), table.dtype)
    for at in range(0, len(terms), _WORDS):
        some = number[at: at + _WORDS]
        begin = np.flatnonzero(np.append(True, some[1:] != some[:-1]))
        sums[some[begin]] += np.add.reduceat(table[terms[at: at + _WORDS]], begin, axis=0)
    return sums, first


class Holders:
    """An inverted index from each term to the item parts that hold it."""

    def __init__(self, parts: list[np.ndarray], telling: np.ndarray):
        distinct = [np.unique(p[telling[p]]) for p in parts]
        self.sizes = np.array([len(d) for d in distinct], np.int64)
        terms, holders = np.concatenate(distinct), np.repeat(np.arange(len(parts)), self.sizes)
        order = np.argsort(terms, kind="stable")
        self.holders = holders[order]
        self.count = np.bincount(terms, minlength=len(telling))
        self.begin = np.cumsum(self.count) - self.count

    def shared(self, term: np.ndarray, place: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many words each passage shares with an item part: passages, parts and numbers, for all pairs that share any.

        ``place`` is the half passage of each term.  A half also belongs to the
        passage that begins with the half ``before`` it; -1 if there is none.
        """
        count = self.count[term]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        holder, half = self.holders[np.repeat(self.begin[term], count) + nth], np.repeat(place, count)
        also = before[half] >= 0
        pairs = np.concatenate([half, before[half][also]]) * len(self.sizes) + np.concatenate([holder, holder[also]])
        pairs, number = np.unique(pairs, return_counts=True)
        return pairs // len(self.sizes), pairs % len(self.sizes), number


def pieces(texts: list[np.ndarray], size: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """All texts in groups of about ``_WORDS`` words: text, number of its first half passage, words.

    Long texts are cut between halves.  A piece also has the half after its
    end, so that the passage across the cut is whole.
    """
    group, words, step = [], 0, _WORDS // size * size
    for t, text in enumerate(texts):
        for at in range(0, max(len(text), 1), step):
            group.append((t, at // size, text[at: at + step + size]))
            words += len(group[-1][2])
            if words >= _WORDS:
                yield group
                group, words = [], 0
    if group:
        yield group


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, bit-parallel over ``left``; negative numbers match nothing."""
    places: dict[int, int] = {}
    for i, term in enumerate(left.tolist()):
        if term >= 0:
            places[term] = places.get(term, 0) | 1 << i
    full = row = (1 << len(left)) - 1
    for term in right.tolist():
        match = row & places.get(term, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(left) - row.bit_count()


def in_a_row(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether all of ``left`` occurs in ``right`` without a gap."""
    return len(left) <= len(right) and bool((np.lib.stride_tricks.sliding_window_view(right, len(left)) == left).all(1).any())


def weighty(found: list[np.ndarray], counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all texts that carry weight, and the number of the half passage that each stands in."""
    terms = np.concatenate([*found, np.empty(0, np.int32)])
    length = np.array([len(f) for f in found], np.int64)
    begin = np.cumsum(length // size + 1) - length // size - 1
    at = np.flatnonzero(counts[terms])
    text = np.searchsorted(np.cumsum(length), at, side="right")
    return terms[at], begin[text] + (at - (np.cumsum(length) - length)[text]) // size


class Sequences:
    """The items' sequences of ``longest`` words, or whole items if they are shorter, by their hashes."""

    def __init__(self, words: list[np.ndarray], longest: int):
        sizes = [min(longest, len(w)) for w in words]
        self.lengths = sorted(set(sizes) - {0})
        hashes = [np.unique(self._hash(w, np.arange(len(w) - n + 1), n)) for w, n in zip(words, sizes, strict=True)]
        every, items = np.concatenate(hashes), np.repeat(np.arange(len(words)), [len(h) for h in hashes])
        order = np.argsort(every, kind="stable")
        self.items = items[order]
        self.known, self.begin = np.unique(every[order], return_index=True)
        self.count = np.diff(np.append(self.begin, len(every)))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True

    @staticmethod
    def _hash(terms: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        total = np.full(len(at), length, np.uint64) * _ODD[-1]
        for k in range(length):
            total += (terms[at + k].astype(np.uint64) + np.uint64(1)) * _ODD[k]
        return total

    def places(self, found: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: where a known sequence begins in the joined texts, and its number."""
        terms, ends = np.concatenate([*found, np.empty(0, np.int32)]), np.cumsum([len(f) for f in found])
        for length in self.lengths:
            whole = terms >= 0
            for k in range(1, length):
                whole[:-k] &= terms[k:] >= 0
                whole[ends[ends >= k] - k] = False  # would run into the next text
            at = np.flatnonzero(whole)
            hashes = self._hash(terms, at, length)
            likely = self.maybe[hashes >> np.uint64(44)]
            at, hashes = at[likely], hashes[likely]
            number = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            same = self.known[number] == hashes
            yield length, at[same], number[same]

    def without(self, found: list[np.ndarray]) -> list[np.ndarray]:
        """The texts with -1 for all words of known sequences."""
        terms = np.concatenate([*found, np.empty(0, np.int32)])
        for length, at, _ in self.places(found):
            for k in range(length):
                terms[at + k] = -1
        return np.split(terms, np.cumsum([len(f) for f in found])[:-1])

    def pairs(self, found: list[np.ndarray], size: int) -> list[tuple[int, int, int]]:
        """Text, half passage of ``size`` words in it, and item, wherever they share a sequence."""
        begin = np.cumsum([0, *(len(f) for f in found)])
        pairs = [np.empty((0, 3), np.int64)]
        for _, at, number in self.places(found):
            count = self.count[number]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text = np.searchsorted(begin, at, side="right") - 1
            pairs.append(np.column_stack([np.repeat(text, count), np.repeat((at - begin[text]) // size, count),
                                          self.items[np.repeat(self.begin[number], count) + nth]]))
        return [tuple(x) for x in np.unique(np.concatenate(pairs), axis=0).tolist()]


def number_words(docs: DataFrame, terms: tuple[bytes, ...]) -> DataFrame:
    """``doc`` and ``terms`` (numbers of all its words as binary 32-bit integers) from ``doc`` and ``text``."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(terms, lambda: Terms(terms))
        for batch in batches:
            found = pa.array([known.of(text).tobytes() for text in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc", "terms"])

    return docs.mapInArrow(look_up, "doc long, terms binary")


def _numbers(texts: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int32) for x in texts]


def latent_space(numbered: DataFrame, terms: int, sequences: Sequences, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The terms' weights, and terms x rank: TF-IDF weights times the right singular vectors, each scaled to unit variance over the passages.

    Common words have no weight and zero rows.  One pass sketches the passages' matrix; its
    Nystrom approximation gives the singular vectors.
    """
    size, every = settings.half_window, np.append(np.ones(terms, bool), False)

    def count(total: np.ndarray, texts: list[bytes]) -> None:
        found = _numbers(texts)
        term, part = weighty(sequences.without(found), every, size)
        pairs = np.unique(part * terms + term)
        total[:, 0] += np.bincount(pairs % terms, minlength=terms)
        total[0, 1] += sum(len(f) // size + 1 for f in found)

    counted = summed(numbered.select("terms"), terms, 2, count)
    passages = max(1.0, counted[:, 1].sum())
    weight = np.log((1 + passages) / (1 + counted[:, 0]))
    weight = np.where(weight > np.log(settings.common_word), weight, 0).astype(np.float32)
    telling = np.append(weight > 0, False)

    def times_itself(basis: np.ndarray) -> np.ndarray:
        """(passages' matrix)' x (passages' matrix) x basis, in one pass."""
        table = (weight[:, None] * basis).astype(np.float32)

        def add(total: np.ndarray, texts: list[bytes]) -> None:
            term, part = weighty(sequences.without(_numbers(texts)), telling, size)
            sums, first = halves(term, part, table)
            of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(part))))
            order = np.argsort(term, kind="stable")
            back, begin = halves(of[order], term[order], sums)
            total[term[order][begin]] += back

        return weight[:, None] * summed(numbered.select("terms"), terms, basis.shape[1], add)

    width = min(terms, settings.rank + 8)
    start = np.linalg.qr(np.random.default_rng(7).standard_normal((terms, width)))[0]
    sketch = times_itself(start) + 1e-6 * start
    inner = start.T @ sketch
    root = np.linalg.cholesky((inner + inner.T) / 2 + 1e-9 * np.trace(inner) * np.eye(width))
    basis, values, _ = np.linalg.svd(np.linalg.solve(root, sketch.T).T, full_matrices=False)
    top = values[: settings.rank] > 1e-4 * values[0]
    return weight, (weight[:, None] * basis[:, : settings.rank][:, top] / values[: settings.rank][top]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def find_items(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings(), key: str = "doc_id",
               item: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it: ``key``, ``item``, ``word``, ``cosine``, ``common``, ``answer``.

    ``word`` is where the matching passage begins, ``common`` the share of the
    item's words in the longest common subsequence, ``answer`` that of its
    answer (column ``answer`` of the benchmark) or, if it has none, the share of
    its words by weight that are found, wherever in the item they stand.  An item of nothing but common words must occur whole, all
    words in a row, to be told from ordinary text.  Items are searched ``items_at_once`` at a time; null or
    empty texts match nothing, and an empty benchmark gives no rows.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(text).cast("binary").alias("text"),
                             answer.cast("binary").alias("answer")).where(F.octet_length("text") > 0)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    schema = f"`{key}` long, `{item}` long, word long, cosine double, common double, answer double"
    found = docs.sparkSession.createDataFrame([], schema)
    block: list = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == settings.items_at_once:
            found, block = found.union(_find_block(texts, block, settings, schema)), []
    return found.union(_find_block(texts, block, settings, schema)) if block else found


def _find_block(texts: DataFrame, block: list, settings: Settings, schema: str) -> DataFrame:
    terms = tuple(sorted({plain(w) for r in block for w in bytes(r["text"]).split() + bytes(r["answer"] or b"").split()}))
    numbered = written(number_words(texts, terms), "benchmark-words")
    own, size = Terms(terms), settings.half_window
    ids = np.array([r["item"] for r in block], np.int64)
    words = [own.of(bytes(r["text"])) for r in block]
    sequences = Sequences(words, settings.in_a_row)
    weight, space = latent_space(numbered, len(terms), sequences, settings)
    answers = [own.of(bytes(r["answer"] or b"")) for r in block]
    telling = np.append(space.any(1), False)
    parts = [(i, p) for i, w in enumerate(words) for p in np.array_split(w, max(1, -(-len(w) // (2 * size))))]
    item_of = np.array([i for i, _ in parts])
    wanted = _unit(np.stack([space[p].sum(0) for _, p in parts]))
    holders = Holders([p for _, p in parts], telling)
    least = np.maximum(1, np.ceil(settings.shared * holders.sizes))

    def similar(group: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
        """Text, half passage and item of all passages near an item.  Only pairs that share enough words are compared by cosine."""
        term, part = weighty([words_ for _, _, words_ in group], telling, size)
        if not len(term):
            return
        sums, first = halves(term, part, space)
        half = part[first]
        ends = np.cumsum([len(words_) // size + 1 for _, _, words_ in group])
        of = np.searchsorted(ends, half, side="right")
        follows = np.append(False, (half[1:] == half[:-1] + 1) & (of[1:] == of[:-1]))
        at, column, number = holders.shared(term, np.repeat(np.arange(len(half)), np.diff(np.append(first, len(part)))),
                                            np.where(follows, np.arange(len(half)) - 1, -1))
        enough = number >= least[column]
        at, column = at[enough], column[enough]
        sums[:-1] += np.where(follows[1:, None], sums[1:], 0)
        cosines = np.einsum("ij,ij->i", _unit(sums[at]), wanted[column])
        begins = ends - [len(words_) // size + 1 for _, _, words_ in group]
        for row, i in zip(at[cosines >= settings.cosine].tolist(), item_of[column[cosines >= settings.cosine]].tolist(), strict=True):
            t, begin, _ = group[of[row]]
            place = int(half[row] - begins[of[row]])
            if place < _WORDS // size:  # the half after the cut begins the next piece
                yield t, begin + place, i

    def cosine_of(found: np.ndarray, at: int, i: int) -> float:
        passage = found[at * size: (at + 2) * size]
        return float((wanted[item_of == i] @ _unit(space[passage[passage >= 0]].sum(0)[None])[0]).max())

    def confirmed(doc: int, found: np.ndarray, windows: list[tuple[int, int]]) -> Iterator[tuple]:
        """The best place of each item that the exact checks confirm."""
        best: dict[int, tuple] = {}
        for at, i in windows:
            first = max(0, at * size - len(words[i]))
            region = found[first: (at + 2) * size + len(words[i])]
            if telling[words[i]].any():
                common = common_subsequence(words[i], region) / len(words[i])
            else:
                common = float(in_a_row(words[i], region))
            if common >= settings.paraphrase and (i not in best or best[i][4] < common):
                if len(answers[i]):
                    answer, enough = common_subsequence(answers[i], region) / len(answers[i]), settings.answer_found
                else:
                    weights = weight[words[i]]
                    answer, enough = float(weights[np.isin(words[i], region)].sum() / max(weights.sum(), 1e-9)), settings.weight_found
                if common >= settings.verbatim or answer >= enough:
                    best[i] = (doc, int(ids[i]), first, cosine_of(found, at, i), common, answer)
        yield from best.values()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, texts_, rows = batch.column(0).to_pylist(), _numbers(batch.column(1).to_pylist()), []
            hits: dict[int, dict] = {}
            for group in pieces(texts_, size):
                near = [(group[p][0], group[p][1] + at, i) for p, at, i in sequences.pairs([words_ for _, _, words_ in group], size)]
                for t, at, i in [*near, *similar(group)]:
                    hits.setdefault(t, {})[at, i] = None
            for t, places in hits.items():
                rows += confirmed(docs_[t], texts_[t], list(places))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)],
                                             [f.split(" ")[0].strip("`") for f in schema.split(", ")])

    return numbered.mapInArrow(search, schema)
