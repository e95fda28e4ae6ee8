"""Language identification by cross-parsing entropy.

A suffix automaton holds every substring of a language's labelled text.  A
text is cut into the fewest phrases that the automaton knows, each as long as
possible; the language that needs the fewest phrases, normalised by the length
of its labelled text, wins.  Phrases end with their word, so the phrases of a
word are counted once and then looked up.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import give_back, kept, send_small_batches

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_LANE = 48  # bits of a packed phrase total for each language


def automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the suffix automaton of ``text``; state 0 is the start."""
    edges, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and char not in edges[state]:
            edges[state][char] = new
            state = link[state]
        if state >= 0:
            target = edges[state][char]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and edges[state].get(char) == target:
                    edges[state][char] = copy
                    state = link[state]
        last = new
    return edges


def phrases(edges: list[dict[str, int]], text: str) -> int:
    """Phrases in the greedy parse of ``text``; a letter never seen is a phrase of its own."""
    count = state = 0
    for char in text:
        state = edges[state].get(char, 0) if state else 0
        if not state:
            count += 1
            state = edges[0].get(char, 0)
    return count


class Languages(dict):
    """Word -> phrase counts of all languages, packed into one integer so that whole texts are plain sums."""

    def __init__(self, samples: tuple[tuple[str, str], ...], known_words: int = 300_000):
        super().__init__()
        self.names = [name for name, _ in samples]
        self.weights = [math.log2(len(text) + 2) for _, text in samples]
        self.automata = [automaton(text) for _, text in samples]
        self.known_words = known_words

    def __missing__(self, word: str) -> int:
        padded = f" {word} "
        packed = sum(phrases(a, padded) << (_LANE * i) for i, a in enumerate(self.automata))
        if len(self) >= self.known_words:
            self.clear()
        self[word] = packed
        return packed

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language and its lead over the second best, from 0 (tied) towards 1."""
        words = _LETTERS.findall((text or "").lower())
        if not self.names or not any(char.isalpha() for word in words for char in word):  # number signs such as ½ are no letters
            return UNKNOWN, 0.0
        total = sum(map(self.__getitem__, words))
        lane = (1 << _LANE) - 1
        costs = sorted((((total >> (_LANE * i)) & lane) * w, name)
                       for i, (name, w) in enumerate(zip(self.names, self.weights, strict=True)))
        if len(costs) == 1:
            return costs[0][1], 1.0
        return costs[0][1], 1.0 - costs[0][0] / costs[1][0]


def learn(labelled: DataFrame, key: str = "doc_id", documents: int = 150,
          characters: int = 300) -> tuple[tuple[str, str], ...]:
    """Labelled text per language from ``labelled`` (``key``, ``text``, ``lang``).

    The sample is bounded: of each language the ``documents`` rows with the
    smallest key hashes, and of each of them about ``characters`` characters, in
    words spread over the whole text, as many texts open with the same lines.  Rows
    without text or language teach nothing; an empty table gives no languages.
    """
    send_small_batches(labelled.sparkSession)
    order = Window.partitionBy("lang").orderBy(F.xxhash64(key), key)
    rows = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
            .select(key, "lang", F.row_number().over(order).alias("_place"))
            .where(F.col("_place") <= documents).collect())
    chosen = labelled.where(F.col(key).isin([r[key] for r in rows]) & F.col("lang").isNotNull())
    step = F.greatest(F.lit(1), F.ceil(F.length("text") / characters))
    spread = F.array_join(F.filter(F.split("text", r"\s+"), lambda word, at: at % step == 0), " ")
    samples: dict[str, dict[str, None]] = {}
    for row in sorted(chosen.select(key, "lang", F.substring(spread, 1, 2 * characters).alias("text")).collect(),
                      key=lambda r: (r["lang"], r[key], r["text"] or "")):
        samples.setdefault(row["lang"], {}).update(dict.fromkeys(_LETTERS.findall((row["text"] or "").lower())))
    return tuple((lang, f" {' '.join(words)} ") for lang, words in samples.items())  # phrases end with words, so each word counts once


def identify(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang`` and ``score`` for each whole text; ``und`` and 0 where it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        give_back()
        languages = kept(samples, lambda: Languages(samples))
        return pd.DataFrame([languages.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
