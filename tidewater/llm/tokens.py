"""Token ids of whole texts, by a public tokenizer definition."""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidewater.llm.common import kept

_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}  # byte-level vocabularies write these bytes as they are
_OTHERS = sorted({*range(256)} - _PRINTED)
_WRITTEN = "".join(chr(byte if byte in _PRINTED else 256 + _OTHERS.index(byte)) for byte in range(256))
_BLANK = _WRITTEN[32]


def read_definition(path: str) -> str:
    """The tokenizer file's JSON text, which travels to the tasks inside their code."""
    return Path(path).read_text(encoding="utf-8")


def _letters(word: str) -> bool:
    """True for Latin letters only, on which all versions of Unicode agree."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class Encoder(dict):
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Byte-level BPE never joins a single blank to the word before it, so a text
    may be cut in front of such blanks and its parts encoded apart.  Words
    recur, and looking their ids up is many times faster than encoding them
    again.  The entries are the ids of words that follow a blank.  Where the
    tokenizer leaves words of letters whole, they go to the vocabulary's
    merges directly, and are known apart from the marks and line breaks beside
    them.  A text with longer runs of blanks is encoded in one piece.
    """

    def __init__(self, definition: str, end_id: int, known_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end_id], "<u4").tobytes()
        self.known_words = known_words
        self.older: dict[str, bytes | None] = {}  # known words that have not recurred of late
        self.begins: dict[str, bytes] = {}  # ids of words at the begin of a text or line
        self.marks = {"": b""}
        self.merge = self.tokenizer.model.tokenize
        split, added = self.tokenizer.pre_tokenizer, [t.content.strip(" ") for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters_stay_whole = (isinstance(split, ByteLevel) and split.use_regex and self.tokenizer.normalizer is None
                                   and not any(not t or t.isalpha() for t in added))

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _merged(self, letters: str, blank: str) -> bytes:
        """Ids of a word of letters, from the vocabulary's merges."""
        written = letters if letters.isascii() else charmap_decode(letters.encode(), "strict", _WRITTEN)[0]
        return array("I", [token.id for token in self.merge(blank + written)]).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        """Ids of a new word; None beside further white space, where no cut is safe."""
        if self.letters_stay_whole:
            letters = word.rstrip(punctuation)
            if letters != word and _letters(letters):
                run = word[len(letters):]
                return self[letters] + (self.marks.get(run) or self._marks(run))
        if word in self.older:
            ids = self[word] = self.older.pop(word)
            return ids
        if self.letters_stay_whole:
            if _letters(word):
                ids = self[word] = self._merged(word, _BLANK)
                return ids
            before, line, last = word.rpartition("\n")
            letters = last.rstrip(punctuation)
            if before and not before[0].isspace() and not before[-1].isspace() and _letters(letters):  # the line break stands alone
                if letters not in self.begins:
                    self.begins[letters] = self._merged(letters, "")
                return self[before] + self._marks(line) + self.begins[letters] + self._marks(last[len(letters):])
        ids = self[word] = None if not word or word[0].isspace() or word[-1].isspace() else self._encode([" " + word])[0]
        return ids

    def _marks(self, run: str) -> bytes:
        """Ids of a run of marks, which the tokenizer splits off from letters."""
        if run not in self.marks:
            if len(self.marks) > 10_000:
                self.marks.clear()
            self.marks[run] = self._encode([run])[0]
        return self.marks[run]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text and the end id, as little-endian unsigned 32-bit integers; null counts as empty.

        Each distinct word of the texts is looked up once, so a thousand texts at a time are better than a few.
        """
        if len(self) > self.known_words // 2:
            self.older = dict(self)
            self.clear()
        if len(self.begins) > self.known_words // 10:
            self.begins.clear()
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        parts = pc.split_pattern(texts, " ")
        coded, begin = parts.flatten().dictionary_encode(), parts.offsets.to_numpy()[:-1]
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = coded.indices.to_numpy().copy()
        firsts = [words[i] for i in place[begin].tolist()]
        place[begin] = np.arange(len(firsts)) + len(words)
        new = list({first for first in firsts if first not in self.begins})
        self.begins.update(zip(new, self._encode(new), strict=True))
        alone = np.diff(parts.offsets.to_numpy()) == 1
        heads = [self.begins[first] if one or not first[-1:].isspace() else None for first, one in zip(firsts, alone.tolist(), strict=True)]
        ids = pa.array([*map(self.__getitem__, words), *heads], pa.large_binary())
        joined = pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids.take(pa.array(place))), pa.scalar(b"", ids.type)).to_pylist()
        return [(self._encode([texts[i].as_py()])[0] if found is None else found) + self.end for i, found in enumerate(joined)]


def encoder(definition: str, end_id: int) -> Encoder:
    """The worker process's encoder for this tokenizer."""
    return kept((definition, end_id), lambda: Encoder(definition, end_id))
