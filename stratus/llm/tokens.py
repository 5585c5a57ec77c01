"""Token ids of texts from a byte-level BPE tokenizer file.

Byte-level tokenizers cut a text into words, each with the space before it,
and merge bytes within words only. So a text's ids are those of its words in
order, and a task encodes each word that it meets only once.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np

CACHED_WORDS = 450_000
CHUNK_CHARS = 2_000_000
#: Before a space that follows a word, wherever white space runs on.
_CUT = re.compile(r"(?<=\S)(?= )")
#: A space or line break behind white space.
_RUNS = re.compile(r"[ \n](?<=\s[ \n])")
#: Signs that make up a token run of their own behind a letter or digit.
_SIGNS = ".,!?;:$%&*#"
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
#: How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on.
_BYTE_SIGNS = "".join(chr(b if b in _PRINTABLE else 0x100 + _OTHERS.index(b)) for b in range(256))
#: Letters, which are merged as one run with the space before them, and signs, which are the next. A line break is a run of its own.
_PLAIN = re.compile(r"\n?[A-Za-zÀ-ÖØ-öø-ÿ]+[.,!?;:$%&*#]*")


def cut(text: str) -> list[str]:
    """The words of a text as cache keys.

    A word that follows a single space is its own key, without the space; one
    that follows a single line break is a key with it. Any other stretch of text
    is marked by a space in front.
    """
    if _RUNS.search(text) or text[:1] == " ":
        return [" " + part for part in _CUT.split(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] = " " + words[0]
    return words


def _text_of(key: str) -> str:
    return key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key


class WordTokens:
    """Encodes texts with one tokenizer and keeps the ids of the words that it has met."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
        #: Whether each word was met again after the chunk that brought it.
        self.again = np.zeros(0, bool)

    def _forget_single(self) -> None:
        """Forget the words that were met in one chunk only, or all if the others fill half the space."""
        kept = np.flatnonzero(self.again)
        keys, (ids, sizes) = list(self.index), self._gather(kept)
        self._forget()
        if len(kept) <= CACHED_WORDS // 2:
            self._add([keys[i] for i in kept.tolist()], ids, sizes)

    def _merge(self, words: list[str], gap: str) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for plain words behind ``gap``, a space or line break; they go to the merges without being cut up first."""
        if not words:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        merge, signs = self.tokenizer.model.tokenize, {"": []}
        ids, sizes = array("I"), array("q")
        stems = [word.rstrip(_SIGNS) for word in words]
        space, before = (" ", []) if gap == " " else ("", [t.id for t in merge(_BYTE_SIGNS[ord(gap)])])
        pieces = charmap_decode((space + f"\n{space}".join(stems)).encode(), "strict", _BYTE_SIGNS)[0].split(_BYTE_SIGNS[ord("\n")])
        for word, stem, piece in zip(words, stems, pieces):
            found = before + [t.id for t in merge(piece)]
            if len(stem) < len(word):
                rest = word[len(stem) :]
                if rest not in signs:
                    signs[rest] = [t.id for t in merge(rest)]
                found += signs[rest]
            ids.extend(found)
            sizes.append(len(found))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts one after another, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _add(self, keys: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.index.update(zip(keys, range(len(self.index), len(self.index) + len(keys))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.again = np.concatenate([self.again, np.zeros(len(keys), bool)])

    def _gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and how many each has."""
        starts, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
        return self.ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes

    def _learn(self, fresh: set[str]) -> None:
        """Encode words that are not known yet."""
        plain, lines, others = [], [], []
        for word in fresh:
            (others if not _PLAIN.fullmatch(word) else lines if word[0] == "\n" else plain).append(word)
        self._add(plain, *self._merge(plain, " "))
        self._add(lines, *self._merge([word[1:] for word in lines], "\n"))
        self._add(others, *self._encode(list(map(_text_of, others))))

    def _find(self, words: list[str]) -> np.ndarray:
        """The indexes of all words; those that are not known are learnt."""
        found = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        fresh = {words[i] for i in missing.tolist()}
        self.again[found[found >= 0]] = True
        if len(self.index) + len(fresh) > CACHED_WORDS:
            self._forget_single()
            self._learn({w for w in set(words) if w not in self.index})
            return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        self._learn(fresh)
        found[missing] = np.fromiter((self.index[words[i]] for i in missing.tolist()), np.int64, len(missing))
        return found

    def _chunks(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For texts taken some at a time: the indexes of all their words, and the number of words in each."""
        start = 0
        while start < len(texts):
            end, chars = start + 1, len(texts[start])
            while end < len(texts) and chars + len(texts[end]) <= CHUNK_CHARS:
                chars += len(texts[end])
                end += 1
            words = [cut(t) for t in texts[start:end]]
            yield self._find(list(chain.from_iterable(words))), np.array([len(x) for x in words])
            start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        made = []
        for words, counts in self._chunks(texts):
            ids, sizes = self._gather(words)
            made += np.split(ids, np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)[:-1]])
        return made

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        made = [np.empty(0, np.int64)]
        for words, counts in self._chunks(texts):
            ends = np.concatenate([[0], np.cumsum(self.ends[words + 1] - self.ends[words])])
            made.append(np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))
        return np.concatenate(made)


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The encoder of this Python process for a tokenizer file, kept from task to task."""
    return WordTokens(tokenizer_file)
