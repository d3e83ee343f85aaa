"""Byte-level BPE with the ``tokenizers`` library, word by word.

The vocabulary's split pattern always starts a new piece at a space that
follows a non-space character, so the token ids of a text are those of its
words one after the other. Each different word is encoded by the library once
and remembered, which takes a quarter of the time of encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
_REMEMBERED = 600_000
#: New words that the library encodes as one text.
_TOGETHER = 500
_CHARACTERS = 1 << 22


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one TOKENIZER_DIR names. These are a few megabytes at most."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_bytes(definition: bytes) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id.

    Such a vocabulary writes printable Latin-1 characters as themselves and the
    other bytes, in order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    of_character = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    parsed = json.loads(definition)
    found = {i: bytes(of_character[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
    found |= {token["id"]: token["content"].encode() for token in parsed["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


class _Numbers(dict):
    """Numbers words in the order they come up. The first word of a text is a tuple, as no space precedes it."""

    def __missing__(self, word: str | tuple[str]) -> int:
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Token ids of texts; special tokens are ordinary text."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition.decode())
        self.library.encode_special_tokens = True
        self.tokens = token_bytes(definition)
        self.opens = np.array([token[:1] == b" " for token in self.tokens])
        self.split, self.odd = re.compile(r"(?<!\s) ").split, re.compile(r"\s ").search
        self.words = _Numbers()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # of all numbered words, one after the other

    def _forget(self) -> None:
        """Keep half of the words, those that came up first: frequent words come up early."""
        kept = _REMEMBERED // 2
        self.words = _Numbers(islice(self.words.items(), kept))
        self.starts = self.starts[: kept + 1]
        self.ids = self.ids[: self.starts[-1]].copy()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.library.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, words: list[str | tuple[str]]) -> None:
        """Add the ids of words numbered since the last time."""
        # joined by spaces, each word begins at a token that opens with one; a word that
        # holds a space, or ends in white space, could run into the next one
        plain = np.array([type(word) is str and word != "" and " " not in word and not word[-1].isspace() for word in words], bool)
        own = [word for word, joins in zip(words, plain.tolist(), strict=True) if joins]
        joined = np.concatenate([np.zeros(0, np.uint32), *self._encode([" " + " ".join(own[i : i + _TOGETHER]) for i in range(0, len(own), _TOGETHER)])])
        alone = self._encode([word[0] if type(word) is tuple else " " + word for word, joins in zip(words, plain.tolist(), strict=True) if not joins])
        sizes = np.empty(len(words), np.int64)
        sizes[plain] = np.diff(np.append(np.flatnonzero(self.opens[joined]), len(joined)))
        sizes[~plain] = [len(ids) for ids in alone]
        ids = np.empty(sizes.sum(), np.uint32)
        from_joined = np.repeat(plain, sizes)
        ids[from_joined], ids[~from_joined] = joined, np.concatenate([np.zeros(0, np.uint32), *alone])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a missing or empty one."""
        start = 0
        while start < len(texts):
            cut, size = [], 0
            while start < len(texts) and size < _CHARACTERS:
                text = texts[start] or ""
                words = self.split(text) if self.odd(text) else text.split(" ")
                words[0] = (words[0],)
                cut.append(words)
                size += len(text)
                start += 1
            if len(self.words) > _REMEMBERED:
                self._forget()
            known, count = len(self.words), [len(words) for words in cut]
            number = np.fromiter(map(self.words.__getitem__, chain.from_iterable(cut)), np.int64, sum(count))
            self._learn(list(islice(self.words, known, None)))
            first, sizes = self.starts[number], self.starts[number + 1] - self.starts[number]
            ends = np.cumsum(sizes)
            ids = self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
            yield from np.split(ids, ends[np.cumsum(count)[:-1] - 1])


@lru_cache(maxsize=1)
def shared_tokenizer(definition: bytes) -> WordTokenizer:
    """The tokenizer of this process, which remembers words from one task to the next."""
    return WordTokenizer(definition)
