"""Byte-level BPE over padded matrices: encode texts to token ids and back.

A text is cut by the split pattern, and each piece starts as one token per
byte. Pieces of similar length share a padded matrix. In each round every row
merges its leftmost pair of lowest rank, found in a hash table of token pairs,
so each unfinished row gets one column shorter and the matrix is compacted;
rows without a pair left are finished.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.columns import read_table

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
NO_PAIR = np.iinfo(np.int32).max
_REMEMBERED = 600_000
#: Cells of a matrix, at most, unless one row is longer.
_CELLS = 1 << 20


class PairTable:
    """Open-addressing hash table from two adjacent tokens to the token they merge into."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
        self.merged = np.full(1 << bits, NO_PAIR, np.int32)
        slot, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.merged[slot[rest]] == NO_PAIR]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.merged[slot[placed]] = keys[placed], merged[placed]
            rest = np.setdiff1d(rest, placed, assume_unique=True)
            slot[rest] = (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or NO_PAIR. Padding (-1) never merges."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.merged[slot], NO_PAIR)
        rest = np.flatnonzero((self.keys[slot] != keys) & (self.merged[slot] != NO_PAIR))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & self.mask
            at = slot[rest]
            hit = self.keys[at] == keys[rest]
            found[rest[hit]] = self.merged[at[hit]]
            rest = rest[~hit & (self.merged[at] != NO_PAIR)]
        return found


class ByteTokenizer:
    """Encoder and decoder for a vocabulary of ranked byte strings (lines of base64 token and rank)."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable({
            (ranks[token[:k]], ranks[token[k:]]): rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        })
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # piece -> token ids as 32-bit integers

    def _merge(self, pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """(place in ``pieces``, token ids as 32-bit integers) of pieces of similar length."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        tokens = np.full((len(pieces), width), -1, np.int32)
        tokens[np.arange(width) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        place = np.arange(len(pieces))
        ranks = self.pairs(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), width - 1)
        while len(place):
            row = np.arange(len(place))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(place), np.int64)
            lowest = ranks[row, at] if ranks.shape[1] else np.full(len(place), NO_PAIR)
            done = lowest == NO_PAIR
            if done.any():
                ended = tokens[done]
                size, raw = 4 * ended.shape[1], ended.tobytes()
                for i, (row, count) in enumerate(zip(place[done].tolist(), (ended >= 0).sum(1).tolist(), strict=True)):
                    yield row, raw[i * size : i * size + 4 * count]
                tokens, ranks, place, at, lowest = (x[~done] for x in (tokens, ranks, place, at, lowest))
                row = np.arange(len(place))
                if not len(place):
                    return
            tokens[row, at] = lowest
            tokens, ranks = _without(tokens, at + 1), _without(ranks, at)
            for left in (at - 1, at):  # only the pairs on both sides of the merged token have changed
                near = (left >= 0) & (left < ranks.shape[1])
                r, c = row[near], left[near]
                ranks[r, c] = self.pairs(tokens[r, c], tokens[r, c + 1])

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, bucketed by length, and remember them."""
        ordered = sorted(((piece.encode(), piece) for piece in pieces), key=lambda p: len(p[0]))
        start = 0
        while start < len(ordered):
            shortest = len(ordered[start][0])
            end = start + 1
            while end < len(ordered) and (longest := len(ordered[end][0])) <= 1.25 * shortest + 2 and longest * (end - start) < _CELLS:
                end += 1
            for i, ids in self._merge([raw for raw, _ in ordered[start:end]]):
                self.known[ordered[start + i][1]] = ids
            start = end

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a missing or empty one."""
        start = 0
        while start < len(texts):
            # texts are cut together, so that the matrices of new pieces are well filled
            cut, size = [], 0
            while start < len(texts) and size < _CELLS:
                cut.append(self.split(texts[start] or ""))
                size += len(texts[start] or "")
                start += 1
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            new = set(chain.from_iterable(cut)).difference(self.known)
            if new:
                self._learn(new)
            for pieces in cut:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix without one column in each row."""
    if len(matrix) == 1:
        return np.delete(matrix, column[0], 1)
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), -1)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default the one in the folder TOKENIZER_DIR names. Under a megabyte."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the added column ``token_ids``."""
    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = ByteTokenizer(vocabulary)
        for batch in texts:
            yield pd.Series(list(tokenizer.encode(list(batch))), dtype=object)

    return docs.withColumn("token_ids", encode(docs["text"]))


def encoding_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded and its ids decoded again."""
    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(vocabulary)
        names = [str(i) for i in range(len(tokenizer.tokens))]
        for batch in texts:
            yield pd.DataFrame(
                [
                    (
                        len(ids),
                        hashlib.sha256(" ".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest(),
                        hashlib.sha256(tokenizer.decode(ids)).hexdigest(),
                    )
                    for ids in tokenizer.encode(list(batch))
                ],
                columns=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", digest("text").alias("digests")).select("doc_id", "digests.*")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text they decode to."""
    return encoding_digests(read_table(spark, folder, "documents"), read_vocabulary())
