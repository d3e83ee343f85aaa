"""Align two tokenizers: which of their tokens cover the same bytes of a text.

Each text is encoded by a byte-level BPE vocabulary (A) and a sentencepiece
model (B). Two pointers per text walk over both token sequences: a step links
the two current tokens and advances the one that ends first, or both, and then
the text is cut there. All texts of a batch take each step together, as one
vector of pointers; finished ones are taken out. Long texts start at several
places at once, where tokens of both begin, so no text keeps the vector waiting.

How common a linked pair of token ids is, counted in documents of the whole
corpus, tells regular links from odd ones. The pairs of a task's documents are
numbered in the order they come up. The numbers and what they stand for go
separate ways: pairs are counted over all tasks, and each task's documents get
back the counts of exactly the pairs they hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import read_table
from assetlens.llm.word_tokenizer import VOCABULARY, WordTokenizer, vocabulary_file

PIECES = "piece_bpe_32k.model"
#: A long text starts anew about every so many tokens of A, if both tokenizers begin a token close by.
LANE = 512
_NEAR = 32
#: Characters aligned together, unless one text has more.
_CHARACTERS = 1 << 22
#: Different pairs that are numbered together, unless one batch brings more.
NUMBERED = 1 << 20


class Links(NamedTuple):
    """Places of linked tokens, and of the last tokens of each group, in the sequences A and B of a batch."""

    a: np.ndarray
    b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def lane_starts(end_a: np.ndarray, end_b: np.ndarray, begin: np.ndarray, lane: int = LANE) -> tuple[np.ndarray, np.ndarray]:
    """Places in A and B where both begin a token: ``begin`` (places in A) and about every ``lane`` tokens."""
    near = np.minimum(np.arange(lane, len(end_a), lane)[:, None] + np.arange(_NEAR), len(end_a) - 1)
    both = end_b[np.minimum(np.searchsorted(end_b, end_a[near]), len(end_b) - 1)] == end_a[near]
    found = near[np.arange(len(near)), both.argmax(1)][both.any(1)] + 1
    start_a = np.unique(np.concatenate([begin, found[found < len(end_a)]]))
    start_b = np.searchsorted(end_b, np.where(start_a > 0, end_a[start_a - 1], 0), side="right")
    return start_a, start_b


def align(end_a: np.ndarray, end_b: np.ndarray, begin: np.ndarray, lane: int = LANE) -> Links:
    """Link the tokens of A and B that share bytes.

    The texts of a batch are one sequence of bytes. ``end_a`` and ``end_b`` say
    where each token ends in it, ``begin`` which tokens of A begin a text.
    """
    if not len(end_a):
        return Links(*[np.zeros(0, np.int64)] * 4)
    a, b = lane_starts(end_a, end_b, begin, lane)
    stop = np.append(a[1:], len(end_a))
    steps = []
    while len(a):
        left, right = end_a[a], end_b[b]
        steps.append((a, b, left == right))
        a, b = a + (left <= right), b + (right <= left)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    a, b, cut = (np.concatenate(column) for column in zip(*steps, strict=True))
    return Links(a, b, np.sort(a[cut]), np.sort(b[cut]))


def group_codes(ids_a: np.ndarray, ids_b: np.ndarray, links: Links, first_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all groups in order, A before B within a group, and where each text's tokens of A stand.

    A code is twice the id, plus one for the last of its side in the group; ids of B count from ``first_b``.
    """
    def marked(ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        codes = 2 * ids.astype(np.int64)
        codes[last] += 1
        return codes

    at_a = np.arange(len(ids_a)) + np.append(0, links.cut_b + 1)[np.searchsorted(links.cut_a, np.arange(len(ids_a)))]
    at_b = np.arange(len(ids_b)) + (links.cut_a + 1)[np.searchsorted(links.cut_b, np.arange(len(ids_b)))]
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[at_a], codes[at_b] = marked(ids_a, links.cut_a), marked(ids_b, links.cut_b) + 2 * first_b
    return codes, at_a


class PairNumbers:
    """Numbers for pairs of token ids, in the order they come up, and in how many documents each occurs."""

    def __init__(self) -> None:
        self.sorted, self.number = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pairs: list[np.ndarray] = []
        self.documents = np.zeros(0, np.int64)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair; each counts as one document."""
        different, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.sorted, different)
        new = np.append(self.sorted, -1)[at] != different
        self.pairs.append(different[new])
        numbers = np.arange(len(self.number), len(self.number) + new.sum())
        self.sorted, self.number = np.insert(self.sorted, at[new], different[new]), np.insert(self.number, at[new], numbers)
        found = self.number[np.searchsorted(self.sorted, different)]
        self.documents = np.append(self.documents, np.zeros(len(numbers), np.int64))
        self.documents[found] += count
        return found[place]


class Aligner:
    """Encodes texts with both vocabularies and links their tokens."""

    def __init__(self, definition: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = WordTokenizer(definition), SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        of_byte = re.compile("<0x([0-9A-F]{2})>").fullmatch
        self.bytes_a = self.a.tokens
        self.bytes_b = [bytes.fromhex(byte[1]) if (byte := of_byte(piece)) else piece.replace("▁", " ").encode() for piece in pieces]
        self.size_a, self.size_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        names = [str(i) for i in range(len(self.bytes_a))], [str(i) for i in range(len(self.bytes_b))]
        self.written = [text for ids, end in zip(names, "|;", strict=True) for i in ids for text in (f"{i},", f"{i}{end}")]

    def __call__(self, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
        """What is known of each text by itself, and each text's different pairs with the number of their links.

        The pairs come as (text, pair, links), by text. A pair is a * (size of B) + b.
        """
        full = [" " + text if text else "" for text in texts]
        tokens_a = list(self.a.encode(full))
        tokens_b = [np.array(ids, np.int64) for ids in self.b.encode([text or "" for text in texts], num_threads=1)]
        for i, text in enumerate(full):
            sides = (tokens_a[i], self.bytes_a), (tokens_b[i], self.bytes_b)
            if any(b"".join(map(names.__getitem__, ids.tolist())) != text.encode() for ids, names in sides):
                tokens_a[i], tokens_b[i] = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        n_a, n_b = (np.array([len(ids) for ids in tokens], np.int64) for tokens in (tokens_a, tokens_b))
        a, b = (np.concatenate(tokens).astype(np.int64) for tokens in (tokens_a, tokens_b))
        text_of_a, begin = np.repeat(np.arange(len(texts)), n_a), (np.cumsum(n_a) - n_a)[n_a > 0]
        links = align(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), begin)
        text_of_link, pairs = text_of_a[links.a], len(self.bytes_b)
        codes, at_a = group_codes(a, b, links, len(self.bytes_a))
        edges = np.append(at_a[begin], len(codes)).tolist()
        digests = [""] * len(texts)
        for i, start, end in zip(np.flatnonzero(n_a).tolist(), edges, edges[1:], strict=False):
            written = "".join(map(self.written.__getitem__, codes[start:end].tolist()))
            digests[i] = hashlib.sha256(written[:-1].encode()).hexdigest()
        own = pd.DataFrame({
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of_a[links.cut_a], minlength=len(texts)),
            "n_links": np.bincount(text_of_link, minlength=len(texts)), "groups_sha256": digests,
        })
        span = len(self.bytes_a) * pairs
        keys, count = np.unique(text_of_link * span + a[links.a] * pairs + b[links.b], return_counts=True)
        return own, keys // span, keys % span, count


DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
ALIGNED = f"part bigint, documents array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')},n_pairs:bigint>>, numbers binary, times binary, pairs array<bigint>, held array<bigint>"


def align_documents(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    """Blocks of aligned documents, and rows with the pairs that their numbers stand for.

    A ``part`` is a run of documents whose pairs are numbered together. Its
    blocks have ``documents``, the ``numbers`` of their pairs and how many
    ``times`` each is linked; its last row has ``pairs``, by number, and in how
    many of the part's documents each is ``held``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        aligner, numbers = Aligner(definition, model), PairNumbers()
        part = TaskContext.get().partitionId() << 32

        def pairs_row() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "documents": None, "numbers": None, "times": None, "pairs": [np.concatenate(numbers.pairs)], "held": [numbers.documents]})

        for batch in batches:
            start, sizes = 0, batch["text"].str.len().fillna(0).cumsum().to_numpy()
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _CHARACTERS)))
                rows = batch.iloc[start:end]
                own, text, pairs, times = aligner(list(rows["text"]))
                found = numbers(pairs)
                order = np.lexsort((found, text))  # ascending numbers, as differences, pack well
                steps = np.diff(found[order], prepend=0).astype(np.int32)
                own = own.assign(doc_id=rows["doc_id"].astype("Int64").to_numpy(), n_pairs=np.bincount(text, minlength=len(rows)))
                documents = own.astype(object).where(own.notna(), None).to_dict("records")
                planes = steps.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pd.DataFrame({
                    "part": [part], "documents": [documents], "numbers": [pack(planes)], "times": [pack(times[order].astype(np.int32).tobytes())],
                    "pairs": None, "held": None,
                })
                start = end
                if len(numbers.number) > NUMBERED:
                    yield pairs_row()
                    part, numbers = part + 1, PairNumbers()
        if len(numbers.number):
            yield pairs_row()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(run, ALIGNED)


def pair_counts(aligned: DataFrame, tokens_b: int) -> DataFrame:
    """(part, number, held, best) for every pair of every part.

    ``held`` is the number of documents in the whole corpus that hold the pair;
    ``best`` says that no other pair with the same token of A is in more.
    """
    listed = aligned.filter("pairs is not null").select("part", F.posexplode(F.arrays_zip("pairs", "held")).alias("number", "pair"))
    listed = listed.select("part", "number", F.col("pair.pairs").alias("pair"), F.col("pair.held").alias("documents"))
    totals = listed.groupBy("pair").agg(F.sum("documents").alias("held")).withColumn("a", F.floor(F.col("pair") / tokens_b))
    totals = materialize(totals, "pair-totals")
    most = totals.groupBy("a").agg(F.max("held").alias("most"))
    # one row for each token of A, as many as the vocabulary has
    judged = totals.join(F.broadcast(most), "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))
    return listed.select("part", "number", "pair").join(judged, "pair").select("part", "number", "held", "best")


def compare_tokenizers(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, anything else) with its tokens, groups and links.

    ``n_best`` links have a pair that is the most common one of its A token in
    the corpus; ``count_sum`` adds up how many documents hold the pair of each
    link. Missing and empty texts, and those that a tokenizer changes, have no
    tokens: their counts are 0 and ``groups_sha256`` is ''.
    """
    aligned = materialize(align_documents(docs, definition, model), "aligned-documents")
    from sentencepiece import SentencePieceProcessor

    counts = pair_counts(aligned, SentencePieceProcessor(model_proto=model).vocab_size())

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        part, held, best = None, [], []  # of the part's pairs, which come before its documents
        for batch in batches:
            # rows of one kind and part follow each other
            key = batch["part"].to_numpy() * 2 + batch["documents"].notna().to_numpy()
            edges = np.flatnonzero(np.diff(key, prepend=key[0] - 1)).tolist() + [len(batch)]
            for start, end in zip(edges, edges[1:], strict=False):
                rows = batch.iloc[start:end]
                if rows["part"].iloc[0] != part:
                    part, held, best = rows["part"].iloc[0], [], []
                if rows["documents"].iloc[0] is None:
                    held.append(rows["held"].to_numpy(np.int64))
                    best.append(rows["best"].to_numpy(bool))
                    continue
                held, best = ([np.concatenate(x)] if x else [np.zeros(0, np.int64)] for x in (held, best))
                for documents, numbers, times in rows[["documents", "numbers", "times"]].itertuples(index=False):
                    out = pd.DataFrame(list(documents))
                    steps = np.frombuffer(unpack(numbers), np.uint8).reshape(4, -1).T.ravel().view(np.int32)
                    number, links = np.cumsum(steps, dtype=np.int64), np.frombuffer(unpack(times), np.int32)
                    ends = np.append(0, np.cumsum(out.pop("n_pairs").to_numpy(np.int64)))
                    for name, values in (("n_best", links * best[0][number]), ("count_sum", links * held[0][number])):
                        out[name] = np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])
                    yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    nothing = [F.lit(None).cast(aligned.schema[name].dataType).alias(name) for name in ("documents", "numbers", "times")]
    blocks = aligned.filter("documents is not null").select("part", F.lit(None).cast("int").alias("number"), F.lit(None).cast("bigint").alias("held"), F.lit(None).cast("boolean").alias("best"), "documents", "numbers", "times")
    rows = counts.select("part", "number", "held", "best", *nothing).unionByName(blocks)
    in_order = rows.repartition("part").sortWithinPartitions("part", F.col("number").asc_nulls_last())
    return in_order.mapInPandas(judge, f"{DOCUMENT}, n_best bigint, count_sum bigint")


def compare_on_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both public vocabularies compared on every document."""
    return compare_tokenizers(read_table(spark, folder, "documents"), vocabulary_file(VOCABULARY), vocabulary_file(PIECES))
