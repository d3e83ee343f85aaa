"""Token files that store ids as compressed byte planes.

Training jobs read one long sequence of token ids: documents in ascending order
of their id, an end id after each. The sequence is cut into blocks of equal
size that ignore where documents end. A block is transposed, all lowest bytes
first, then all second bytes, and so on; each such plane is compressed by
itself, and the high bytes of small ids nearly vanish.

A range of document ids is one file, written and read by one task, which never
holds more than a block and a document. The index lists every block with the
place of its first id in the whole sequence, so a reader that wants some part
of it opens only the blocks it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import read_table
from assetlens.llm.word_tokenizer import VOCABULARY, shared_tokenizer, vocabulary_file

END = 0
#: Ids in a block.
BLOCK = 1 << 17
LEVEL = 3


class TokenFiles(NamedTuple):
    """``blocks`` (file, block, n, planes, ended) and their ``index`` (file, block, first, n, n_bytes)."""

    blocks: DataFrame
    index: DataFrame


def to_planes(ids: np.ndarray, level: int = LEVEL) -> list[bytes]:
    """The bytes of 32-bit ids, place by place, each place compressed; the lowest comes first."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` packed."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], 1).ravel().view("<u4")


def pack_documents(docs: DataFrame, definition: bytes, end: int = END, block: int = BLOCK) -> DataFrame:
    """Blocks (file, block, n, planes, ended) of the tokens of ``docs`` (doc_id, text, anything else).

    ``ended`` lists the documents whose end id lies in the block, and its place
    there. A missing text is empty. Documents without an id come first; rows
    that share an id are ordered by a hash of their text.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, file, number = shared_tokenizer(definition), TaskContext.get().partitionId(), 0
        waiting: list[np.ndarray] = []
        ended: list[tuple[int | None, int]] = []
        size = 0

        def cut(length: int) -> pd.DataFrame:
            nonlocal waiting, ended, size, number
            ids = np.concatenate(waiting)
            inside = [(doc, at) for doc, at in ended if at < length]
            row = pd.DataFrame({"file": [file], "block": [number], "n": [length], "planes": [to_planes(ids[:length])], "ended": [inside]})
            waiting, ended = [ids[length:]], [(doc, at - length) for doc, at in ended if at >= length]
            size, number = size - length, number + 1
            return row

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode(list(batch["text"])), strict=True):
                waiting += ids, np.array([end], np.uint32)
                size += len(ids) + 1
                ended.append((None if pd.isna(doc_id) else int(doc_id), size - 1))
                while size >= block:
                    yield cut(block)
        if size:
            yield cut(size)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    return ordered.mapInPandas(pack, "file int, block int, n int, planes array<binary>, ended array<struct<doc_id:bigint,at:int>>")


def index_blocks(blocks: DataFrame) -> DataFrame:
    """(file, block, first, n, n_bytes): where in the whole sequence each block begins, and its size."""
    sizes = blocks.select("file", "block", "n", F.aggregate("planes", F.lit(0), lambda total, p: total + F.octet_length(p)).alias("n_bytes"))
    # one row for each file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n").alias("ids"))
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(files, "file")
    return placed.select("file", "block", (F.col("before") + F.col("inside")).alias("first"), "n", "n_bytes")


def write_token_files(docs: DataFrame, definition: bytes, end: int = END, block: int = BLOCK) -> TokenFiles:
    """Write the token files of ``docs`` and their index to the shared work folder."""
    blocks = materialize(pack_documents(docs, definition, end, block), "token-planes")
    return TokenFiles(blocks, materialize(index_blocks(blocks), "token-index"))


def read_documents(files: TokenFiles) -> DataFrame:
    """(doc_id, start, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    ids with the end id, 32 bits each, lowest byte first.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun: list[np.ndarray] = []  # what earlier blocks hold of the document that goes on
        for batch in batches:
            for first, planes, ended in batch.itertuples(index=False):
                ids, rows, at = from_planes(list(planes)), [], 0
                for document in ended:
                    stop = document["at"] + 1
                    own = np.concatenate([*begun, ids[at:stop]])
                    rows.append((document["doc_id"], first + stop - len(own), own.tobytes()))
                    begun, at = [], stop
                if at < len(ids):
                    begun.append(ids[at:])
                doc_ids, starts, contents = zip(*rows, strict=True) if rows else ((), (), ())
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": starts, "ids": contents})

    count = files.index.agg(F.max("file")).first()[0]
    placed = files.blocks.select("file", "block", "planes", "ended").join(files.index.select("file", "block", "first"), ["file", "block"])
    in_order = placed.repartitionById((count or 0) + 1, "file").sortWithinPartitions("block").select("first", "planes", "ended")
    return in_order.mapInPandas(unpack, "doc_id bigint, start bigint, ids binary")


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back, and return each one's place, length and checksum."""
    stored = read_documents(write_token_files(read_table(spark, folder, "documents"), vocabulary_file(VOCABULARY)))
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
