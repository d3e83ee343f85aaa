"""Flat token files, and token counts found by scanning them for separators.

A token file is what training jobs read: token ids back to back, an
end-of-document id after each text, no index. It is stored in blocks of equal
size that ignore where documents end. Counting scans each block for the
separator at once and then stitches documents that cross blocks: a running sum
gives every block its start in the file, a running maximum the last separator
before it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import read_table
from assetlens.llm.tokenizer import PATTERN, read_vocabulary

END_OF_DOCUMENT = 50256
#: Tokens in a block.
BLOCK = 1 << 19


def pack_documents(docs: DataFrame, vocabulary: bytes, separator: int = END_OF_DOCUMENT, block: int = BLOCK) -> DataFrame:
    """Token files of ``docs`` (doc_id, text), one for each partition, as rows (file, block, tokens, ended).

    ``tokens`` holds 16-bit ids; ``ended`` lists the documents whose separator
    lies in the block, in order. A missing text is empty.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encode = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        file, number = TaskContext.get().partitionId(), 0
        waiting: list[np.ndarray] = []
        ends: list[tuple[int, int]] = []  # end of each document, counted from the start of what waits
        size = 0

        def cut(length: int) -> pd.DataFrame:
            nonlocal waiting, ends, size, number
            tokens = np.concatenate(waiting)
            inside = [doc for at, doc in ends if at <= length]
            row = pd.DataFrame({"file": [file], "block": [number], "tokens": [tokens[:length].tobytes()], "ended": [inside]})
            waiting, ends = [tokens[length:]], [(at - length, doc) for at, doc in ends if at > length]
            size, number = size - length, number + 1
            return row

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = np.array([*encode(text or ""), separator], np.uint16)
                waiting.append(tokens)
                size += len(tokens)
                ends.append((size, None if pd.isna(doc_id) else int(doc_id)))
                while size >= block:
                    yield cut(block)
        if size:
            yield cut(size)

    return docs.select("doc_id", "text").mapInPandas(pack, "file int, block int, tokens binary, ended array<bigint>")


def count_tokens(files: DataFrame, separator: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, n_tokens) for every document in the token files, separators not counted."""
    @F.pandas_udf("n int, at array<int>")
    def scan(tokens: pd.Series) -> pd.DataFrame:
        blocks = [np.frombuffer(raw, np.uint16) for raw in tokens]
        return pd.DataFrame({"n": [len(b) for b in blocks], "at": [np.flatnonzero(b == separator).astype(np.int32) for b in blocks]})

    blocks = files.select("file", "block", "ended", scan("tokens").alias("found")).select("file", "block", "ended", "found.*")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = blocks.withColumn("start", F.coalesce(F.sum(F.col("n").cast("bigint")).over(earlier), F.lit(0)))
    last = F.when(F.size("at") > 0, F.col("start") + F.element_at("at", -1))
    stitched = started.withColumn("before", F.coalesce(F.max(last).over(earlier), F.lit(-1)) - F.col("start"))
    length = F.transform("at", lambda end, i: end - F.when(i == 0, F.col("before")).otherwise(F.get("at", i - 1)) - 1)
    pairs = stitched.select(F.explode(F.arrays_zip(F.col("ended").alias("doc_id"), length.alias("n_tokens"))).alias("doc"))
    return pairs.select("doc.doc_id", F.col("doc.n_tokens").cast("bigint").alias("n_tokens"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into token files and count each document's tokens from the files."""
    return count_tokens(materialize(pack_documents(read_table(spark, folder, "documents"), read_vocabulary()), "token-files"))
