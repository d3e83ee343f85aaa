"""Remove every passage of 400 bytes that occurs more than once in the collection.

The longest common prefixes of a sorted suffix collection tell which strings
repeat. Sorting all suffixes of all documents together does not scale, so the
collection is first cut into small parts that hold every possible match:

1. Each window of 400 bytes is named by the smallest hash of its 64-byte grams
   (the leftmost of equal ones), its anchor. Equal windows have equal anchors
   at the same place, so only neighbourhoods of anchors that occur twice can
   hold repeats. A run of windows with one anchor is a segment of under 800 bytes.
2. Equal segments are counted once. The different segments of an anchor are
   laid under each other, anchor below anchor, and their suffixes are sorted by
   adding one symbol to each segment in every round, from right to left: a
   stable sort by the new symbol turns the old order into the new one, and the
   common prefixes of neighbours grow by one or start again. Wherever a suffix
   shares 400 bytes with its neighbour, that window repeats. Where one anchor
   has very many different segments, they are first told apart by more of the
   bytes around it (see small_groups), so no task has to hold them all.
3. The repeated windows go back to the documents they came from, and the bytes
   they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import read_table

PASSAGE = 400
GRAM = 64
REACH = PASSAGE - GRAM + 1
#: Different segments of a group at most, and about as many are sorted together.
TOGETHER = 8000
#: So many of the most frequent anchors are known to every task, so their segments need no shuffle to be found.
FREQUENT = 10_000
#: Bytes of a text scanned at once, a power of two.
_SCAN = 1 << 20


def raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def segments(data: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(first window, number of windows, anchor's place, anchor's hash) of each segment of a text."""
    for begin in range(0, len(data) - PASSAGE + 1, _SCAN - PASSAGE + 1):
        part = data[begin : begin + _SCAN]
        start, count, anchor, gram = _scan(part)
        yield from zip((start + begin).tolist(), count.tolist(), (anchor + begin).tolist(), gram.tolist(), strict=True)


def _scan(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    grams, size = np.frombuffer(data, np.uint8).astype(np.uint64), 1
    while size < GRAM:  # the hash of a gram from those of its halves
        grams = (grams[:-size] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) ^ grams[size:] * np.uint64(0xC2B2AE3D27D4EB4F)
        grams ^= grams >> np.uint64(31)
        size *= 2
    grams *= np.uint64(0x94D049BB133111EB)
    # the place in the low bits makes the leftmost of equal grams the smallest
    keys = grams & ~np.uint64(_SCAN - 1) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keys) // REACH) * REACH, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    # the smallest of REACH in a row, from running minima of both ends of blocks of that length
    blocks = padded.reshape(-1, REACH)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(data) - PASSAGE + 1
    anchor = (np.minimum(backward[:windows], forward[REACH - 1 : REACH - 1 + windows]) & np.uint64(_SCAN - 1)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return start, np.diff(np.append(start, windows)), anchor[start], grams[anchor[start]].astype(np.int64)


def repeated_windows(groups: np.ndarray, contents: list[bytes], anchors: np.ndarray) -> Iterator[np.ndarray]:
    """For each segment, which of its windows start in another segment of its group too.

    ``groups`` must be in ascending order; ``anchors`` says where in each
    segment its anchor lies.
    """
    rows = len(contents)
    sizes = np.array([len(c) for c in contents])
    begin = int(anchors.max()) - anchors
    end = begin + sizes
    width = int(end.max())
    symbols = np.zeros((rows, width), np.int16)  # one column for each round: bytes plus 1, and 0 outside the segment
    for row, content in enumerate(contents):
        np.add(np.frombuffer(content, np.uint8), 1, out=symbols[row, begin[row] : end[row]], dtype=np.int16)
    found = np.zeros((rows, width), bool)
    order = np.arange(rows)  # segments by group, then by the suffix that begins in the current column
    common = np.zeros(rows, np.int64)  # symbols each suffix shares with the one before it in that order
    for column in range(width - 1, -1, -1):
        key = (groups * 257 + symbols[:, column])[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        equal = np.concatenate([[False], (key[1:] == key[:-1]) & (key[1:] % 257 > 0)])
        # the prefix two suffixes shared is the least of those between them in the old order
        at = np.flatnonzero(equal)
        least = common[moved[at]]
        apart = np.flatnonzero(moved[at] - moved[at - 1] > 1)
        if len(apart):
            bounds = np.stack([moved[at[apart] - 1] + 1, moved[at[apart]] + 1], 1).ravel()
            least[apart] = np.minimum.reduceat(np.append(common, 0), bounds)[::2]
        common = np.zeros(rows, np.int64)
        common[at] = least + 1
        order = order[moved]
        long = common >= PASSAGE
        if long.any():
            long[:-1] |= long[1:]
            found[order[long], column] = True
    for row in range(rows):
        yield found[row, begin[row] : end[row] - PASSAGE + 1]


def _runs(marks: np.ndarray) -> np.ndarray:
    """First and last place of each run of true marks, one after the other."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    edges[1::2] -= 1
    return edges


def _named(docs: DataFrame) -> DataFrame:
    """Documents with a key that tells rows of one id apart by their text."""
    return docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("document"))


def different_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text, document, copies): rows with the same id and text once, with their number.

    Only keys are shuffled to find them, and only the texts of repeated rows after that.
    """
    named = _named(docs)
    repeated = materialize(named.groupBy("document").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("document"), "repeated-rows")
    single = named.join(repeated, "document", "left_anti").withColumn("copies", F.lit(1).cast("bigint"))
    copied = named.join(repeated, "document", "left_semi").groupBy("document").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    return single.unionByName(copied.withColumn("doc_id", F.col("document.doc_id")))


def find_segments(rows: DataFrame) -> DataFrame:
    """(document, gram, start, windows, anchor) for the segments of ``different_rows`` whose anchor occurs at least twice."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [(i, *s) for i, text in enumerate(part["text"]) for s in segments(raw(text))]
                out = pd.DataFrame(found, columns=["i", "start", "windows", "anchor", "gram"], dtype="int64")
                yield out.assign(**{name: part[name].to_numpy()[out["i"]] for name in ("doc_id", "hash", "copies")}).drop(columns="i")

    texts = rows.select("doc_id", "document.hash", "copies", "text")
    found = texts.mapInPandas(scan, "start bigint, windows int, anchor bigint, gram bigint, doc_id bigint, hash bigint, copies bigint")
    found = materialize(found.select(F.struct("doc_id", "hash").alias("document"), "copies", "gram", "start", "windows", "anchor"), "segments")
    shared = materialize(found.groupBy("gram").agg(F.sum("copies").alias("n")).filter("n > 1"), "shared-anchors")
    # a shuffle by anchor would put all segments of a common phrase into one task
    frequent = F.broadcast(shared.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram"))
    others = found.join(frequent, "gram", "left_anti").join(shared.select("gram"), "gram", "left_semi")
    return found.join(frequent, "gram", "left_semi").unionByName(others).drop("copies")


def cut_segments(rows: DataFrame, found: DataFrame) -> DataFrame:
    """(document, copies, start, gram, content_hash, anchor, content): the bytes of each segment."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            for at in range(0, len(batch), 200):
                cuts = []
                for doc_id, own, copies, text, starts, windows, anchors, grams in batch.iloc[at : at + 200].itertuples(index=False):
                    data = raw(text)
                    for start, count, anchor, gram in zip(starts.tolist(), windows.tolist(), anchors.tolist(), grams.tolist(), strict=True):
                        content = data[start : start + count + PASSAGE - 1]
                        cuts.append((start, anchor - start, gram, content, doc_id, own, copies, xxhash.xxh3_64_intdigest(content) - (1 << 63)))
                yield pd.DataFrame(cuts, columns=["start", "anchor", "gram", "content", "doc_id", "hash", "copies", "content_hash"])

    listed = found.groupBy("document").agg(F.collect_list(F.struct("start", "windows", "anchor", "gram")).alias("segments"))
    joined = rows.withColumnRenamed("document", "own").join(listed, F.col("own").eqNullSafe(F.col("document")))
    pieces = joined.select("doc_id", "own.hash", "copies", "text", "segments.start", "segments.windows", "segments.anchor", "segments.gram").mapInPandas(
        cut, "start bigint, anchor int, gram bigint, content binary, doc_id bigint, hash bigint, copies bigint, content_hash bigint"
    )
    return pieces.select(F.struct("doc_id", "hash").alias("document"), "copies", "start", "gram", "content_hash", "anchor", "content")


def small_groups(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``distinct`` segments with a ``group`` of at most TOGETHER rows, and (gram, content_hash, runs) of repeats found on the way.

    The segments of a group share some bytes around their anchor. A window
    lacks r more bytes, at least half of them on one side, so two segments with
    a common window also share the next r / 2 bytes on the left or on the right.
    A large group is split by either until the parts are small, or the shared
    bytes are a whole window, which then repeats in every segment of the group.
    """
    rows, shared = distinct.withColumn("group", F.col("gram")).withColumn("left", F.lit(0)), GRAM
    small, repeats = [], distinct.select("gram", "content_hash", F.array().cast("array<int>").alias("runs")).limit(0)
    while True:
        large = rows.groupBy("group").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > TOGETHER).select("group")
        large = materialize(large, "large-groups")
        if large.isEmpty():
            small.append(rows)
            break
        small.append(rows.join(large, "group", "left_anti"))
        rows = rows.join(large, "group", "left_semi")
        if shared == PASSAGE:
            window = F.col("anchor") - F.col("left")
            repeats = rows.select("gram", "content_hash", F.array(window, window).alias("runs"))
            break
        more = -(-(PASSAGE - shared) // 2)
        shared += more
        rows = rows.withColumn("left", F.explode(F.array(F.col("left") + more, F.col("left"))))
        begin = F.col("anchor") - F.col("left")
        rows = rows.filter((begin >= 0) & (begin + shared <= F.octet_length("content")))
        rows = rows.withColumn("group", F.xxhash64("group", "left", F.col("content").substr(begin + 1, F.lit(shared))))
        rows = materialize(rows, "split-groups")
    return reduce(DataFrame.unionByName, small), repeats


def repeated_parts(pieces: DataFrame) -> DataFrame:
    """(gram, content_hash, runs): first and last repeated window of each run, for the segments that have any.

    A segment may have several rows, whose runs may overlap.
    """
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def result(rows: pd.DataFrame) -> pd.DataFrame:
            groups = np.unique(rows["group"], return_inverse=True)[1]
            marks = repeated_windows(groups, list(rows["content"]), rows["anchor"].to_numpy().astype(np.int64))
            runs = [_runs(mark) for mark in marks]
            out = rows[["gram", "content_hash"]].assign(runs=runs)
            return out[[len(r) > 0 for r in runs]]

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= TOGETHER:
                rows = pd.concat(waiting)
                whole = rows["group"] != rows["group"].iloc[-1]  # the last group may go on in the next batch
                if whole.any():
                    for at in _packs(rows["group"].to_numpy()[whole]):
                        yield result(rows[whole].iloc[at])
                waiting = [rows[~whole]]
        if waiting and sum(map(len, waiting)):
            rows = pd.concat(waiting)
            for at in _packs(rows["group"].to_numpy()):
                yield result(rows.iloc[at])

    distinct = materialize(pieces.groupBy("gram", "content_hash").agg(
        F.sum("copies").alias("n"), F.first("anchor").alias("anchor"), F.first("content").alias("content")
    ), "different-segments")
    copied = distinct.filter("n > 1").select("gram", "content_hash", F.array(F.lit(0), F.octet_length("content") - PASSAGE).alias("runs"))
    groups, repeats = small_groups(distinct)
    found = groups.repartition("group").sortWithinPartitions("group").mapInPandas(sort, "gram bigint, content_hash bigint, runs array<int>")
    return found.unionByName(repeats).unionByName(copied)


def _packs(groups: np.ndarray) -> Iterator[slice]:
    """Slices of whole groups of a sorted column, of about TOGETHER rows."""
    ends = np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups))
    start = 0
    while start < len(groups):
        end = int(ends[min(np.searchsorted(ends, start + TOGETHER), len(ends) - 1)])
        yield slice(start, end)
        start = end


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n_bytes, removed, kept) without repeated passages.

    ``removed`` lists the first byte and the end of each removed run, ``kept``
    holds the other bytes. Removing bytes may cut a character in two, so
    ``kept`` is binary. A missing text is empty. Rows that repeat count as
    documents of their own, so all their passages repeat; they are searched
    once, whatever their number.
    """
    rows = different_rows(docs)
    pieces = materialize(cut_segments(rows, find_segments(rows)), "segment-contents")
    parts = materialize(repeated_parts(pieces), "repeated-windows")
    runs = pieces.select("document", "start", "gram", "content_hash").join(parts, ["gram", "content_hash"])
    listed = runs.groupBy("document").agg(F.collect_list(F.struct("start", "runs")).alias("found")).withColumnRenamed("document", "hit")

    @F.pandas_udf("n_bytes bigint, removed array<bigint>, kept binary")
    def strip(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, segments_found in zip(texts, found, strict=True):
            data = raw(text)
            marks = np.zeros(len(data) + 1, np.int32)
            for segment in () if segments_found is None else segments_found:
                edges = segment["start"] + np.asarray(segment["runs"], np.int64)
                np.add.at(marks, edges[::2], 1)
                np.add.at(marks, edges[1::2] + PASSAGE, -1)
            covered = np.cumsum(marks[:-1]) > 0
            removed = _runs(covered)
            removed[1::2] += 1
            rows.append((len(data), removed, np.frombuffer(data, np.uint8)[~covered].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])

    joined = _named(docs).join(listed, F.col("document").eqNullSafe(F.col("hit")), "left")
    return joined.select("doc_id", strip("text", "found").alias("left")).select("doc_id", "left.*")


def strip_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what was removed from it, and the digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("removed") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
