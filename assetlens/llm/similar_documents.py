"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles overlap by 75 %.
Equal sets are one vertex from the start. The rest runs in three steps:

1. Candidates. Two similar sets share a fair part of the shingles that come
   first in the order of their hashes. So each set enters a join with only the
   first three eighths of its shingles. A set that finds too few of them in
   other sets has no partner, which settles nearly all documents. Of the shared
   shingles of the others, the most common ones can be left out; linking sets
   that share one of the rest yields blocks that contain every pair worth testing.
2. Search. Each block is an inverted index in one task. A document looks for
   all its partners by a T-occurrence search: it merges its short lists, keeps
   what occurs often enough, and looks that up in its long lists (DivideSkip).
   Every linked pair is counted once. Large blocks are first split by the same search within parts of
   the shingles. What stays large is cut by set size and then into pieces, and
   every two pieces meet in a task of their own.
3. Components. The links found form a forest per task; connected components
   over all of them give each document the smallest id it is linked to.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import read_table
from assetlens.operators.quality import connected_components

SHINGLE = 5
#: Least similarity: PERCENT * union <= 100 * intersection.
PERCENT = 75
#: A prefix has one in so many shingles more than a similar set may lack.
SPARE = 8
#: Shingles in a piece of a block, unless one text has more; a task holds two pieces at most.
PIECE = 4_000_000
#: Parts into which the shingles of a large block are dealt at most; with few shingles to a part, blocks stay large.
PARTS = 16
#: Mean length from which long lists are probed by binary search; shorter ones are read through in less time.
PROBED = 4000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of a text's shingles in ascending order.

    Fewer words than a shingle form one shingle; no words, or a missing text, none.
    """
    import xxhash

    words = [xxhash.xxh3_64_intdigest(word) for word in (text or "").encode("utf-8", "surrogatepass").lower().split()]
    if not words:
        return np.zeros(0, np.uint64)
    single = np.array(words, np.uint64)
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ single[k : len(single) - size + k + 1]) * _MIX
        total ^= total >> np.uint64(29)
    return np.unique(total)


def set_hash(tokens: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def needed(size: int, others: np.ndarray) -> np.ndarray:
    """The least overlap that links a set of this size to sets of the other sizes."""
    return -(-PERCENT * (size + others) // (100 + PERCENT))


def surely_shared(size: int) -> int:
    """How many shingles a set of this size shares, within the ``prefix`` of both, with any similar set."""
    return max(1, -(-PERCENT * size // 100) // SPARE)


def prefix(tokens: np.ndarray) -> np.ndarray:
    """The first shingles of a set, by hash, in which a similar set can be recognized.

    At most a quarter of a set is missing from a similar one. A prefix has an
    eighth more than that, and all that both share of the shorter-ranging
    prefix lies in the other one too. An eighth of the smaller set, which has
    at least 75 % of the larger one's size, is ``surely_shared``.
    """
    return tokens[: len(tokens) - -(-PERCENT * len(tokens) // 100) + max(1, len(tokens) // SPARE)]


class Forest:
    """Union-find over positions; the root of a component is its smallest position."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = int(self.parent[x])
        return x

    def link(self, places: np.ndarray) -> None:
        """Join the components of all ``places``."""
        roots = [self.root(x) for x in np.unique(self.parent[places]).tolist()]
        self.parent[roots] = self.parent[places] = min(roots)


class Index:
    """The inverted lists of a block: for each shingle, the places of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        self.owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        self.term = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        self.members = self.owner[np.argsort(self.term, kind="stable")]
        self.lengths = np.bincount(self.term)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def terms(self, place: int) -> np.ndarray:
        return self.term[self.ends[place] - self.sizes[place] : self.ends[place]]

    def lists(self, terms: np.ndarray) -> list[np.ndarray]:
        starts = self.starts[terms]
        return [self.members[a:b] for a, b in zip(starts.tolist(), (starts + self.lengths[terms]).tolist(), strict=True)]

    def similar(self, query: int) -> np.ndarray:
        """Places of all other sets that are similar to the one at ``query``.

        A similar set is on at least T = 75 % of the lists. With the T - 1 longest
        put aside, it must still be on one of the others, which are merged; what
        they hold is then looked up in the long lists.
        """
        terms = self.terms(query)
        size, lengths = len(terms), self.lengths[terms]
        least = -(-PERCENT * size // 100)
        if np.count_nonzero(lengths > 1) < least:
            return np.zeros(0, np.int64)
        terms = terms[np.argsort(lengths, kind="stable")]
        short, long = terms[: size - least + 1], terms[size - least + 1 :]
        short = short[self.lengths[short] > 1]
        if not len(short):
            return np.zeros(0, np.int64)
        found, count = np.unique(np.concatenate(self.lists(short)), return_counts=True)
        target = needed(size, self.sizes[found])

        def open_ones(left: int) -> np.ndarray:
            return np.flatnonzero((count + left >= target) & (np.minimum(size, self.sizes[found]) >= target) & (found != query))

        keep = open_ones(len(long))
        found, count, target = found[keep], count[keep], target[keep]
        if len(found) and len(long):
            if self.lengths[long].sum() < PROBED * len(long):
                count += np.bincount(np.concatenate(self.lists(long)), minlength=len(self.sizes))[found]
            else:
                for left, entries in zip(range(len(long) - 1, -1, -1), self.lists(long), strict=True):
                    at = np.searchsorted(entries, found)
                    count += entries[np.minimum(at, len(entries) - 1)] == found
                    keep = open_ones(left)
                    found, count, target = found[keep], count[keep], target[keep]
        return found[count >= target]


def link_block(sets: list[np.ndarray]) -> list[int]:
    """For each set, the place of the first set of its component, by links inside the block."""
    forest, index = Forest(len(sets)), Index(sets)
    sizes, owner = index.sizes, index.owner

    # Copies with small edits gather around one text: link what is similar to the most typical sets first.
    typical = np.bincount(owner, index.lengths[index.term], len(sets)) / sizes
    alone = np.ones(len(sets), bool)
    for _ in range(4):
        if alone.sum() < 3:
            break
        pivot = int(np.argmax(np.where(alone, typical, -1)))
        own = np.zeros(len(index.lengths), bool)
        own[index.terms(pivot)] = True
        overlap = np.bincount(owner, own[index.term], len(sets)).astype(np.int64)
        similar = np.flatnonzero(100 * overlap >= PERCENT * (sizes + sizes[pivot] - overlap))
        forest.link(similar)
        alone[similar] = False

    roots = np.array([forest.root(i) for i in range(len(sets))])
    largest = np.bincount(roots).argmax()
    for query in np.flatnonzero(roots != largest).tolist():
        forest.link(np.append(index.similar(query), query))
    return [forest.root(i) for i in range(len(sets))]


def count_links(sets: list[np.ndarray], copies: np.ndarray, piece: np.ndarray, home: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The first set of each set's component, and how many documents with similar sets each one has.

    Every similar pair is counted, in one task only: the pairs between the two
    pieces where the task has two, otherwise those within its piece, and of
    them the pairs with a set whose ``home`` is the task's band.
    """
    forest, index = Forest(len(sets)), Index(sets)
    links = np.zeros(len(sets), np.int64)
    one_piece = piece.min() == piece.max()
    for query in np.flatnonzero(piece == piece.min()).tolist():
        others = index.similar(query)
        others = others[(others > query if one_piece else piece[others] != piece[query]) & (home[others] | home[query])]
        if len(others):
            links[query] += copies[others].sum()
            links[others] += copies[query]
            forest.link(np.append(others, query))
    return [forest.root(i) for i in range(len(sets))], links


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, vertex, keys) for every document.

    ``vertex`` names the set of shingles and ``keys`` is its prefix. Of equal
    sets that are read together only the first has keys.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: set[int] = set()
            for at in range(0, len(batch), 1000):
                part, rows = batch.iloc[at : at + 1000], []
                for tokens in map(shingles, part["text"]):
                    vertex = set_hash(tokens) if len(tokens) else None
                    new = vertex is not None and vertex not in known
                    known.add(vertex)
                    rows.append((len(tokens), vertex, prefix(tokens).astype(np.int64) if new else None))
                sizes, vertices, keys = zip(*rows, strict=True)
                # straight to a nullable integer: by way of a float a hash would lose its last digits
                out = pd.DataFrame({"n_shingles": sizes, "vertex": pd.array(vertices, "Int64"), "keys": pd.Series(keys, dtype=object)})
                yield out.assign(doc_id=part["doc_id"].to_numpy(), text_hash=part["text_hash"].to_numpy())

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInPandas(describe, "n_shingles bigint, vertex bigint, keys array<bigint>, doc_id bigint, text_hash bigint")


def candidate_links(described: DataFrame) -> DataFrame:
    """(v, u): vertices that may be similar, as stars around one vertex for each shingle they share."""
    keys = described.select(F.col("vertex").alias("v"), F.col("n_shingles").alias("size"), F.explode("keys").alias("token"))
    of_token = Window.partitionBy("token")
    counted = keys.select("*", F.count(F.lit(1)).over(of_token).alias("n"), F.min("v").over(of_token).alias("low"), F.max("v").over(of_token).alias("high"))
    # equal sets that were read apart repeat their rows
    shared = counted.filter("low != high").select("v", "size", "token", "n").repartition("v").distinct()
    of_set = Window.partitionBy("v")
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * PERCENT / 100) / SPARE))
    ranked = shared.select("v", "token", least.alias("least"), F.count(F.lit(1)).over(of_set).alias("found"), F.row_number().over(of_set.orderBy("n", "token")).alias("rank"))
    # similar sets have `least` of these in common, so one is left without the least - 1 most common ones
    kept = ranked.filter("found >= least and rank <= found - least + 1")
    return kept.select("v", F.min("v").over(of_token).alias("u")).filter("v != u").distinct()


def block_members(described: DataFrame, blocks: DataFrame) -> DataFrame:
    """(doc_id, vertex, label, size, copies, n): a document for each vertex, how many share it, its block, and the shingles of both."""
    named = described.filter("vertex is not null").groupBy("vertex").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.count(F.lit(1)).alias("copies")
    )
    members = materialize(blocks.join(named, blocks["v"] == named["vertex"]).select("doc_id", "vertex", "label", "size", "copies"), "block-members")
    return members.join(members.groupBy("label").agg(F.sum("size").alias("n")), "label")


def split_blocks(docs: DataFrame, described: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with every large block replaced by smaller ones that still hold all its similar pairs.

    Shingles are dealt into parts by their hash. Two sets that overlap by 75 %
    do so in at least one part, so the links found within parts, each a
    fraction of the data, close the smaller blocks.
    """
    large = members.filter(F.col("n") > PIECE)
    if large.isEmpty():
        return members
    parts = F.least(F.ceil(F.col("n") / PIECE), F.lit(PARTS)).cast("int")
    blocks = connected_components(similar_links(docs, large, parts).select("v", "u"))
    return members.filter(F.col("n") <= PIECE).unionByName(block_members(described, blocks))


def similar_links(docs: DataFrame, members: DataFrame, parts: Column | None = None) -> DataFrame:
    """(v, u, n) for the similar vertices of each block: a forest for each task, and the documents ``v`` was found similar to there.

    With ``parts``, vertices are linked that are similar in one of so many
    parts of their shingles; these links only tell blocks apart and ``n`` is 0.
    """
    counting, parts = parts is None, F.lit(1) if parts is None else parts
    members = members.withColumn("parts", parts).withColumn("size", F.col("size") / F.col("parts"))
    # Similar sets are at most a third apart in size. A large block is cut into bands of that width,
    # and a band's task also takes the next band; small blocks have one band.
    band = F.floor(F.log("size") / F.log(F.lit(1.34))).cast("int")
    wide = F.col("n") > PIECE * F.col("parts")
    bands = F.when(wide, F.array(band, band - 1)).otherwise(F.array(F.lit(0)))
    own_band = F.when(wide, band).otherwise(0).alias("own_band")
    members = members.select("doc_id", "vertex", "label", "size", "copies", "parts", own_band, F.explode(bands).alias("band"))
    counted = members.groupBy("label", "band").agg(F.ceil(F.sum("size") / PIECE).cast("int").alias("pieces"))
    members = members.join(counted, ["label", "band"])
    piece = F.pmod(F.xxhash64("vertex"), F.col("pieces")).cast("int")
    # piece i meets every piece j in the task (smaller, larger)
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda j: F.struct(F.col("band"), F.least(piece, j).alias("a"), F.greatest(piece, j).alias("b"),
                           piece.alias("piece"), (F.col("band") == F.col("own_band")).alias("home")),
    )
    members = members.select("doc_id", "vertex", "label", "copies", "parts", pairs.alias("pairs"))
    members = members.groupBy("doc_id", "vertex", "label", "copies", "parts").agg(F.flatten(F.collect_list("pairs")).alias("pairs"))
    texts = docs.select(F.col("doc_id").alias("own_id"), "text").join(members, F.col("own_id").eqNullSafe(F.col("doc_id")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [shingles(text) for text in batch["text"]]
            # rows that repeat an id with another text are not the vertex's own
            own = [len(t) > 0 and set_hash(t) == v for t, v in zip(tokens, batch["vertex"], strict=True)]
            dealt = [[t[t % n == k].tobytes() for k in range(n)] for t, n in zip(tokens, batch["parts"].astype("uint64"), strict=True)]
            yield batch[["vertex", "label", "copies", "pairs"]].assign(tokens=dealt)[own]

    sets = texts.select("text", "vertex", "label", "copies", "parts", "pairs").mapInPandas(
        cut, "vertex bigint, label bigint, copies bigint, pairs array<struct<band:int,a:int,b:int,piece:int,home:boolean>>, tokens array<binary>"
    ).select("vertex", "label", "copies", "pairs", F.posexplode("tokens").alias("part", "tokens")).filter(F.length("tokens") > 0)
    sets = sets.select("vertex", "label", "copies", "part", "tokens", F.explode("pairs").alias("pair"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, key = {}, None

        def links() -> pd.DataFrame:
            vertices = np.fromiter(block, np.int64, len(block))
            copies, piece, home, sets = zip(*block.values(), strict=True)
            if counting:
                roots, n = count_links(list(sets), np.array(copies), np.array(piece), np.array(home))
            else:
                roots, n = link_block(list(sets)), np.zeros(len(sets), np.int64)
            found = pd.DataFrame({"v": vertices, "u": vertices[roots], "n": n})
            return found[(found["v"] != found["u"]) | (found["n"] > 0)]

        for batch in batches:
            for vertex, copies, piece, home, *task, tokens in batch.itertuples(index=False):
                if task != key:
                    if len(block) > 1:
                        yield links()
                    block, key = {}, task
                block[vertex] = copies, piece, home, np.frombuffer(tokens, np.uint64)
        if len(block) > 1:
            yield links()

    tasks = ["label", "part", "band", "a", "b"]
    rows = sets.select("vertex", "copies", "pair.piece", "pair.home", "label", "part", "pair.band", "pair.a", "pair.b", "tokens")
    return rows.repartition(*tasks).sortWithinPartitions(*tasks).mapInPandas(search, "v bigint, u bigint, n bigint")


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, root, n_shingles, component_id, n_links) for every row of ``docs`` (doc_id, text, anything else).

    ``component_id`` is the smallest document id reachable by links, the
    document's own where nothing is linked. ``n_links`` is the number of other
    documents that are similar to this one, equal ones included. Texts without
    words have no shingles and no links. ``root`` tells components apart even
    where ids are missing or repeat; it is missing for texts without words.
    """
    described = materialize(describe_sets(docs), "shingle-sets")
    rows = described.select("doc_id", "text_hash", "n_shingles", "vertex")
    blocks = connected_components(candidate_links(described))
    members = split_blocks(docs, rows, block_members(rows, blocks))
    links = materialize(similar_links(docs, members), "similar-links")
    roots = connected_components(links.filter("v != u").select("v", "u")).select(F.col("v").alias("vertex"), F.col("label").alias("root"))
    partners = links.groupBy(F.col("v").alias("vertex")).agg(F.sum("n").alias("partners"))
    grouped = rows.join(roots.join(partners, "vertex"), "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
    copies = rows.filter("vertex is not null").groupBy("vertex").agg((F.count(F.lit(1)) - 1).alias("equal")).filter("equal > 0")
    grouped = grouped.join(copies, "vertex", "left")
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "text_hash", "root", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        (F.coalesce("partners", F.lit(0)) + F.coalesce("equal", F.lit(0))).alias("n_links"),
    )


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set, the component it belongs to and the number of its links."""
    return similar_groups(read_table(spark, folder, "documents")).drop("text_hash", "root")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, that with the smallest id, and all without words, with all their columns.

    Rows are told apart by id and text, as ids may be missing or repeat.
    """
    found = similar_groups(docs).select("root", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash").alias("row"))
    first = found.filter("root is not null").groupBy("root").agg(F.min("row").alias("row"))
    kept = first.unionByName(found.filter("root is null").distinct())
    kept = kept.select(F.col("root").alias("kept_root"), F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash"))
    # packed, so that no column of the documents can clash with those of the join
    packed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = packed["own_id"].eqNullSafe(kept["kept_id"]) & (packed["own_hash"] == kept["kept_hash"])
    # a row may repeat as a whole; texts without words are no copies of each other
    alone = F.when(F.col("kept_root").isNull(), F.monotonically_increasing_id()).alias("kept_alone")
    rows = packed.join(kept, same).select("document", "kept_root", alone)
    return rows.dropDuplicates(["kept_root", "kept_alone"]).select("document.*")
