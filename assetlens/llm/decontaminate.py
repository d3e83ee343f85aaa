"""Benchmark decontamination: find benchmark passages in documents by winnowing.

Both sides are cut into words. Of every ``WINNOW`` consecutive ``GRAM``-word
hashes only the smallest is kept as a fingerprint, so two texts that share
``SPAN`` words in a row always share a fingerprint, while only about a third
of the hashes is stored. Phrases of fewer than ``GRAM`` words, however common,
bring no document and item together. Documents that share a fingerprint with a benchmark
item are then read again, and each hit is extended word by word over the whole
item; runs of at least ``SPAN`` equal words count. Items shorter than that are
one span, looked up by the hash of their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import let, lower_ascii, match_spans, read_table

SPAN = 13
GRAM = 9
WINNOW = SPAN - GRAM + 1  # five, see fingerprints()
#: Words are runs of ASCII letters and digits and of any characters beyond ASCII.
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for a missing text."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def folded_words(text: Column) -> Column:
    """``words`` with every letter in lower case, which is faster and never tells equal words apart."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def gram_hashes(text_words: Column, size: int) -> Column:
    """One hash for each run of ``size`` words, in order; none when there are fewer words."""
    def combine(single: Column) -> Column:
        starts = F.slice(single, F.lit(1), F.greatest(F.size(single) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(F.lit(size), h, *(F.get(single, i + k) for k in range(1, size))))

    return let(F.transform(text_words, lambda w: F.xxhash64(w)), combine)


def fingerprints(text_words: Column, lengths: list[int]) -> Column:
    """Distinct fingerprints of a text: winnowed hashes, and every hash of the given shorter lengths."""
    def least_of(hashes: Column, *steps: int) -> Column:
        """Of each value and those that lie ``steps`` after it, the smallest."""
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - max(steps), F.lit(0)))
        return F.transform(starts, lambda h, i: F.least(h, *(F.get(hashes, i + step) for step in steps)))

    # the smallest of five in a row is the smaller of two smallest of three
    threes = let(gram_hashes(text_words, GRAM), lambda hashes: least_of(hashes, 1, 2))
    winnowed = let(threes, lambda smallest: least_of(smallest, 2))
    return F.array_distinct(F.concat(winnowed, *(_whole(text_words, n) for n in lengths)))


def _whole(text_words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, kept apart from those of fingerprint grams."""
    return F.transform(gram_hashes(text_words, length), lambda h: F.xxhash64(h, F.lit("whole")))


def _hit_words(text_words: Column, hashes: Column, items: Column) -> Column:
    """For each candidate item, the document's word positions inside its occurrences.

    An item is laid over the document wherever one of its fingerprints occurs,
    and equal words are extended along it in both directions.
    """
    def cover(item: Column, at: Column) -> Column:
        # `at`: where in the document the item's first word would lie (0-based, may be negative)
        begin = F.greatest(at, F.lit(0))
        ours = F.slice(text_words, begin + 1, F.size(item["words"]))
        theirs = F.slice(item["words"], begin - at + 1, F.size(item["words"]))
        same = F.array_join(F.zip_with(ours, theirs, lambda a, b: F.when(a == b, "1").otherwise("0")), "")
        runs = F.filter(match_spans(same, "1+"), lambda r: r["end"] - r["start"] >= F.least(F.size(item["words"]), F.lit(SPAN)))
        return F.flatten(F.transform(runs, lambda r: F.sequence(begin + r["start"], begin + r["end"] - 1)))

    def occurrences(item: Column) -> Column:
        def places(hashes: Column, prints: Column) -> Column:
            return F.flatten(F.transform(prints, lambda p: F.transform(
                F.filter(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))), lambda x: x["h"] == p["hash"]),
                lambda x: x["i"] - p["at"],
            )))

        short = F.size(item["words"]) < SPAN
        grams = places(hashes, item["prints"])
        # a short item has one fingerprint, its whole text, which may start at any of the words equal to its first
        starts = F.filter(F.transform(text_words, lambda w, i: F.when(w == item["words"][0], i)), lambda i: i.isNotNull())
        ats = F.array_distinct(F.when(short, starts).otherwise(grams))
        return F.array_distinct(F.flatten(F.transform(ats, lambda at: cover(item, at))))

    found = F.transform(items, lambda item: F.struct(item["item_id"].alias("item_id"), occurrences(item).alias("at")))
    return F.filter(found, lambda f: F.size(f["at"]) > 0)


def item_words(items: DataFrame) -> DataFrame:
    """(item, item_id, words, folded) of every item that has words; ``item`` tells apart items that share an id."""
    cut = items.select("item_id", words(F.col("text")).alias("words"), folded_words(F.col("text")).alias("folded"))
    return cut.filter("size(words) > 0").distinct().withColumn("item", F.xxhash64("item_id", "words"))


def item_fingerprints(cut: DataFrame) -> DataFrame:
    """(hash, at, item): the fingerprints of every item of ``item_words``, with their places in it."""
    long = cut.filter(F.size("words") >= SPAN)
    hashes = gram_hashes(F.col("folded"), GRAM)
    placed = long.select("item", fingerprints(F.col("folded"), []).alias("kept"), F.posexplode(hashes).alias("at", "hash"))
    placed = placed.filter(F.array_contains("kept", F.col("hash"))).select("hash", "at", "item")
    short = cut.filter(F.size("words") < SPAN)
    whole = F.coalesce(*(F.when(F.size("words") == n, _whole(F.col("folded"), n)[0]) for n in range(1, SPAN)))
    return placed.unionByName(short.select(whole.alias("hash"), F.lit(0).alias("at"), "item"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document (doc_id, text_hash), its words, those inside benchmark passages and the items they belong to.

    ``docs`` (doc_id, text) and ``items`` (item_id, text) may have further
    columns. A missing text has no words; a missing item id is listed as an
    empty string. Documents that repeat a row are answered once for each row.
    """
    # at most SPAN - 1 distinct numbers
    lengths = sorted(r[0] for r in items.select(F.size(words(F.col("text"))).alias("n")).filter(f"n > 0 and n < {SPAN}").distinct().collect())
    cut_items = item_words(items)
    prints = item_fingerprints(cut_items)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    cut = let(folded_words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), fingerprints(w, lengths).alias("hashes")))
    printed = materialize(texts.select("doc_id", "text_hash", cut.alias("cut")).select("doc_id", "text_hash", "cut.*"), "fingerprints")
    hits = (
        printed.select("doc_id", "text_hash", F.explode("hashes").alias("hash"))
        .join(prints.select("hash").distinct(), "hash").distinct()
        .join(prints, "hash")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "item")
        .agg(F.collect_set(F.struct("hash", "at")).alias("prints"))
    )
    hits = materialize(hits, "benchmark-hits")
    # as a table its size is known, and while it is small no text without hits has to be shuffled
    hit_rows = materialize(hits.select("hit_id", "hit_hash").distinct(), "hit-documents")

    def same_row(rows: DataFrame, others: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(others["hit_id"]) & rows["text_hash"].eqNullSafe(others["hit_hash"])

    extended = let(words(F.col("text")), lambda exact: let(
        gram_hashes(folded_words(F.col("text")), GRAM), lambda hashes: _hit_words(exact, hashes, F.col("items"))
    ))
    hit_texts = texts.join(hit_rows, same_row(texts, hit_rows)).select("doc_id", "text_hash", "text")
    listed = hits.join(cut_items.select("item", "item_id", "words"), "item").groupBy("hit_id", "hit_hash")
    listed = listed.agg(F.collect_list(F.struct("item_id", "words", "prints")).alias("items"))
    found = hit_texts.join(listed, same_row(hit_texts, listed)).select("hit_id", "hit_hash", extended.alias("found")).dropDuplicates(["hit_id", "hit_hash"])
    found = materialize(found, "benchmark-passages")
    counted = printed.join(found, same_row(printed, found), "left").select("doc_id", "text_hash", "n_words", "found")
    ids = F.array_sort(F.array_distinct(F.transform("found", lambda f: F.coalesce(f["item_id"].cast("string"), F.lit("")))))
    hit = F.size(F.array_distinct(F.flatten(F.transform("found", lambda f: f["at"]))))
    rows = counted.select(
        "doc_id", "text_hash", F.col("n_words").cast("bigint").alias("n_words"),
        F.when(F.col("found").isNull(), 0).otherwise(hit).cast("bigint").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("item_ids"),
    )
    return rows.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def mark_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its share of benchmark words and a digest of the items found in it."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    Rows are told apart by id and text, as ids may be missing or repeat.
    """
    found = find_contamination(docs.select("doc_id", "text"), items).filter("contaminated")
    dirty = materialize(found.select(F.col("doc_id").alias("dirty_id"), F.col("text_hash").alias("dirty_hash")).distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(dirty["dirty_id"]) & (F.xxhash64(docs["text"]) == dirty["dirty_hash"])
    return docs.join(dirty, same, "left_anti")
