"""Exact deduplication as a stream whose state never expires.

Documents arrive as a feed of digests. A stateful aggregation keeps, for each
digest ever seen, the smallest document id, where that document's content lies
(file and row) and how often the digest came. The state lives in RocksDB on
the executors' disks and in the checkpoint folder, so it outgrows memory and
survives lost executors, and a later run over new feed files goes on from it.

A digest that came before is only a hit: the full text is then compared with
the text at the retained locator, and texts that merely share a digest are
grouped by themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assetlens.functions.work import materialize, work_dir
from assetlens.llm.columns import read_table

FEED = "digest binary, doc_id bigint, at struct<file:string,row:bigint>"
#: State on disk; a store gives its space back as soon as its changes are in the checkpoint folder.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalized(text: Column) -> Column:
    """Every run of ASCII white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _on_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself when its rows come straight from files, else a written copy of it."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return materialize(docs, "documents")
    return docs


def _place() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at")


def remember(spark: SparkSession, feed: str, state: str) -> DataFrame:
    """Stream new files of ``feed`` into the keyed state in ``state`` and return the state.

    One row per digest: ``keep_id`` and ``keep_at`` of its smallest document
    (missing ids come last), and ``group_size``.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at"))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (
            spark.readStream.schema(FEED).parquet(feed)
            .groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
            .writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    kept = spark.read.format("statestore").load(state).select("key.digest", "value.*").toDF("digest", "first", "group_size")
    return kept.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.at").alias("keep_at"), "group_size")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, at, keep_id, group_size, kept, digest) for every row of ``docs`` (doc_id, text, anything else).

    Texts are equal when they agree after ``normalized``; a missing text
    counts as empty. Rows that repeat a document id are told apart by their
    place in the files. Among equal texts the smallest id stays, missing ids
    last, and of rows tied on the id the one that lies first.
    """
    spark = docs.sparkSession
    rows = _on_files(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), normalized(F.col("text")).alias("text"), _place())
    folder = work_dir(spark, "exact-dedup")
    rows.select(digest(F.col("text")).alias("digest"), "doc_id", "at").write.parquet(f"{folder}/feed")
    feed = spark.read.schema(FEED).parquet(f"{folder}/feed")
    seen = feed.join(remember(spark, f"{folder}/feed", f"{folder}/state"), "digest")

    hits = seen.filter("group_size > 1")
    texts = rows.join(hits.select("digest", "at", "keep_at"), "at").select("digest", "doc_id", "at", "keep_at", "text")
    texts = materialize(texts, "digest-hits")
    originals = texts.filter("at = keep_at").select("keep_at", F.col("text").alias("original"))
    clashes = texts.join(originals, "keep_at").filter("text != original").select("digest").distinct()
    clashes = materialize(clashes, "digest-clashes")
    if not clashes.isEmpty():
        apart = texts.join(clashes, "digest").select("digest", "doc_id", "at", "text")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at"))
        groups = apart.groupBy("digest", "text").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        apart = apart.join(groups, ["digest", "text"]).select(
            "digest", "doc_id", "at", F.col("first.doc_id").alias("keep_id"), F.col("first.at").alias("keep_at"), "group_size"
        )
        seen = seen.join(clashes, "digest", "left_anti").unionByName(apart)
    return seen.select("doc_id", "at", "keep_id", "group_size", (F.col("at") == F.col("keep_at")).alias("kept"), "digest")


def mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for it, the size of its group and the digest of its text."""
    marked = exact_duplicates(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    docs = _on_files(docs)
    kept = exact_duplicates(docs).filter("kept").select("at")
    return docs.select(F.struct("*").alias("document"), _place()).join(kept, "at", "left_semi").select("document.*")
