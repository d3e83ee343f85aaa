"""Discovery feeds read as streams: running counts, current-state tables and hourly windows.

A feed is a folder of Parquet files that arrive over time (the file source
picks them up oldest first). Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it stopped, with no row lost or
counted twice.

Results go to a *changelog table*: each micro-batch appends the keys it
changed to its own ``batch_id=<n>`` folder. A batch replayed after a failure
produces the same rows again (same input offsets, same state), so a second
copy in that folder changes no result and nothing is ever deleted. The current
state is the newest row per key across the changelog (``read_changelog``),
a single aggregation with map-side combining. The hourly window job instead
appends finished windows to a file sink, which is exactly-once by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from assetlens.functions import files, host_part, latest_per_key
from assetlens.sources.inventory import MOUNT_ORDER

BATCH_COL = "batch_id"


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """The feed folder as a streaming DataFrame, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def changelog_writer(table: str):
    """A foreachBatch function writing each batch's changed rows to ``table/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(files.join(table, f"{BATCH_COL}={batch_id}"))

    return write


BASE = "_base"  # compacted state; a leading underscore keeps it out of the batch partitions


def _batches_after(spark: SparkSession, table: str, schema: T.StructType) -> tuple[DataFrame, DataFrame | None]:
    """The changelog's batch rows newer than its compacted base, and the base rows (or None)."""
    from assetlens.sources import jobs

    log = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])).parquet(table)
    base = jobs.current_version(spark, files.join(table, BASE))
    if base is None:
        return log, None
    through = int(files.read_text(spark, files.join(base, jobs.COMMIT_MARKER)).strip())
    base_rows = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])).parquet(
        files.join(base, "data")
    )
    return log.filter(F.col(BATCH_COL) > through), base_rows


def read_changelog(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key across the compacted base and the batches after it."""
    if not files.exists(spark, table):
        return spark.createDataFrame([], schema)
    log, base = _batches_after(spark, table, schema)
    rows = log if base is None else log.unionByName(base)
    values = [c for c in schema.fieldNames() if c not in keys and c != BATCH_COL]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COL)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> int:
    """Write the changelog's current state as a new committed base version; returns the last batch it covers.

    Nothing is deleted: readers take the newest committed base and only the
    batch folders after it (a pruned filter on the batch partition column).
    """
    from assetlens.sources import jobs

    batch_ids = [int(n.split("=", 1)[1]) for n in files.list_names(spark, table) if n.startswith(f"{BATCH_COL}=")]
    if not batch_ids:
        return -1
    through = max(batch_ids)
    log, base = _batches_after(spark, table, schema)
    rows = log.filter(F.col(BATCH_COL) <= through)
    rows = rows if base is None else rows.unionByName(base)
    values = [c for c in schema.fieldNames() if c not in keys]
    state = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COL)).alias("_v"))
    state = state.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.lit(through).cast("long").alias(BATCH_COL))
    folder = jobs.new_version(spark, files.join(table, BASE))
    state.write.mode("errorifexists").parquet(files.join(folder, "data"))
    jobs.commit_version(spark, folder, f"{through}\n")
    return through


def _run(stream: DataFrame, checkpoint: str, mode: str, sink) -> StreamingQuery:
    """Run ``stream`` over everything available now, then stop; progress lives in ``checkpoint``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = sink(writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# discovered components per device and kind ---------------------------------------------
COMPONENT_COUNT_SCHEMA = T.StructType([
    T.StructField("device_fk", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("components", T.LongType()),
])


def component_counts_stream(feed: DataFrame) -> DataFrame:
    """Running distinct components per (device, kind); replays of a component_pk never count.

    Deduplication keeps every seen component_pk in the state store, since a
    replay can arrive weeks after the original; the state is spread across
    executors by key.
    """
    return (
        feed.dropDuplicates(["component_pk"])
        .filter(F.col("device_fk").isNotNull())
        .groupBy("device_fk", "kind")
        .agg(F.count(F.lit(1)).alias("components"))
    )


def stream_discovery_counts(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Process the component feed available now into the counts table and return the counts."""
    from assetlens.sources.schemas import COMPONENTS

    stream = component_counts_stream(read_feed(spark, feed_dir, COMPONENTS, files_per_trigger))
    _run(stream, checkpoint, "update", lambda w: w.foreachBatch(changelog_writer(table)))
    return read_changelog(spark, table, COMPONENT_COUNT_SCHEMA, ["device_fk", "kind"]).select(
        "device_fk", "kind", "components"
    )


# current-state mount table ----------------------------------------------------------------
def mount_upsert_writer(table: str):
    """foreachBatch upsert: the best row per mount of the batch goes to its own changelog folder.

    Reading takes the best row per mount over all batches by the same ranking,
    so a late row never replaces a newer one, batches may be applied in any
    order, and a replayed batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        best = latest_per_key(batch, "mountpoint_pk", MOUNT_ORDER)
        best.write.mode("append").parquet(files.join(table, f"{BATCH_COL}={batch_id}"))

    return write


def read_mount_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-state mount table: the best row per mountpoint_pk over the base and later batches."""
    from assetlens.sources.schemas import MOUNTPOINTS

    if not files.exists(spark, table):
        return spark.createDataFrame([], MOUNTPOINTS)
    log, base = _batches_after(spark, table, MOUNTPOINTS)
    rows = log if base is None else log.unionByName(base)
    return latest_per_key(rows.drop(BATCH_COL), "mountpoint_pk", MOUNT_ORDER)


def compact_mount_table(spark: SparkSession, table: str) -> int:
    """Write the current mount table as a new committed base version; returns the last batch it covers."""
    from assetlens.sources import jobs
    from assetlens.sources.schemas import MOUNTPOINTS

    batch_ids = [int(n.split("=", 1)[1]) for n in files.list_names(spark, table) if n.startswith(f"{BATCH_COL}=")]
    if not batch_ids:
        return -1
    through = max(batch_ids)
    log, base = _batches_after(spark, table, MOUNTPOINTS)
    rows = log.filter(F.col(BATCH_COL) <= through)
    rows = rows if base is None else rows.unionByName(base)
    state = latest_per_key(rows.drop(BATCH_COL), "mountpoint_pk", MOUNT_ORDER).withColumn(
        BATCH_COL, F.lit(through).cast("long")
    )
    folder = jobs.new_version(spark, files.join(table, BASE))
    state.write.mode("errorifexists").parquet(files.join(folder, "data"))
    jobs.commit_version(spark, folder, f"{through}\n")
    return through


def stream_mount_latest(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Upsert the mount feed available now into the current-state table and return the table."""
    from assetlens.sources.schemas import MOUNTPOINTS

    stream = read_feed(spark, feed_dir, MOUNTPOINTS, files_per_trigger)
    _run(stream, checkpoint, "append", lambda w: w.foreachBatch(mount_upsert_writer(table)))
    return read_mount_table(spark, table)


# DNS changes per hour -----------------------------------------------------------------------
LATENESS = "3 days 1 hour"  # rows arrive up to three days late; one hour of margin


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``: ``changed`` as a TIMESTAMP, which watermarks need.

    ``changed`` is UTC. It is converted by its distance from the epoch, so the
    session's time zone and its clock changes play no part.
    """
    seconds = "cast(cast(changed - TIMESTAMP_NTZ'1970-01-01 00:00:00' as interval second) as decimal(18, 6))"
    return records.withColumn("event_time", F.expr(f"timestamp_micros(cast({seconds} * 1000000 as bigint))"))


def hourly_changes(records: DataFrame) -> DataFrame:
    """Changes per (hour, type) of DNS records carrying ``event_time`` (stream or batch)."""
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(w.start))")
    return (
        records.groupBy(F.window("event_time", "1 hour").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(start.alias("window_start"), "type", "changes")
    )


def stream_dns_changes_hourly(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                              files_per_trigger: int = 1, flush: bool = True) -> DataFrame:
    """Count record changes per hour and type; each window is written once the watermark passes it.

    The watermark trails the newest change by ``LATENESS``, so a window is
    final (no late row can still fall into it) when it is written. When the
    feed is complete, ``flush`` adds the windows the watermark has not passed
    yet. Windows close in time order, so every window up to the newest
    written one is closed; the open ones are counted from the feed's rows
    after it (a pushed-down filter on ``changed``).
    """
    from assetlens.sources.schemas import DNS_RECORDS

    feed = with_event_time(read_feed(spark, feed_dir, DNS_RECORDS, files_per_trigger)).withWatermark(
        "event_time", LATENESS
    )
    _run(hourly_changes(feed), checkpoint, "append", lambda w: w.format("parquet").option("path", table))
    schema = "window_start timestamp_ntz, type string, changes long"
    closed = spark.read.schema(schema).parquet(table)
    if not flush:
        return closed
    newest = closed.agg(F.max("window_start")).first()[0]
    rows = with_event_time(spark.read.schema(DNS_RECORDS).parquet(feed_dir))
    if newest is None:
        return hourly_changes(rows)
    after = F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    return closed.unionByName(hourly_changes(rows.filter(F.col("changed") >= after)))


# address first and last seen ----------------------------------------------------------------
BINDING_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("device_fk", T.LongType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("bindings", T.LongType()),
])


def binding_stream(feed: DataFrame) -> DataFrame:
    """Running first/last sighting and row count per (host, device); NULL device is its own key.

    Keying the state by (host, device) rather than by host keeps a host bound
    on a third of all devices spread over many state keys.
    """
    return feed.groupBy(host_part(F.col("ip_address")).alias("host"), "device_fk").agg(
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
        F.count(F.lit(1)).alias("bindings"),
    )


def host_sightings(bindings: DataFrame) -> DataFrame:
    """Roll (host, device) sightings up to one row per host."""
    return bindings.groupBy("host").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("bindings").cast("long").alias("bindings"),
        F.count("device_fk").alias("devices"),
    )


def stream_ip_first_seen(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Process the address feed available now and return per-host first/last seen, bindings, devices."""
    from assetlens.sources.schemas import IP_ADDRESSES

    stream = binding_stream(read_feed(spark, feed_dir, IP_ADDRESSES, files_per_trigger))
    _run(stream, checkpoint, "update", lambda w: w.foreachBatch(changelog_writer(table)))
    return host_sightings(read_changelog(spark, table, BINDING_SCHEMA, ["host", "device_fk"]))


# software appearing on a device for the first time ---------------------------------------------
FIRST_INSTALL_SCHEMA = T.StructType([
    T.StructField("device_fk", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
])


def first_install_stream(feed: DataFrame) -> DataFrame:
    """Running earliest discovery per (device, software title); a late earlier row lowers it."""
    return (
        feed.filter((F.col("kind") == "software") & F.col("device_fk").isNotNull() & F.col("name").isNotNull())
        .groupBy("device_fk", "name")
        .agg(F.min("discovered_at").alias("first_seen"))
    )


def new_pairs_per_day(first_installs: DataFrame) -> DataFrame:
    """Per UTC day: titles new on a device that day and the devices they appeared on."""
    return first_installs.groupBy(F.to_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_pairs"), F.countDistinct("device_fk").alias("devices")
    )


def stream_new_software_daily(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                              files_per_trigger: int = 1) -> DataFrame:
    """Process the component feed available now and return new (device, title) pairs per day."""
    from assetlens.sources.schemas import COMPONENTS

    stream = first_install_stream(read_feed(spark, feed_dir, COMPONENTS, files_per_trigger))
    _run(stream, checkpoint, "update", lambda w: w.foreachBatch(changelog_writer(table)))
    return new_pairs_per_day(read_changelog(spark, table, FIRST_INSTALL_SCHEMA, ["device_fk", "name"]))
