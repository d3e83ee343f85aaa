"""Device history: the periods in which each device's record stayed the same.

Changes arrive late, repeatedly and in any order, so periods cannot be extended
from the newest one only. The changes themselves are kept beside the history,
and each application rebuilds the periods of the devices it brings news of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions import files
from assetlens.functions.work import materialize
from assetlens.sources.inventory import Inventory
from assetlens.sources.jobs import COMMIT_MARKER, read_table_version, table_versions, write_table

MOVEMENTS = (
    "month date, building_pk bigint, building_name string, opening bigint, added bigint, moved_in bigint, moved_out bigint, removed bigint, closing bigint"
)
STATE = ("name", "service_level", "in_service", "os_fk", "os_version", "calculated_rack_fk")


def device_periods(changes: DataFrame) -> DataFrame:
    """One row per device and unbroken period of equal state, from all changes of the devices.

    Of changes at one moment the one with the largest key counts. ``valid_to``
    is NULL while a period still holds.
    """
    latest = F.max(F.struct("change_pk", "op", F.struct(*STATE).alias("state"))).alias("change")
    moments = changes.groupBy("device_fk", "changed_at").agg(latest).select("device_fk", "changed_at", "change.op", "change.state")
    in_order = Window.partitionBy("device_fk").orderBy("changed_at")
    before = moments.withColumn("op_before", F.lag("op").over(in_order)).withColumn("state_before", F.lag("state").over(in_order))
    held = F.coalesce(F.col("op_before") == "upsert", F.lit(False))
    begins = (F.col("op") == "upsert") & ~(held & F.col("state").eqNullSafe(F.col("state_before")))
    turns = before.filter(begins | ((F.col("op") == "delete") & held))
    return turns.withColumn("valid_to", F.lead("changed_at").over(in_order)).filter("op = 'upsert'").select(
        "device_fk", F.col("changed_at").alias("valid_from"), "valid_to", "state.*"
    )


def building_movements_monthly(changes: DataFrame, inv: Inventory) -> DataFrame:
    """Per month and building, the devices there at its start and end, and those that came or went.

    A device in the inventory stands in the building that its rack leads to,
    or in building NULL. Only the month in which a device comes, moves or goes
    gets a row from it; the counts of a building are running sums over months.
    """
    def month(moment: str) -> Column:
        return 12 * F.year(moment) + F.month(moment) - 1

    # the first moments of all months, and of the month after the last one, by number
    span = changes.agg(F.min(month("changed_at")), F.max(month("changed_at")) + 1).first()
    if span[0] is None:
        return changes.sparkSession.createDataFrame([], MOVEMENTS)
    first, last = span
    racks = inv.locations_of("rack").select(F.col("location_pk").alias("calculated_rack_fk"), F.col("parent_fk").alias("room_fk"))
    rooms = inv.locations_of("room").select(F.col("location_pk").alias("room_fk"), F.col("parent_fk").alias("building_fk"))
    buildings = inv.locations_of("building").select(F.col("location_pk").alias("building_pk"), F.col("name").alias("building_name"))
    placed = device_periods(changes).join(racks, "calculated_rack_fk", "left").join(rooms, "room_fk", "left")
    placed = placed.join(buildings.select("building_pk"), F.col("building_fk") == F.col("building_pk"), "left")

    def starts_month(moment: str) -> Column:
        return F.col(moment) == F.date_trunc("month", moment).cast("timestamp_ntz")

    # the first and last moments at which the period holds; most short ones hold at none
    begin = month("valid_from") + F.when(starts_month("valid_from"), 0).otherwise(1)
    end = F.when(F.col("valid_to").isNull(), last).otherwise(month("valid_to") - F.when(starts_month("valid_to"), 1).otherwise(0))
    seen = placed.select("device_fk", "building_pk", begin.alias("begin"), end.alias("end")).filter("begin <= end")
    in_order = Window.partitionBy("device_fk").orderBy("begin")
    seen = seen.select(
        "*", F.lag("end").over(in_order).alias("end_before"), F.lag("building_pk").over(in_order).alias("building_before"),
        F.lead("begin").over(in_order).alias("begin_next"), F.lead("building_pk").over(in_order).alias("building_next"),
    )
    follows = F.coalesce(F.col("end_before") == F.col("begin") - 1, F.lit(False))
    goes_on = F.coalesce(F.col("begin_next") == F.col("end") + 1, F.lit(False))
    came = F.when(F.col("begin") == first, "opening").when(~follows, "added").when(~F.col("building_pk").eqNullSafe(F.col("building_before")), "moved_in")
    went = F.when(F.col("end") == last, None).when(~goes_on, "removed").when(~F.col("building_pk").eqNullSafe(F.col("building_next")), "moved_out")
    arrival = F.struct(F.greatest(F.col("begin") - 1, F.lit(first)).alias("month"), came.alias("what"))
    events = seen.select("building_pk", F.inline(F.array(arrival, F.struct(F.col("end").alias("month"), went.alias("what")))))
    kinds = ("opening", "added", "moved_in", "moved_out", "removed")
    counted = events.filter("what is not null").groupBy("building_pk", "month").agg(*(F.count_if(F.col("what") == kind).alias(kind) for kind in kinds))
    every = counted.select("building_pk").distinct().select("building_pk", F.explode(F.sequence(F.lit(first), F.lit(last - 1))).alias("month"), *(F.lit(0).cast("long").alias(k) for k in kinds))
    monthly = counted.unionByName(every).groupBy("building_pk", "month").agg(*(F.sum(kind).alias(kind) for kind in kinds))
    so_far = Window.partitionBy("building_pk").orderBy("month")
    closing = F.sum(F.expr("opening + added + moved_in - moved_out - removed")).over(so_far)
    monthly = monthly.withColumn("closing", closing).withColumn("opening", F.expr("closing - added - moved_in + moved_out + removed"))
    named = monthly.filter("opening > 0 or closing > 0").join(buildings, "building_pk", "left")
    return named.withColumn("month", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).select(
        "month", "building_pk", "building_name", "opening", "added", "moved_in", "moved_out", "removed", "closing"
    )


def apply_device_changes(changes: DataFrame, table: str) -> DataFrame:
    """Bring the history under ``table`` up to date with ``changes`` and return it.

    Any split, order or repetition of the changes leads to the same history;
    changes that are all known leave the table as it is. The history is written
    before the changes are filed, so a stopped run is simply repeated.
    """
    spark = changes.sparkSession
    log, history = files.join(table, "changes"), files.join(table, "history")
    versions = [files.join(log, f"v{v:06d}") for v in table_versions(spark, log)]
    parts = [files.join(v, "data") for v in versions if files.exists(spark, files.join(v, COMMIT_MARKER))]
    known = spark.read.schema(changes.schema).parquet(*parts) if parts else changes.limit(0)
    news = materialize(changes.join(known.select("change_pk"), "change_pk", "left_anti").select(*changes.columns), "device-changes")
    written = read_table_version(spark, history)
    if written is not None and news.isEmpty():
        return written
    touched = news.select("device_fk").distinct()
    periods = device_periods(known.join(touched, "device_fk", "left_semi").unionByName(news))
    if written is not None:
        periods = written.join(touched, "device_fk", "left_anti").unionByName(periods)
    result = write_table(periods, history)
    write_table(news, log)
    return result
