"""The relational building blocks of the report, each as a query over the inventory.

Every block the all-devices report is made of (projections with display
names, filters under SQL's three-valued logic, the join shapes, the list and
count aggregates, deduplication, the sort and the union) is available on its
own here, as a function of (spark, folder of the raw tables). They reuse the
same helpers as the report, so a block and the report can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions import LIST_SEP, REMOTE_FS, mb_to_gb, sorted_list
from assetlens.functions.columns import UNC_PREFIX
from assetlens.functions.work import work_dir
from assetlens.operators import storage
from assetlens.operators.enrich import CPU_TYPE_ID
from assetlens.plans.report import REPORT_COLUMNS, all_devices
from assetlens.sources import jobs
from assetlens.sources.inventory import Inventory, relation_counts


def _inv(spark: SparkSession, root: str) -> Inventory:
    return Inventory.load(spark, root)


# sources and sinks -----------------------------------------------------------
def scan_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables, register them and the derived relations as views; rows per view."""
    inv = _inv(spark, root)
    jobs.register_views(spark, inv)
    return relation_counts(inv)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the report as a folder of CSV files, each with a header, and read it back with the report's schema."""
    report = all_devices(_inv(spark, root))
    path = jobs.write_csv(report, work_dir(spark, "report-csv") + "/report")
    return jobs.read_csv(spark, path, report.schema)


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Run the saved report query into a timestamped snapshot folder and read the snapshot back."""
    from assetlens.plans.queries import saved_query

    inv = _inv(spark, root)
    out = work_dir(spark, "snapshots")
    path = jobs.export_snapshot(spark, saved_query("all_devices"), out, inv)
    return jobs.read_csv(spark, path, all_devices(inv).schema)


# projections and filters ---------------------------------------------------------
def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Device columns under their display names, spaces and parentheses included."""
    d = _inv(spark, root).devices
    cols = [(h, src) for h, src in REPORT_COLUMNS if src in d.columns]
    return d.select(*[F.col(src).alias(h) for h, src in cols])


def project_star_literal(spark: SparkSession, root: str) -> DataFrame:
    """All columns of the Windows-style mounts plus a constant family tag."""
    return storage.windows_mounts(_inv(spark, root)).select("*", F.lit("WIN").alias("mp_type"))


def cte_composition(spark: SparkSession, root: str) -> DataFrame:
    """Local Windows GB per device as named intermediate results (WITH) in Spark SQL over the views."""
    return jobs.run_sql(spark, """
        WITH bridged AS (
          SELECT r.device_fk, m.mountpoint, m.label, m.filesystem, m.capacity, m.free_capacity
          FROM mounts m JOIN resources r
            ON lower(r.relation) = 'mountpoint' AND r.resource_fk = m.mountpoint_pk
          WHERE r.device_fk IS NOT NULL),
        local_drives AS (
          SELECT * FROM bridged WHERE mountpoint = label AND contains(mountpoint, ':') AND filesystem IS NULL)
        SELECT device_fk, coalesce(sum(capacity div 1024), 0) AS local_gb,
               coalesce(sum(free_capacity div 1024), 0) AS local_free_gb
        FROM local_drives GROUP BY device_fk
    """, _inv(spark, root))


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Current mounts of a network filesystem type, compared lower-cased; NULL types excluded."""
    return _inv(spark, root).mounts.filter(F.lower("fstype_name").isin(*REMOTE_FS))


def filter_not_like(spark: SparkSession, root: str) -> DataFrame:
    """Current mounts whose filesystem does not start with two backslashes; NULL excluded."""
    return _inv(spark, root).mounts.filter(~F.col("filesystem").startswith(UNC_PREFIX))


def filter_position(spark: SparkSession, root: str) -> DataFrame:
    """Current mounts whose mount point contains a drive colon (1-based position above 0)."""
    return _inv(spark, root).mounts.filter(F.instr("mountpoint", ":") > 0)


def filter_null_logic(spark: SparkSession, root: str) -> DataFrame:
    """Bridged mounts with their family under three-valued logic: label NULL or different is Unix-like.

    A NULL mount point with a label is in neither family (the comparison is
    unknown), so it gets a NULL family.
    """
    m = storage.bridged_mounts(_inv(spark, root))
    family = (
        F.when(F.col("mountpoint") == F.col("label"), "WIN")
        .when(F.col("label").isNull() | (F.col("mountpoint") != F.col("label")), "NIX")
    )
    return m.select("mountpoint_pk", "device_fk", "mountpoint", "label", family.alias("family"))


def filter_having(spark: SparkSession, root: str) -> DataFrame:
    """Devices with more than one local disk: a filter on an aggregate."""
    from assetlens.operators.discovery import local_disk_count

    return local_disk_count(_inv(spark, root)).filter(F.col("n") > 1)


# joins ---------------------------------------------------------------------------
def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Current mounts joined to mount bridge rows (relation 'mountpoint' in any case)."""
    return storage.bridged_mounts(_inv(spark, root))


def join_left_on_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every part with its CPU model name; the type filter sits in the join, so other parts keep a NULL."""
    inv = _inv(spark, root)
    cpus = inv.models_of("part").filter(F.col("type_id") == CPU_TYPE_ID).select(
        F.col("model_pk"), F.col("name").alias("cpu_model")
    )
    return inv.components_of("part").join(cpus, F.col("model_fk") == F.col("model_pk"), "left").select(
        "component_pk", "device_fk", "model_fk", "cpu_model"
    )


def correlated_count(spark: SparkSession, root: str) -> DataFrame:
    """Per device, mounts and addresses as correlated scalar counts in Spark SQL (0 when none)."""
    return jobs.run_sql(spark, """
        SELECT d.device_pk,
               (SELECT count(1) FROM mounts m WHERE m.device_fk = d.device_pk) AS mounts,
               (SELECT count(1) FROM ip_addresses i WHERE i.device_fk = d.device_pk) AS ip_addresses
        FROM device d
    """, _inv(spark, root))


# aggregates and deduplication ------------------------------------------------------
def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Discovered components per device and kind, replays removed."""
    comp = _inv(spark, root).components.filter(F.col("device_fk").isNotNull())
    return comp.groupBy("device_fk", "kind").agg(F.count(F.lit(1)).alias("n"))


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Whole GB of current mounts per device, truncated per mount; NULL when all capacities are."""
    m = _inv(spark, root).mounts_with("device_fk", "capacity").filter(F.col("device_fk").isNotNull())
    return m.groupBy("device_fk").agg(F.sum(mb_to_gb(F.col("capacity"))).cast("long").alias("capacity_gb"))


def agg_string(spark: SparkSession, root: str) -> DataFrame:
    """Per device, its interface labels sorted and joined with ' | ', repeats kept; NULL when none."""
    ips = _inv(spark, root).ip_addresses.filter(F.col("device_fk").isNotNull())
    return ips.groupBy("device_fk").agg(sorted_list(F.col("label")).alias("labels"))


def agg_distinct_then_string(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (device, filesystem) pairs first, then one sorted ' | ' list per device."""
    pairs = _inv(spark, root).mounts_with("device_fk", "filesystem").filter(F.col("device_fk").isNotNull()).select("device_fk", "filesystem").distinct()
    return pairs.groupBy("device_fk").agg(sorted_list(F.col("filesystem"), LIST_SEP).alias("mount_points"))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """The resource bridge without repeated rows (NULLs compare equal)."""
    return _inv(spark, root).resources


def distinct_on(spark: SparkSession, root: str) -> DataFrame:
    """One row per mount: the newest observation (then larger free space, then the other columns)."""
    return _inv(spark, root).mounts


def order_by(spark: SparkSession, root: str) -> DataFrame:
    """Devices sorted by name ascending with NULL names last, ties by key."""
    d = _inv(spark, root).devices.select("device_pk", "name")
    return d.orderBy(F.col("name").asc_nulls_last(), F.col("device_pk").asc())

