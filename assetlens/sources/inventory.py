"""Loading the raw inventory and deriving the report's relations from it.

``Inventory`` wraps one DataFrame per raw table and exposes the derived
relations (current mounts, de-replayed components, exploded lifecycle and
purchase lines, location roles, ...) as lazily built DataFrames. Nothing is
collected; every property is a logical plan that Catalyst prunes and pushes
down into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assetlens.functions import files, latest_per_key
from assetlens.sources.schemas import FEED_TABLES, RAW_TABLES, check_schema


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a raw table under ``root``: ``<root>/<name>.<fmt>``, or ``<root>/<name>``."""
    candidate = files.join(root, f"{name}.{fmt}")
    return candidate if files.exists(spark, candidate) else files.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema (or ``schema``); fail on a missing column or wrong type.

    The stored schema comes from file metadata only (no data is scanned). The
    declared columns are then selected, so extra stored columns are ignored.
    """
    declared = schema or (RAW_TABLES | FEED_TABLES)[name]
    path = table_path(spark, root, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(name, declared, df.schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
    reader = spark.read.schema(declared).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"', mode="FAILFAST")
    return reader.load(path)


class LazyTables(Mapping):
    """The raw tables under a folder, each read and schema-checked the first time it is used.

    A job that touches two tables pays for opening two, not all twelve.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", schemas: Mapping[str, StructType] | None = None):
        self._spark, self._root, self._fmt, self._schemas = spark, root, fmt, schemas or {}
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._loaded:
            self._loaded[name] = read_table(self._spark, self._root, name, self._fmt, self._schemas.get(name))
        return self._loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


class Inventory:
    """The raw inventory tables and the relations the report derives from them."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        missing = sorted(set(RAW_TABLES) - set(tables))
        if missing:
            raise KeyError(f"inventory lacks tables: {', '.join(missing)}")
        self.tables = tables
        self.stored: dict[str, DataFrame] = {}  # relations written by ``shared``
        self.only_devices: DataFrame | None = None  # column device_fk: the devices whose own mounts count

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, fmt: str = "parquet", schemas: Mapping[str, StructType] | None = None
    ) -> "Inventory":
        """The inventory under ``root``; each table is opened and checked when first used.

        ``schemas`` replaces the declared schema of single tables.
        """
        return cls(LazyTables(spark, root, fmt, schemas))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Inventory":
        """Inventory from some tables; absent ones are empty DataFrames of the declared schema."""
        tables = {}
        for name, schema in RAW_TABLES.items():
            tables[name] = frames[name] if name in frames else spark.createDataFrame([], schema)
        return cls(tables)

    def shared(self, *names: str) -> "Inventory":
        """A copy whose busiest derived relations, or those named, are materialised once and then reused.

        Current mounts, de-replayed components and mount bridge rows each feed
        several parts of the report; writing each once as a Parquet table in
        the shared checkpoint folder runs its deduplication shuffle once
        instead of once per consumer, and readers still prune columns.
        Relations that this inventory already shares are not written again.
        """
        from assetlens.functions.work import materialize

        stored = dict(self.stored)
        for name in names or ("mounts", "components", "mount_bridge"):
            if name not in stored:
                stored[name] = materialize(getattr(self, name), name.replace("_", "-"), "zstd")
        return self.with_relations(stored)

    def with_relations(self, relations: Mapping[str, DataFrame], only_devices: DataFrame | None = None) -> "Inventory":
        """A copy that takes some derived relations as given, and with ``only_devices`` only these devices' own mounts."""
        out = Inventory(self.tables)
        out.stored = dict(relations)
        out.__dict__.update(relations)
        out.only_devices = self.only_devices if only_devices is None else only_devices
        return out

    # raw tables -----------------------------------------------------------
    @property
    def devices(self) -> DataFrame:
        return self.tables["devices"]

    @property
    def mountpoints(self) -> DataFrame:
        """The mount feed as delivered, repeated observations included."""
        return self.tables["mountpoints"]

    @property
    def device_resources(self) -> DataFrame:
        return self.tables["device_resources"]

    @property
    def ip_addresses(self) -> DataFrame:
        return self.tables["ip_addresses"]

    @property
    def dns_records(self) -> DataFrame:
        return self.tables["dns_records"]

    @property
    def raw_components(self) -> DataFrame:
        """The discovery feed as delivered, replays included."""
        return self.tables["components"]

    @property
    def cloud_instances(self) -> DataFrame:
        return self.tables["cloud_instances"]

    @property
    def purchase_orders(self) -> DataFrame:
        return self.tables["purchase_orders"]

    @property
    def vendors(self) -> DataFrame:
        return self.tables["vendor_catalog"]

    @property
    def models(self) -> DataFrame:
        return self.tables["models"]

    @property
    def operating_systems(self) -> DataFrame:
        return self.tables["operating_systems"]

    @property
    def locations(self) -> DataFrame:
        return self.tables["locations"]

    # derived relations ----------------------------------------------------
    @cached_property
    def mounts(self) -> DataFrame:
        """Current mounts: the latest observation per mountpoint_pk.

        Latest by last_edited, then larger free_capacity (NULL lowest).
        """
        return current_mounts(self.mountpoints)

    def mounts_with(self, *columns: str) -> DataFrame:
        """Current mounts with some of their columns, so that a scan and its shuffle carry no others."""
        if "mounts" in self.__dict__:  # already derived
            mounts = self.mounts.select("mountpoint_pk", *columns)
            if self.only_devices is None or "device_fk" not in columns:
                return mounts
            return mounts.join(self.only_devices, "device_fk", "left_semi")
        return current_mounts(self.mountpoints.select(*dict.fromkeys(("mountpoint_pk", *MOUNT_ORDER, *columns))))

    @cached_property
    def components(self) -> DataFrame:
        """The discovery feed with replays removed: one row per component_pk."""
        return dedup_components(self.raw_components)

    def components_of(self, kind: str) -> DataFrame:
        """Components of one kind ('software', 'service', 'appcomp', 'share', 'part')."""
        if "components" in self.__dict__:  # already deduplicated
            return self.components.filter(F.col("kind") == kind)
        # copies agree in every column, so the filter may come first and reach the scan
        return dedup_components(self.raw_components.filter(F.col("kind") == kind))

    @cached_property
    def resources(self) -> DataFrame:
        """Distinct bridge rows."""
        return self.device_resources.distinct()

    @cached_property
    def mount_bridge(self) -> DataFrame:
        """Distinct bridge rows that link a device to a mount."""
        return (
            self.device_resources.filter(F.lower("relation") == "mountpoint")
            .distinct()
            .select("device_fk", F.col("resource_fk").alias("mountpoint_pk"))
        )

    @cached_property
    def lifecycle(self) -> DataFrame:
        """One row per lifecycle entry: os_pk, version, eol, eos."""
        return self.operating_systems.select(
            "os_pk", F.explode("lifecycle").alias("e")
        ).select("os_pk", "e.version", "e.eol", "e.eos")

    @cached_property
    def line_items(self) -> DataFrame:
        """One row per purchase line with its order's columns."""
        return self.purchase_orders.select(
            "purchase_pk", "po_date", F.col("cost").alias("po_cost"), "order_no", "cc_code",
            "cc_description", F.explode("line_items").alias("li"),
        ).select(
            "purchase_pk", "po_date", "po_cost", "order_no", "cc_code", "cc_description",
            F.col("li.purchaselineitem_pk").alias("purchaselineitem_pk"),
            F.col("li.cost").alias("line_cost"),
            F.col("li.device_fks").alias("device_fks"),
        )

    @cached_property
    def line_item_devices(self) -> DataFrame:
        """One row per entry of a line's device list, repeats kept."""
        return self.line_items.select(
            "purchaselineitem_pk", "purchase_pk", F.explode("device_fks").alias("device_fk")
        )

    @cached_property
    def dns_zones(self) -> DataFrame:
        """Distinct (dnszone_pk, name) of records whose zone still exists."""
        return (
            self.dns_records.filter(F.col("zone_name").isNotNull())
            .select(F.col("dnszone_fk").alias("dnszone_pk"), F.col("zone_name").alias("name"))
            .distinct()
        )

    def locations_of(self, kind: str) -> DataFrame:
        """Locations of one kind ('building', 'room' or 'rack')."""
        return self.locations.filter(F.col("kind") == kind)

    def models_of(self, model_class: str) -> DataFrame:
        """Models of one class ('hardware' or 'part')."""
        return self.models.filter(F.col("model_class") == model_class)

    def relations(self) -> dict[str, DataFrame]:
        """The report's 23 input relations, by name."""
        return {name: derive(self) for name, derive in RELATIONS.items()}


#: The report's input relations: name -> how the inventory derives it. Only a relation that is derived opens its table.
RELATIONS: dict[str, Callable[[Inventory], DataFrame]] = {
    "device": lambda inv: inv.devices,
    "software": lambda inv: inv.components_of("software"),
    "services": lambda inv: inv.components_of("service"),
    "app_components": lambda inv: inv.components_of("appcomp"),
    "network_shares": lambda inv: inv.components_of("share"),
    "parts": lambda inv: inv.components_of("part"),
    "mounts": lambda inv: inv.mounts,
    "resources": lambda inv: inv.resources,
    "ip_addresses": lambda inv: inv.ip_addresses,
    "dns_records": lambda inv: inv.dns_records,
    "dns_zones": lambda inv: inv.dns_zones,
    "part_models": lambda inv: inv.models_of("part"),
    "hardware": lambda inv: inv.models_of("hardware"),
    "vendors": lambda inv: inv.vendors,
    "os": lambda inv: inv.operating_systems,
    "lifecycle": lambda inv: inv.lifecycle,
    "rooms": lambda inv: inv.locations_of("room"),
    "racks": lambda inv: inv.locations_of("rack"),
    "buildings": lambda inv: inv.locations_of("building"),
    "cloud_instances": lambda inv: inv.cloud_instances,
    "purchases": lambda inv: inv.purchase_orders,
    "purchase_line_items": lambda inv: inv.line_items,
    "line_item_devices": lambda inv: inv.line_item_devices,
}


def relation_counts(inv: Inventory) -> DataFrame:
    """(relation, rows) of the raw tables and the derived relations, each raw table read once.

    Relations that leave out repeated rows are counted from their keys alone.
    """
    one = F.count(F.lit(1))

    def repeats(table: DataFrame, *keys: str) -> DataFrame:
        """One row for each different key, with the number of rows that have it."""
        return table.groupBy(*keys).agg(one.alias("n"))

    def entries(lists: str) -> Column:
        return F.coalesce(F.sum(F.expr(lists)), F.lit(0))

    def kinds(column: str, names: dict[str, str]) -> dict[str, Column]:
        return {relation: F.count_if(F.col(column) == kind) for relation, kind in names.items()}

    total = F.coalesce(F.sum("n"), F.lit(0))
    # copies of a component agree in every column
    components = inv.raw_components.groupBy("component_pk").agg(one.alias("n"), F.first("kind").alias("kind"))
    component_kinds = {"software": "software", "services": "service", "app_components": "appcomp", "network_shares": "share", "parts": "part"}
    line_items = "if(line_items is null, 0, size(line_items))"
    line_devices = "aggregate(line_items, 0L, (n, l) -> n + if(l.device_fks is null, 0, size(l.device_fks)))"
    counted = [
        (inv.devices, {"devices": one, "device": one}),
        (repeats(inv.mountpoints, "mountpoint_pk"), {"mountpoints": total, "mounts": one}),
        (repeats(inv.device_resources, *inv.device_resources.columns), {"device_resources": total, "resources": one}),
        (inv.ip_addresses, {"ip_addresses": one}),
        (repeats(inv.dns_records, "dnszone_fk", "zone_name"), {"dns_records": total, "dns_zones": F.count("zone_name")}),
        (components, {"components": total} | kinds("kind", component_kinds)),
        (inv.cloud_instances, {"cloud_instances": one}),
        (inv.purchase_orders, {"purchase_orders": one, "purchases": one, "purchase_line_items": entries(line_items), "line_item_devices": entries(line_devices)}),
        (inv.vendors, {"vendor_catalog": one, "vendors": one}),
        (inv.models, {"models": one} | kinds("model_class", {"part_models": "part", "hardware": "hardware"})),
        (inv.operating_systems, {"operating_systems": one, "os": one, "lifecycle": entries("if(lifecycle is null, 0, size(lifecycle))")}),
        (inv.locations, {"locations": one} | kinds("kind", {"rooms": "room", "racks": "rack", "buildings": "building"})),
    ]
    listed = [
        table.agg(*(count.cast("long").alias(name) for name, count in counts.items())).select(
            F.inline(F.array(*(F.struct(F.lit(name).alias("relation"), F.col(name).alias("rows")) for name in counts)))
        )
        for table, counts in counted
    ]
    return reduce(DataFrame.unionByName, listed)


MOUNT_ORDER = ("last_edited", "free_capacity")


def current_mounts(mountpoints: DataFrame) -> DataFrame:
    """Latest observation per mountpoint_pk (last_edited, then free_capacity; NULLs lowest)."""
    return latest_per_key(mountpoints, "mountpoint_pk", MOUNT_ORDER)


def dedup_components(components: DataFrame) -> DataFrame:
    """One row per component_pk; rows sharing a key are exact replays."""
    return components.dropDuplicates(["component_pk"])
