"""The all-devices report: every device with all enrichments in 70 named columns.

Child feeds are aggregated per device *before* they meet the device table
(counts, lists, storage, CPUs), so each join is one-to-one or one-to-few and
the expensive work runs on pre-shrunk data. Row multiplication by cloud
instances, purchase lines, lifecycle entries and storage families is part of
the report's meaning, but no two rows agree in every column: each of these
relations is reduced to different rows per device before it is joined, so the
wide rows never need comparing. The sort is by device name (NULLs last), then
device key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.operators import discovery, enrich, network, storage
from assetlens.sources.inventory import Inventory

# Output headers of the report, in order, with the internal column each comes from.
REPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("device_pk", "device_pk"),
    ("Last_Discovered", "last_edited"),
    ("Device_Name", "name"),
    ("In Service", "in_service"),
    ("Service_Level", "service_level"),
    ("Device_Type", "type"),
    ("Device Subtype", "physicalsubtype"),
    ("Virtual_Subtype", "virtualsubtype"),
    ("Device_Serial", "serial_no"),
    ("Virtual Host", "virtual_host"),
    ("Network Device", "network_device"),
    ("OS_Arch", "os_architecture"),
    ("CPU Sockets", "total_cpus"),
    ("Cores Per CPU", "core_per_cpu"),
    ("CPU Speed", "cpu_speed"),
    ("Total Cores", "total_cores"),
    ("Hyperthreaded", "hyperthreaded"),
    ("RAM", "ram_mb"),
    ("OS Vendor", "os_vendor"),
    ("OS Category", "os_category"),
    ("OS Name", "os_display_name"),
    ("OS Version", "os_version"),
    ("OS Version Number", "os_version_no"),
    ("OS_End of Life", "eol"),
    ("OS_End of Support", "eos"),
    ("Manufacturer", "manufacturer"),
    ("Hardware Model", "hardware_model"),
    ("Asset Number", "asset_no"),
    ("Software Discovered", "software"),
    ("Services Discovered", "services"),
    ("Application Components Discovered", "app_components"),
    ("Local Disk Count", "local_disks"),
    ("Mounts Discovered", "mounts"),
    ("IP Addresses Discovered", "ip_addresses"),
    ("Parts Discovered", "parts"),
    ("BIOS Version", "bios_version"),
    ("BIOS Revision", "bios_revision"),
    ("BIOS Release Date", "bios_release_date"),
    ("Storage Room", "storage_room"),
    ("Building Name", "building_name"),
    ("Room Name", "room_name"),
    ("Row Name", "row_name"),
    ("Rack Name", "rack_name"),
    ("Size (RU)", "size_ru"),
    ("network_shares", "network_shares"),
    ("mount_points", "mount_points"),
    ("vendor_fk", "vendor_fk"),
    ("account", "account"),
    ("Cloud Service Provider", "cloud_service_provider"),
    ("Cloud Service Name", "service_name"),
    ("Cloud Instance ID", "instance_id"),
    ("Cloud Instance Name", "instance_name"),
    ("Cloud Instance Type", "instance_type"),
    ("Cloud Instance Status", "status"),
    ("Cloud Location", "location"),
    ("Cloud Notes", "notes"),
    ("PO Date", "po_date"),
    ("PO Cost", "po_cost"),
    ("Line Item Cost", "line_item_cost"),
    ("Order Number", "order_no"),
    ("Cost Center", "cost_center"),
    ("Cost Center Description", "cost_center_description"),
    ("all_listener_device_ips", "ips"),
    ("all_labels", "labels"),
    ("DNS Records", "dns_records"),
    ("Used Space", "used_gb"),
    ("Total Space", "local_gb"),
    ("Total Free Space", "local_free_gb"),
    ("CPU Model", "cpu_model"),
    ("CPU Manufacturer", "cpu_manufacturer"),
)

REPORT_HEADERS = tuple(h for h, _ in REPORT_COLUMNS)


def _by_device(df: DataFrame, key: str = "device_fk") -> DataFrame:
    return df.withColumnRenamed(key, "device_pk")


def report_rows(inv: Inventory) -> DataFrame:
    """The report's rows with internal column names, before sorting; all different, as device keys are unique.

    One device frame collects everything: derived columns are expressions on
    the device row, lookups (OS, vendors, hardware, locations; fixed-size
    tables) are joined straight onto it, child feeds are first aggregated per
    device and then joined once each, and the fan-out joins (lifecycle
    entries, cloud instances, purchase links, storage families) come last.
    """
    inv = inv.shared()
    rows = enrich.with_compute(inv.devices)
    rows = enrich.with_os(rows, inv)
    rows = enrich.with_hardware(rows, inv)
    rows = enrich.with_location(rows, inv)
    per_device = [
        discovery.child_counts(inv),
        discovery.network_shares(inv),
        discovery.mount_points(inv),
        network.ip_dns_records(inv),
        enrich.cpu_parts(inv),
    ]
    for part in per_device:
        rows = rows.join(_by_device(part), "device_pk", "left")
    rows = discovery.zero_filled(rows)
    shown = {column for _, column in REPORT_COLUMNS}
    rows = enrich.with_lifecycle(rows, inv, once=True)
    rows = enrich.with_cloud(rows, inv, [c for c in enrich.CLOUD_COLUMNS if c in shown])
    rows = enrich.with_purchases(rows, inv, [c for c in enrich.PURCHASE_COLUMNS if c in shown])
    space = storage.device_storage(inv).select("device_fk", "used_gb", "local_gb", "local_free_gb").distinct()
    return rows.join(_by_device(space), "device_pk", "left")


def unsorted_report(inv: Inventory) -> DataFrame:
    """The full report's rows with the report headers in no order, for jobs that store or compare them."""
    return report_rows(inv).select(*[F.col(src).alias(h) for h, src in REPORT_COLUMNS])


def all_devices(inv: Inventory) -> DataFrame:
    """The full report: different rows with the report headers, sorted by device name."""
    return unsorted_report(inv).orderBy(F.col("Device_Name").asc_nulls_last(), F.col("device_pk").asc())
