"""The report's headers, sort and different rows, the views a statement needs, and counts per relation."""

from __future__ import annotations

from collections import Counter

from assetlens.plans import building_blocks, queries
from assetlens.sources import jobs
from assetlens.sources.inventory import RELATIONS, Inventory
from assetlens.sources.schemas import RAW_TABLES

HEADERS = """
device_pk|Last_Discovered|Device_Name|In Service|Service_Level|Device_Type|Device Subtype|Virtual_Subtype|Device_Serial|Virtual Host
Network Device|OS_Arch|CPU Sockets|Cores Per CPU|CPU Speed|Total Cores|Hyperthreaded|RAM|OS Vendor|OS Category
OS Name|OS Version|OS Version Number|OS_End of Life|OS_End of Support|Manufacturer|Hardware Model|Asset Number|Software Discovered|Services Discovered
Application Components Discovered|Local Disk Count|Mounts Discovered|IP Addresses Discovered|Parts Discovered|BIOS Version|BIOS Revision|BIOS Release Date|Storage Room|Building Name
Room Name|Row Name|Rack Name|Size (RU)|network_shares|mount_points|vendor_fk|account|Cloud Service Provider|Cloud Service Name
Cloud Instance ID|Cloud Instance Name|Cloud Instance Type|Cloud Instance Status|Cloud Location|Cloud Notes|PO Date|PO Cost|Line Item Cost|Order Number
Cost Center|Cost Center Description|all_listener_device_ips|all_labels|DNS Records|Used Space|Total Space|Total Free Space|CPU Model|CPU Manufacturer
"""


def in_name_order(rows) -> bool:
    keys = [(r[0] is None, (r[0] or "").encode(), r[1]) for r in rows]
    return keys == sorted(keys)


def test_report_headers_order_and_different_rows(spark, odd_dir):
    report = queries.all_devices(spark, odd_dir)
    assert report.columns == HEADERS.strip().replace("\n", "|").split("|") and len(report.columns) == 70
    rows = report.collect()
    assert in_name_order([(r["Device_Name"], r["device_pk"]) for r in rows])
    assert max(Counter(rows).values()) == 1 and len(rows) > len({r["device_pk"] for r in rows})
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert all("dns_records" not in line for line in plan.splitlines() if "Aggregate [device_pk" in line)


def test_devices_are_sorted_by_name(spark, odd_dir):
    assert in_name_order([(r["name"], r["device_pk"]) for r in building_blocks.order_by(spark, odd_dir).collect()])


def test_a_statement_opens_only_the_tables_it_names(spark, sf0001):
    text = "-- not mounts\nSELECT 'software', count(*) AS n FROM device /* nor\nparts */ JOIN Buildings ON true"
    assert jobs.relation_names(text) == {"device", "buildings"}
    inv, tracker = Inventory.load(spark, sf0001), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("named-views", "views of one statement")
    try:
        assert jobs.run_sql(spark, "SELECT * FROM device", inv).columns == inv.devices.columns
        started = len(tracker.getJobIdsForGroup("named-views"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # at most the job that reads the file's schema, none that looks at addresses
    assert set(inv.tables._loaded) == {"devices"} and started <= 1


def test_counts_equal_the_relations(spark, odd_dir):
    inv = Inventory.load(spark, odd_dir)
    expected = {name: inv.tables[name].count() for name in RAW_TABLES} | {name: derive(inv).count() for name, derive in RELATIONS.items()}
    assert {r["relation"]: r["rows"] for r in building_blocks.scan_inventory(spark, odd_dir).collect()} == expected
