"""Every inventory job as a function of (spark, folder of the raw tables).

Each function loads the raw inventory from ``root`` with the declared
schemas and returns the job's result as a DataFrame (a lazy plan, except for
jobs that must write tables first). Jobs that write take their output folder
from the session's shared checkpoint folder, so they run unchanged on a
cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from assetlens.functions.work import work_dir
from assetlens.operators import anomalies, census, device_types, discovery, duplicates, enrich, history, network
from assetlens.operators import purchases, quality, software, storage
from assetlens.plans import report
from assetlens.sources import jobs
from assetlens.sources.inventory import Inventory, read_table
from assetlens.sources.schemas import MOUNTPOINTS_DECIMAL


def _inv(spark: SparkSession, root: str) -> Inventory:
    return Inventory.load(spark, root)


# report pieces ---------------------------------------------------------------
def discovery_counts(spark: SparkSession, root: str) -> DataFrame:
    return discovery.discovery_counts(_inv(spark, root))


def local_disk_count(spark: SparkSession, root: str) -> DataFrame:
    return discovery.local_disk_count(_inv(spark, root))


def network_shares(spark: SparkSession, root: str) -> DataFrame:
    return discovery.network_shares(_inv(spark, root))


def mount_points(spark: SparkSession, root: str) -> DataFrame:
    return discovery.mount_points(_inv(spark, root))


def windows_mounts(spark: SparkSession, root: str) -> DataFrame:
    return storage.windows_mounts(_inv(spark, root))


def windows_storage(spark: SparkSession, root: str) -> DataFrame:
    return storage.windows_storage(_inv(spark, root))


def unix_mounts(spark: SparkSession, root: str) -> DataFrame:
    return storage.unix_mounts(_inv(spark, root))


def unix_storage(spark: SparkSession, root: str) -> DataFrame:
    return storage.unix_storage(_inv(spark, root))


def device_storage(spark: SparkSession, root: str) -> DataFrame:
    return storage.device_storage(_inv(spark, root))


def ip_dns_records(spark: SparkSession, root: str) -> DataFrame:
    return network.ip_dns_records(_inv(spark, root))


def ip_dns_pairs(spark: SparkSession, root: str) -> DataFrame:
    return network.ip_dns_pairs(_inv(spark, root))


def cpu_parts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.cpu_parts(_inv(spark, root))


def compute_profile(spark: SparkSession, root: str) -> DataFrame:
    return enrich.compute_profile(_inv(spark, root))


def os_profile(spark: SparkSession, root: str) -> DataFrame:
    return enrich.os_profile(_inv(spark, root))


def os_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return enrich.os_lifecycle(_inv(spark, root))


def hardware_profile(spark: SparkSession, root: str) -> DataFrame:
    return enrich.hardware_profile(_inv(spark, root))


def device_location(spark: SparkSession, root: str) -> DataFrame:
    return enrich.device_location(_inv(spark, root))


def device_cloud_instances(spark: SparkSession, root: str) -> DataFrame:
    return enrich.device_cloud_instances(_inv(spark, root))


def device_purchases(spark: SparkSession, root: str) -> DataFrame:
    return enrich.device_purchases(_inv(spark, root))


def all_devices(spark: SparkSession, root: str) -> DataFrame:
    return report.all_devices(_inv(spark, root))


# storage rollups ---------------------------------------------------------------
def device_storage_totals(spark: SparkSession, root: str) -> DataFrame:
    return storage.device_storage_totals(_inv(spark, root))


def storage_by_building(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_by_building(_inv(spark, root))


def storage_by_os_category(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_by_os_category(_inv(spark, root))


def low_free_space_devices(spark: SparkSession, root: str) -> DataFrame:
    return storage.low_free_space_devices(_inv(spark, root))


def remote_share_consumers(spark: SparkSession, root: str) -> DataFrame:
    return storage.remote_share_consumers(_inv(spark, root))


def fstype_summary(spark: SparkSession, root: str) -> DataFrame:
    return storage.fstype_summary(_inv(spark, root))


def mount_capacity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return storage.mount_capacity_percentiles(_inv(spark, root))


def mount_rediscovery_stats(spark: SparkSession, root: str) -> DataFrame:
    return storage.mount_rediscovery_stats(_inv(spark, root))


def free_space_forecast(spark: SparkSession, root: str) -> DataFrame:
    return storage.free_space_forecast(_inv(spark, root))


# censuses -------------------------------------------------------------------
def os_eol_exposure(spark: SparkSession, root: str) -> DataFrame:
    return census.os_eol_exposure(_inv(spark, root))


def os_version_census(spark: SparkSession, root: str) -> DataFrame:
    return census.os_version_census(_inv(spark, root))


def hardware_census(spark: SparkSession, root: str) -> DataFrame:
    return census.hardware_census(_inv(spark, root))


def rack_unit_usage(spark: SparkSession, root: str) -> DataFrame:
    return census.rack_unit_usage(_inv(spark, root))


def compute_by_service_level(spark: SparkSession, root: str) -> DataFrame:
    return census.compute_by_service_level(_inv(spark, root))


def cpu_model_census(spark: SparkSession, root: str) -> DataFrame:
    return census.cpu_model_census(_inv(spark, root))


def software_census(spark: SparkSession, root: str) -> DataFrame:
    return census.software_census(_inv(spark, root))


def top_software_titles(spark: SparkSession, root: str) -> DataFrame:
    return census.top_software_titles(_inv(spark, root))


def service_census(spark: SparkSession, root: str) -> DataFrame:
    return census.service_census(_inv(spark, root))


def network_share_census(spark: SparkSession, root: str) -> DataFrame:
    return census.network_share_census(_inv(spark, root))


def software_pairs(spark: SparkSession, root: str) -> DataFrame:
    return census.software_pairs(_inv(spark, root))


def approx_software_reach(spark: SparkSession, root: str) -> DataFrame:
    return census.approx_software_reach(_inv(spark, root))


# data quality ---------------------------------------------------------------
def duplicate_serials(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_serials(_inv(spark, root))


def duplicate_device_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_device_names(_inv(spark, root))


def stale_devices(spark: SparkSession, root: str) -> DataFrame:
    return quality.stale_devices(_inv(spark, root))


def devices_missing_location(spark: SparkSession, root: str) -> DataFrame:
    return quality.devices_missing_location(_inv(spark, root))


def location_rollup(spark: SparkSession, root: str) -> DataFrame:
    return quality.location_rollup(_inv(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_inv(spark, root))


def device_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return quality.device_identity_clusters(_inv(spark, root))


def device_type_inference(spark: SparkSession, root: str) -> DataFrame:
    return device_types.device_type_inference(_inv(spark, root))


def device_fuzzy_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.device_fuzzy_duplicates(_inv(spark, root), read_table(spark, root, "staged_devices"))


def baseline_software_gaps(spark: SparkSession, root: str) -> DataFrame:
    return software.baseline_software_gaps(_inv(spark, root))


def building_chargeback(spark: SparkSession, root: str) -> DataFrame:
    return purchases.building_chargeback(_inv(spark, root))


def device_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that the whole change feed gives, written as a new table."""
    return history.apply_device_changes(read_table(spark, root, "device_changes"), work_dir(spark, "device-history"))


def building_movements_monthly(spark: SparkSession, root: str) -> DataFrame:
    return history.building_movements_monthly(read_table(spark, root, "device_changes"), _inv(spark, root))


def building_outage_names(spark: SparkSession, root: str) -> DataFrame:
    return network.building_outage_names(_inv(spark, root))


def staged_device_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged inventory and the records set aside as new tables; return the inventory."""
    return duplicates.merge_staged_devices(_inv(spark, root), read_table(spark, root, "staged_devices"), work_dir(spark, "merged-devices")).devices


def device_storage_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Storage totals from capacities with fractions of a MB, rounded only as totals."""
    inv = Inventory.load(spark, root, schemas={"mountpoints": MOUNTPOINTS_DECIMAL})
    return storage.device_storage(inv, storage.gb_rounded_once)


def spf_policy_coverage(spark: SparkSession, root: str) -> DataFrame:
    return network.spf_policy_coverage(_inv(spark, root))


def mount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.mount_anomalies(_inv(spark, root))


def software_title_normalization(spark: SparkSession, root: str) -> DataFrame:
    return software.software_title_normalization(_inv(spark, root), read_table(spark, root, "title_variants"))


# addresses and DNS ------------------------------------------------------------
def ip_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return network.ip_conflicts(_inv(spark, root))


def ip_subnet_usage(spark: SparkSession, root: str) -> DataFrame:
    return network.ip_subnet_usage(_inv(spark, root))


def dns_exact_matches(spark: SparkSession, root: str) -> DataFrame:
    return network.dns_exact_matches(_inv(spark, root))


def dns_stale_address_records(spark: SparkSession, root: str) -> DataFrame:
    return network.dns_stale_address_records(_inv(spark, root))


def devices_without_dns(spark: SparkSession, root: str) -> DataFrame:
    return network.devices_without_dns(_inv(spark, root))


def dns_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return network.dns_zone_summary(_inv(spark, root))


def cname_resolution(spark: SparkSession, root: str) -> DataFrame:
    return network.cname_resolution(_inv(spark, root))


def approx_distinct_hosts_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return network.approx_distinct_hosts_by_zone(_inv(spark, root))


def spf_authorized_devices(spark: SparkSession, root: str) -> DataFrame:
    return network.spf_authorized_devices(_inv(spark, root))


# purchases and cloud -------------------------------------------------------------
def purchase_spend_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_spend_by_cost_center(_inv(spark, root))


def device_purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    return purchases.device_purchase_totals(_inv(spark, root))


def unlinked_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return purchases.unlinked_purchase_lines(_inv(spark, root))


def purchase_cost_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_cost_mismatch(_inv(spark, root))


def cloud_provider_summary(spark: SparkSession, root: str) -> DataFrame:
    return purchases.cloud_provider_summary(_inv(spark, root))


def cloud_instances_without_device(spark: SparkSession, root: str) -> DataFrame:
    return purchases.cloud_instances_without_device(_inv(spark, root))


# loading, export and table jobs -------------------------------------------------
def inventory_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the report's relations as tables in a fresh folder and return their row counts."""
    return jobs.inventory_load(spark, _inv(spark, root), work_dir(spark, "inventory"))


def inventory_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the cloud instances (the table with the most awkward free text) and read them back."""
    inv = _inv(spark, root)
    out = os.path.join(work_dir(spark, "csv-export"), "cloud_instances")
    return jobs.csv_round_trip(spark, inv.cloud_instances, out)


def components_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the discovery feed without replays as a table and return the table."""
    return jobs.components_replay_dedup(_inv(spark, root), work_dir(spark, "components"))


SAVED_DIR = os.path.join(os.path.dirname(__file__), "saved")


def saved_query(name: str) -> str:
    """Path of a saved query shipped with the library (``plans/saved/<name>.sql``)."""
    return os.path.join(SAVED_DIR, f"{name}.sql")


def sql_file_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the saved all-devices report, written in Spark SQL, over the inventory views."""
    return jobs.run_sql_file(spark, saved_query("all_devices"), _inv(spark, root))


def mount_current_merge(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Upsert the mount feed, in ``batches`` disjoint parts, into a current-state table."""
    inv = _inv(spark, root)
    parts = jobs.split_feed(inv.mountpoints, batches)
    return jobs.mount_current_merge(spark, parts, work_dir(spark, "mounts-current"))
