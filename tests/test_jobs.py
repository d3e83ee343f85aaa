"""File jobs: CSV round trips, saved queries, snapshots, schema checks and the mount upsert laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from assetlens.sources import jobs
from assetlens.sources.inventory import Inventory, read_table
from assetlens.sources.schemas import CLOUD_INSTANCES, SchemaMismatch
from rowsets import rowset


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up notes for the test: quotes, separators, line breaks, padding, Unicode, '' and NULL.
    notes = ['say "hi", then\nleave', "\ttabbed\t", "  padded  ", "", None, "naïve – 東京", "a\r\nb", '""', "\\N?", "\\N", "\\\\N", "C:\\N"]
    rows = [(i, i, 1, "acct", "svc", f"i-{i}", None, "t", " Running ", "eu", n) for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, CLOUD_INSTANCES)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "x")
    back = jobs.csv_round_trip(spark, df, out)
    assert rowset(back.collect()) == rowset(df.collect())
    header = open(next(os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv")), encoding="utf-8").readline()
    assert header.strip() == ",".join(CLOUD_INSTANCES.fieldNames())


def test_empty_export_still_writes_header(spark):
    df = spark.createDataFrame([], CLOUD_INSTANCES)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "empty")
    jobs.write_csv(df, out, single_file=True)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.endswith(".csv"))
    assert text.startswith("cloudinstance_pk,")


def test_query_file_checks(tmp_path):
    with pytest.raises(jobs.QueryFileError):
        jobs.read_query_file(str(tmp_path / "missing.sql"))
    with pytest.raises(jobs.QueryFileError):
        jobs.read_query_file(str(tmp_path))
    bad = tmp_path / "q.SQL"
    bad.write_text("SELECT 1")
    with pytest.raises(jobs.QueryFileError):
        jobs.read_query_file(str(bad))


def test_saved_query_keeps_dollar_braces_and_quoted_aliases(spark, tmp_path):
    q = tmp_path / "q.sql"
    q.write_text("-- comment\nSELECT '${name}' AS \"Odd Alias\", 1 AS n;\n")
    before = spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers", None)
    row = jobs.run_sql_file(spark, str(q)).first()
    assert row["Odd Alias"] == "${name}"
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers", None) == before


def test_snapshot_name_and_failure(spark, tmp_path):
    q = tmp_path / "all_devices.sql"
    q.write_text("SELECT 1 AS a")
    out = tmp_path / "out"
    out.mkdir()
    path = jobs.export_snapshot(spark, str(q), str(out), now=dt.datetime(2026, 3, 4, 5, 6, 7))
    assert os.path.basename(path) == "all_devices-20260304050607.csv"
    broken = tmp_path / "broken.sql"
    broken.write_text("SELECT no_such_column FROM no_such_table")
    with pytest.raises(Exception):
        jobs.export_snapshot(spark, str(broken), str(out))
    assert sorted(os.listdir(out)) == ["all_devices-20260304050607.csv"]


def test_schema_mismatch_fails_the_load(spark, tmp_path):
    wrong = spark.createDataFrame([(1, "x")], "mountpoint_pk string, device_fk string")
    wrong.write.parquet(str(tmp_path / "mountpoints.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "mountpoints")


def test_mount_merge_is_order_free_and_idempotent(spark, sf001):
    feed = Inventory.load(spark, sf001).mountpoints
    whole = jobs.merge_latest(None, feed, "mountpoint_pk", ("last_edited", "free_capacity"))
    parts = jobs.split_feed(feed, 3)
    table = tempfile.mkdtemp(prefix="merge-")
    merged = jobs.mount_current_merge(spark, [parts[2], parts[0], parts[1], parts[0]], table)
    assert rowset(merged.collect()) == rowset(whole.collect())
    assert merged.count() == feed.select("mountpoint_pk").distinct().count()


def test_inventory_load_counts(spark, sf001):
    inv = Inventory.load(spark, sf001)
    target = tempfile.mkdtemp(prefix="load-")
    first = dict(jobs.inventory_load(spark, inv, target).collect())
    again = dict(jobs.inventory_load(spark, inv, target).collect())
    assert first == again and len(first) == 23
    assert first["mounts"] == inv.mountpoints.select("mountpoint_pk").distinct().count()
    assert first["line_item_devices"] == inv.purchase_orders.select(
        F.explode("line_items").alias("li")).select(F.explode("li.device_fks")).count()


def test_report_exports_read_back_equal(spark, sf0001):
    from assetlens.plans import building_blocks, queries

    expected = rowset(queries.all_devices(spark, sf0001).collect())
    assert rowset(building_blocks.csv_export(spark, sf0001).collect()) == expected
    assert rowset(building_blocks.snapshot_export(spark, sf0001).collect()) == expected


def test_sql_blocks_equal_dataframe_blocks(spark, sf0001):
    from assetlens.plans import building_blocks, queries

    windows = queries.windows_storage(spark, sf0001).select("device_fk", "local_gb", "local_free_gb")
    assert rowset(building_blocks.cte_composition(spark, sf0001).collect()) == rowset(windows.collect())
    counts = queries.discovery_counts(spark, sf0001).select("device_pk", "mounts", "ip_addresses")
    assert rowset(building_blocks.correlated_count(spark, sf0001).collect()) == rowset(counts.collect())
