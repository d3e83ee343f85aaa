"""Results do not depend on how the input is partitioned, and a very hot key changes nothing but size."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from assetlens.operators import discovery, storage
from assetlens.plans.oracles import reference_sql
from assetlens.plans.report import all_devices
from assetlens.sources.inventory import Inventory
from rowsets import rowset


def _repartitioned(inv: Inventory, n: int) -> Inventory:
    return Inventory({name: df.repartition(n) for name, df in inv.tables.items()})


def test_report_is_partitioning_independent(spark, sf0001):
    inv = Inventory.load(spark, sf0001)
    a = rowset(all_devices(_repartitioned(inv, 1)).collect())
    b = rowset(all_devices(_repartitioned(inv, 7)).collect())
    assert a == b


def test_hot_device_matches_reference(spark, sf0001, tmp_path):
    # Made-up skew for the test: one device receives a third of all mounts and mount bridge rows.
    inv = Inventory.load(spark, sf0001)
    hot = inv.devices.agg(F.min("device_pk")).first()[0]
    tables = dict(inv.tables)
    tables["mountpoints"] = inv.mountpoints.withColumn(
        "device_fk", F.when(F.pmod(F.col("mountpoint_pk"), F.lit(3)) == 0, F.lit(hot)).otherwise(F.col("device_fk")))
    tables["device_resources"] = inv.device_resources.withColumn(
        "device_fk",
        F.when((F.lower("relation") == "mountpoint") & (F.pmod(F.col("resource_fk"), F.lit(3)) == 0), F.lit(hot))
        .otherwise(F.col("device_fk")),
    )
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    skewed = Inventory.load(spark, str(tmp_path))
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet')")
    sql = reference_sql()
    for name, fn in (("discovery_counts", discovery.discovery_counts), ("device_storage", storage.device_storage)):
        cur = con.execute(sql[name])
        cols = [d[0] for d in cur.description]
        expected = rowset(cur.fetchall())
        assert rowset(fn(skewed).collect(), cols) == expected, name
    assert skewed.mounts.filter(F.col("device_fk") == hot).count() > skewed.mounts.count() // 4
