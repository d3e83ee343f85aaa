"""Device history under late and repeated changes, and totals that must add up, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from assetlens.functions.work import work_dir
from assetlens.operators import history, purchases, storage
from assetlens.sources.inventory import Inventory
from assetlens.sources.schemas import DEVICE_CHANGES, DEVICE_RESOURCES, MOUNTPOINTS_DECIMAL, PURCHASE_ORDERS, SchemaMismatch


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def _change(pk: int, day: int, op: str = "upsert", name: str | None = None):
    return (pk, 1, op, _day(day), name, None, None, None, None, None)


CHANGES = [
    _change(1, 1, name="a"), _change(2, 3, name="a"), _change(3, 5, name="b"), _change(4, 5, name="c"),
    _change(5, 7, "delete"), _change(6, 8, "delete"), _change(7, 9, name="c"), _change(1, 1, name="a"),
    _change(8, 2, "delete"),
]
PERIODS = [("a", _day(1), _day(2)), ("a", _day(3), _day(5)), ("c", _day(5), _day(7)), ("c", _day(9), None)]


@pytest.mark.parametrize("batches", [[CHANGES], [CHANGES[4:], CHANGES[:4], CHANGES], [CHANGES[:8], CHANGES[8:], CHANGES[2:3]]])
def test_history_is_the_same_for_any_split_and_order(spark, batches):
    table = work_dir(spark, "history-test")
    for batch in batches:
        found = history.apply_device_changes(spark.createDataFrame(batch, DEVICE_CHANGES), table)
    rows = found.orderBy("valid_from").collect()
    assert [(r.name, r.valid_from, r.valid_to) for r in rows] == PERIODS


def test_decimal_capacities_keep_their_fraction_until_the_total(spark, tmp_path):
    def mount(pk: int, capacity: str):
        return (pk, None, f"/m{pk}", None, f"/dev/{pk}", "ext4", Decimal(capacity), Decimal(pk), _day(1))

    mounts = [mount(1, "1536"), mount(2, "1536"), mount(3, "1536"), mount(4, "1535.9999")]
    path = f"{tmp_path}/mountpoints.parquet"
    spark.createDataFrame(mounts, MOUNTPOINTS_DECIMAL).write.parquet(path)
    bridge = spark.createDataFrame([(1, 1, "mountpoint"), (1, 2, "mountpoint"), (2, 3, "mountpoint"), (3, 4, "mountpoint")], DEVICE_RESOURCES)
    loaded = Inventory.load(spark, str(tmp_path), schemas={"mountpoints": MOUNTPOINTS_DECIMAL})
    inv = Inventory.from_frames(spark, {"mountpoints": loaded.mountpoints, "device_resources": bridge})
    totals = storage.device_storage(inv, storage.gb_rounded_once)
    assert {r.device_fk: r.local_gb for r in totals.collect()} == {1: 3, 2: 2, 3: 1}
    with pytest.raises(SchemaMismatch):  # whole MB are expected unless fractions are asked for
        Inventory.load(spark, str(tmp_path)).mountpoints


def test_chargeback_adds_up_to_the_cent(spark):
    lines = [(1, Decimal("10.00"), [3, 1, 2, 1, None]), (2, Decimal("-0.01"), [1, 2]), (3, Decimal("5.55"), []), (4, None, [1]), (5, Decimal("1.00"), None)]
    values = dict(purchase_pk=1, cost=Decimal("999.00"), line_items=lines)
    orders = spark.createDataFrame([tuple(values.get(name) for name in PURCHASE_ORDERS.fieldNames())], PURCHASE_ORDERS)
    (row,) = purchases.building_chargeback(Inventory.from_frames(spark, {"purchase_orders": orders})).collect()
    assert tuple(row) == (None, None, 3, Decimal("16.54"))
