"""Device type inference: held-out accuracy and repeatable predictions."""

from __future__ import annotations

from pyspark.sql import functions as F

from assetlens.operators import device_types
from assetlens.sources.inventory import Inventory


def test_held_out_accuracy(spark, sf001):
    inv = Inventory.load(spark, sf001)
    accuracy = device_types.holdout_accuracy(inv, F.col("device_pk") % 5 == 0)
    assert accuracy >= 0.85


def test_predictions_cover_unlabelled_devices_and_repeat(spark, sf001):
    inv = Inventory.load(spark, sf001)
    first = {r.device_pk: r.predicted_type for r in device_types.device_type_inference(inv).collect()}
    second = {r.device_pk: r.predicted_type for r in device_types.device_type_inference(inv).collect()}
    unlabelled = {r.device_pk for r in inv.devices.filter(F.col("type").isNull()).select("device_pk").collect()}
    labels = {r.type for r in inv.devices.filter(F.col("type").isNotNull()).select("type").distinct().collect()}
    assert set(first) == unlabelled
    assert set(first.values()) <= labels
    assert first == second
