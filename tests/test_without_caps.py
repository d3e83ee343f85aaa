"""Jobs keep their results where values, chains or groups grow beyond the usual, and notice moved values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from assetlens.operators import network
from assetlens.operators.device_types import CATEGORICAL, predict_types, train_type_model
from assetlens.operators.quality import connected_components
from assetlens.plans.refresh import report_snapshot_diff
from assetlens.sources.inventory import Inventory
from assetlens.sources.schemas import DNS_RECORDS

T0 = dt.datetime(2026, 1, 1)


def test_long_alias_chain_resolves(spark):
    n = 1001
    rows = [(i, 1, "z.example", f"a{i}", "CNAME", f"a{i + 1}.z.example.", 60, T0) for i in range(n)]
    rows.append((n, 1, "z.example", f"a{n}", "A", "192.0.2.7", 60, T0))
    rows += [(n + 1, 1, "z.example", "x", "CNAME", "y.z.example", 60, T0), (n + 2, 1, "z.example", "y", "CNAME", "x.z.example", 60, T0)]
    inv = Inventory.from_frames(spark, {"dns_records": spark.createDataFrame(rows, DNS_RECORDS)})
    got = {r.dnsrecord_pk: (r.status, r.hops) for r in network.cname_resolution(inv).collect()}
    assert got[0] == ("resolved", n) and got[n - 1] == ("resolved", 1)
    assert got[n + 1][0] == got[n + 2][0] == "loop"


def test_device_types_with_many_distinct_values(spark):
    rows = spark.range(400).select(
        F.col("id").alias("device_pk"), F.when(F.col("id") % 2 == 0, "physical").otherwise("virtual").alias("type"),
        *[F.concat(F.lit("v"), (F.col("id") % 80).cast("string")).alias(c) for c in CATEGORICAL],
        (F.col("id") % 2).cast("double").alias("n_software"),
    )
    wrong = predict_types(train_type_model(rows), rows).join(rows, "device_pk").filter("predicted_type != type").count()
    assert wrong == 0


def test_device_types_in_a_session_that_observed_a_table(spark):
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1))).collect()
    rows = spark.range(40).select(
        F.col("id").alias("device_pk"), F.when(F.col("id") % 2 == 0, "physical").otherwise("virtual").alias("type"),
        *[F.lit("v").alias(c) for c in CATEGORICAL], (F.col("id") % 2).cast("double").alias("n_software"),
    )
    predicted = predict_types(train_type_model(rows), rows).join(rows, "device_pk")
    assert predicted.filter("predicted_type = type").count() == 40


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("v"), (F.col("id") - 1).alias("u"))
    assert connected_components(edges).select("label").distinct().collect()[0][0] == 0
    assert connected_components(edges.limit(0)).count() == 0


def test_snapshot_diff_sees_a_value_move_to_an_empty_neighbour(spark):
    schema = "device_pk int, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (2, "y", None)], schema)
    after = spark.createDataFrame([(1, None, "x"), (2, "y", None)], schema)
    row, = report_snapshot_diff(before, after).collect()
    assert (row.device_pk, row.status) == (1, "changed")


def test_kind_filter_reaches_the_scan(spark, sf0001, capsys):
    Inventory.load(spark, sf0001).components_of("software").select("name").explain("formatted")
    assert "EqualTo(kind,software)" in capsys.readouterr().out


@pytest.mark.parametrize("groups", [1, 3])
def test_distinct_counts_are_exact(spark, groups):
    rows = spark.range(6000).select((F.col("id") % groups).alias("k"), (F.col("id") % 1500).alias("v"))
    expected = {k: len({i % 1500 for i in range(6000) if i % groups == k}) for k in range(groups)}
    assert {r.k: r.distinct_count for r in network.distinct_per_key(rows, ["k"], F.col("v")).collect()} == expected
