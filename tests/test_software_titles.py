"""Software titles are mapped to the products they mean."""

from __future__ import annotations

from pyspark.sql import functions as F

from assetlens.operators import software
from assetlens.plans import queries
from assetlens.sources.inventory import Inventory, read_table


def test_held_out_titles_find_their_product(spark, sf001):
    variants = read_table(spark, sf001, "title_variants")
    held = F.pmod(F.xxhash64("title"), F.lit(4)) == 0
    asked = variants.filter(held).select("title", F.col("product").alias("meant"), software.product_key(F.col("title")).alias("key"))
    found = software.known_products(asked.select("key").distinct(), variants.filter(~held))
    rows = asked.join(found, "key", "left").collect()
    right = sum(r.product == r.meant for r in rows)
    assert len(rows) > 800 and right >= 0.98 * len(rows)


def test_unknown_titles_keep_their_own_key(spark):
    variants = spark.createDataFrame([("Quill Office 2", "Quill Office"), ("quill-office_amd64", "Quill Office"), ("Marlow SQL", "Marlow SQL"), (None, "x"), ("9", "y")], "title string, product string")
    rows = [(1, 1, "software", "QUILL  Offce 7", "7.1", None, None), (2, 2, "software", "quill office", None, None, None), (3, 2, "software", "Zebra Kit 3", "3", None, None), (4, None, "software", "42", "1", None, None)]
    components = spark.createDataFrame(rows, "component_pk bigint, device_fk bigint, kind string, name string, version string, model_fk bigint, discovered_at timestamp_ntz")
    found = software.software_title_normalization(Inventory.from_frames(spark, {"components": components}), variants).collect()
    assert {r.name: (r.product, r.known, r.major_version, r.product_devices) for r in found} == {
        "QUILL  Offce 7": ("Quill Office", True, 7, 2), "quill office": ("Quill Office", True, None, 2), "Zebra Kit 3": ("zebra kit", False, 3, 1), "42": (None, False, 1, 0),
    }


def test_installations_are_all_counted(spark, odd_dir):
    found = queries.software_title_normalization(spark, odd_dir).agg(F.sum("installs")).first()[0]
    assert found == Inventory.load(spark, odd_dir).components_of("software").filter("name is not null").count()
