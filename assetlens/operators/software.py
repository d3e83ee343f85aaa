"""Software titles: which licensed product each one means, and titles that devices lack.

Agents report a product under many titles: with release numbers, publisher or
language, misspelt, abbreviated, as package names, or under a former name. A
table of known titles and their products teaches which fragments of a title
speak for which product. Titles without enough known fragments keep a key of
their own, so unknown software is still counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.functions import stripped
from assetlens.functions.work import materialize
from assetlens.sources.inventory import Inventory

#: Characters in a fragment.
FRAGMENT = 3
#: Least share of what a title's fragments could say that speaks for its product; unrelated titles stay far below.
LEAST_VOTE = 0.2


def product_key(title: Column) -> Column:
    """A title in lower case without numbers and punctuation; NULL when nothing is left."""
    key = F.trim(F.regexp_replace(F.lower(stripped(title)), r"[^\p{L}]+", " "))
    return F.when(key != "", key)


def fragments(key: Column) -> Column:
    """The different words of a key and its runs of three characters, with the spaces around words."""
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.length(padded) - FRAGMENT + 1), lambda i: padded.substr(i, F.lit(FRAGMENT)))
    return F.array_distinct(F.concat(F.split(key, " "), runs))


def fragment_votes(variants: DataFrame) -> DataFrame:
    """(fragment, product, vote) from known titles (title, product).

    A fragment's votes are the squared shares of its titles that each product
    has, so one that many products use says little. Products count alike,
    however many titles are known of them.
    """
    known = variants.select("product", product_key(F.col("title")).alias("key")).filter("key is not null and product is not null")
    titles = known.groupBy("product").agg(F.count(F.lit(1)).alias("titles"))
    used = known.select("product", F.explode(fragments(F.col("key"))).alias("fragment")).groupBy("fragment", "product").agg(F.count(F.lit(1)).alias("n"))
    used = used.join(titles, "product").select("fragment", "product", (F.col("n") / F.col("titles")).alias("rate"))
    total = used.groupBy("fragment").agg(F.sum("rate").alias("total"))
    return used.join(total, "fragment").select("fragment", "product", F.pow(F.col("rate") / F.col("total"), 2).alias("vote"))


def known_products(keys: DataFrame, variants: DataFrame) -> DataFrame:
    """(key, product, vote) for the different ``keys`` that speak for a known product."""
    votes = materialize(fragment_votes(variants), "fragment-votes")
    pieces = keys.select("key", F.explode(fragments(F.col("key"))).alias("fragment"))
    by_product = pieces.join(votes, "fragment").groupBy("key", "product").agg(F.sum("vote").alias("votes"))
    best = by_product.groupBy("key").agg(F.max(F.struct("votes", "product")).alias("best"))
    # a fragment that no known title has could stand for another product altogether
    weights = votes.groupBy("fragment").agg(F.sum("vote").alias("weight"))
    weighed = pieces.join(weights, "fragment", "left").groupBy("key").agg(F.sum(F.coalesce("weight", F.lit(1.0))).alias("all"))
    found = best.join(weighed, "key").select("key", F.col("best.product").alias("product"), (F.col("best.votes") / F.col("all")).alias("vote"))
    return found.filter(F.col("vote") >= LEAST_VOTE)


def major_version(version: Column) -> Column:
    """First run of digits in the version text, as a number; NULL when there is none."""
    digits = F.regexp_extract(version, r"(\d+)", 1)
    return F.when(digits != "", digits.cast("long"))


def software_title_normalization(inv: Inventory, variants: DataFrame) -> DataFrame:
    """One row per discovered (title, version): the product it means and how far that product is spread.

    ``product`` is a known one, or the title's own key when it resembles none
    (``known`` is false then). ``installs`` and ``devices`` count the title and
    version; ``product_devices`` counts the different devices with any title of
    the product, the figure that licences are counted against.
    """
    software = inv.components_of("software").filter("name is not null")
    titles = software.groupBy("name", "version").agg(F.count(F.lit(1)).alias("installs"), F.countDistinct("device_fk").alias("devices"))
    names = software.select("name").distinct().withColumn("key", product_key(F.col("name")))
    products = known_products(names.filter("key is not null").select("key").distinct(), variants)
    meant = names.join(products, "key", "left").select("name", F.coalesce("product", "key").alias("product"), F.col("product").isNotNull().alias("known"))
    meant = materialize(meant, "title-products")
    reach = software.filter("device_fk is not null").select("name", "device_fk").distinct().join(meant, "name")
    reach = reach.select("product", "device_fk").distinct().groupBy("product").agg(F.count(F.lit(1)).alias("product_devices"))
    return titles.join(meant, "name").join(reach, "product", "left").select(
        "name", "version", "product", "known", major_version(F.col("version")).alias("major_version"),
        "installs", "devices", F.coalesce("product_devices", F.lit(0)).alias("product_devices"),
    )


#: Share of the scanned devices of an operating system that have its baseline titles, in percent.
BASELINE_PERCENT = 90


def baseline_software_gaps(inv: Inventory) -> DataFrame:
    """Per device, the titles it lacks although nearly all scanned devices of its operating system have them.

    Baseline titles are on nearly all peers, so listing them for each peer
    takes hardly more rows than the installations themselves.
    """
    titles = inv.components_of("software").filter("name is not null").select(F.col("device_fk").alias("device_pk"), F.col("name").alias("title"))
    systems = inv.devices.filter("os_fk is not null").select("device_pk", "os_fk")
    installed = titles.distinct().join(systems, "device_pk")
    scanned = installed.select("device_pk", "os_fk").distinct()
    peers = scanned.groupBy("os_fk").agg(F.count(F.lit(1)).alias("peers"))
    spread = installed.groupBy("os_fk", "title").agg(F.count(F.lit(1)).alias("peers_with_title"))
    baseline = spread.join(peers, "os_fk").filter(100 * F.col("peers_with_title") >= BASELINE_PERCENT * F.col("peers"))
    # a title that every peer has leaves no gap
    expected = scanned.join(baseline.filter("peers_with_title < peers"), "os_fk")
    return expected.join(installed.select("device_pk", "title"), ["device_pk", "title"], "left_anti").select(
        "device_pk", "os_fk", "title", "peers", "peers_with_title"
    )
