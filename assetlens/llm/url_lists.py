"""URL filtering with lists that change over time.

Block lists arrive as dated changes: an entry is added on one day and may be
removed on another. The changes become intervals of validity, and each capture
is judged by the entries that were active when it was fetched, so the result
does not depend on the day the filter runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, entry, since, until) from changes (list_name, entry, action, changed_at).

    ``action`` is 'add' or 'remove'; an entry is active from its addition to
    the next change, that moment excluded, or for good (``until`` is NULL). A
    repeated addition goes on with the entry. Of changes at the same moment
    the removal counts. Rows without an entry or a time are skipped.
    """
    at_once = F.max(F.col("action") == "remove").alias("removed")
    ordered = changes.filter("entry is not null and changed_at is not null and action in ('add', 'remove')")
    ordered = ordered.groupBy("list_name", F.lower("entry").alias("entry"), "changed_at").agg(at_once)
    following = F.lead("changed_at").over(Window.partitionBy("list_name", "entry").orderBy("changed_at"))
    return ordered.withColumn("until", following).filter("not removed").select(
        "list_name", "entry", F.col("changed_at").alias("since"), "until"
    )


def url_keys(url: Column) -> Column:
    """What an entry may say to match a URL: its host, each parent domain, and the host with each leading part of the path."""
    address = F.regexp_replace(F.regexp_replace(F.lower(url), "^[a-z][a-z0-9+.-]*://", ""), "[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(address, "^[^/]*", 0), "^.*@|:[0-9]*$", "")
    labels = F.split(host, "\\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.filter(F.split(F.regexp_replace(address, "^[^/]*", ""), "/"), lambda part: part != "")
    paths = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.slice(folders, F.lit(1), i + 1)))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, anything else) with ``blocked`` and ``blocked_by``, the sorted list names.

    Equal captures are looked up once. A capture without a URL or a time is
    not blocked.
    """
    looked_up = captures.select("url", "fetched_at").distinct().filter("url is not null and fetched_at is not null")
    keys = looked_up.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = F.expr("fetched_at >= since and (until is null or fetched_at < until)")
    hits = keys.join(entry_intervals(changes), "entry").filter(active)
    lists = hits.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).agg(F.array_sort(F.collect_set("list_name")).alias("_lists"))
    judged = captures.join(lists, (captures["url"] == lists["_url"]) & (captures["fetched_at"] == lists["_at"]), "left")
    return judged.select(
        captures["*"], F.col("_url").isNotNull().alias("blocked"), F.coalesce(F.array_join("_lists", ","), F.lit("")).alias("blocked_by")
    )
