"""Jobs that read, write and export: CSV export, saved SQL files, snapshots, tables, upserts.

Writers never delete or overwrite existing data. A CSV export goes to a new
folder; a snapshot is written to a staging folder and renamed into place
only when the write succeeded. Tables are *versioned*: each write adds a new
numbered version folder and then a commit marker, and readers take the
newest committed version, so re-running a job replaces a table for its
readers without appending to it or removing the old files.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.functions import files, latest_per_key
from assetlens.sources.inventory import MOUNT_ORDER, RELATIONS, Inventory, dedup_components
from assetlens.sources.schemas import RAW_TABLES

# CSV dialect: header line, values quoted when needed with doubled quotes, no
# trimming, a distinct marker for NULL so that '' survives a round trip, and
# timestamps to the microsecond.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> str:
    """Write ``df`` as CSV with a header into the new folder ``path`` (an error if it exists).

    Text that equals the NULL marker, with any backslashes before it, gets one
    more backslash, which ``read_csv`` takes off again.

    ``single_file`` funnels all rows through one task: only for results known
    to be small, such as a finished report; the default writes one part per
    partition in parallel. ``read_csv`` also reads files with a ``compression`` such as "gzip".
    """
    escaped = _texts(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    out = escaped.coalesce(1) if single_file else escaped
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path, compression=compression)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema."""
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return _texts(rows, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c))


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` to ``path`` and read it back with the same schema."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


class QueryFileError(ValueError):
    """A saved query path that does not exist, is not a file or is not a .sql file."""


def read_query_file(path: str) -> str:
    if not os.path.exists(path):
        raise QueryFileError(f"query file not found: {path}")
    if not os.path.isfile(path):
        raise QueryFileError(f"not a file: {path}")
    if not path.endswith(".sql"):
        raise QueryFileError(f"query files must end in .sql: {path}")
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def address_record_pairs(inv: Inventory) -> DataFrame:
    """(ipaddress_pk, dnsrecord_pk, device_fk) of every address row and DNS record whose content contains the address.

    Saved SQL joins this relation instead of writing the containment test as a
    join condition, which would plan a nested loop.
    """
    from assetlens.operators.network import ip_dns_pairs_frame

    return ip_dns_pairs_frame(inv.ip_addresses, inv.dns_records).select("ipaddress_pk", "dnsrecord_pk", "device_fk")


def relation_names(text: str) -> set[str]:
    """The inventory relations that a SQL statement names, outside comments and quoted strings.

    A column that is called like a relation counts as well; it costs no more
    than opening that relation's table.
    """
    code = re.sub(r"--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'", " ", text, flags=re.S)
    return {word.lower() for word in re.findall(r"\w+", code)} & {*RAW_TABLES, *RELATIONS, "address_record_pairs"}


def register_views(spark: SparkSession, inv: Inventory, names: Iterable[str] = (*RAW_TABLES, *RELATIONS)) -> None:
    """Register raw tables and derived relations as views; no other table of the inventory is opened."""
    derived = RELATIONS | {"address_record_pairs": address_record_pairs}
    for name in sorted(names):
        view = derived[name](inv) if name in derived else inv.tables[name]
        view.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, inv: Inventory | None = None) -> DataFrame:
    """Run one saved Spark SQL statement as written, over views of the relations of ``inv`` that it names.

    ``${...}`` is left alone (no variable substitution) and double-quoted
    aliases are identifiers. Both settings are restored afterwards because
    the session is shared.
    """
    if inv is not None:
        register_views(spark, inv, relation_names(text))
    text = text.strip().rstrip(";")
    settings = {"spark.sql.variable.substitute": "false", "spark.sql.ansi.doubleQuotedIdentifiers": "true"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.sql(text)
        df.schema  # analyse while the settings apply
        return df
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_sql_file(spark: SparkSession, path: str, inv: Inventory | None = None) -> DataFrame:
    """Run the text of a saved ``.sql`` file over the inventory views."""
    return run_sql(spark, read_query_file(path), inv)


def snapshot_name(sql_path: str, now: dt.datetime) -> str:
    """``<query name>-<YYYYMMDDHHMMSS>.csv`` for a run at ``now``."""
    stem = os.path.splitext(os.path.basename(sql_path))[0]
    return f"{stem}-{now.strftime('%Y%m%d%H%M%S')}.csv"


def export_snapshot(
    spark: SparkSession,
    sql_path: str,
    out_dir: str,
    inv: Inventory | None = None,
    now: dt.datetime | None = None,
) -> str:
    """Run a saved query and save its result as a timestamped CSV folder under ``out_dir``.

    The result is written to a staging folder first and renamed into place
    only when the write succeeded, so a failing query leaves nothing behind.
    A snapshot of the same second that already exists is kept; the new one
    gets a suffix.
    """
    if not files.is_dir(spark, out_dir):
        raise FileNotFoundError(f"output folder not found: {out_dir}")
    df = run_sql_file(spark, sql_path, inv)
    stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = files.join(out_dir, snapshot_name(sql_path, stamp))
    staging = files.join(out_dir, f".staging-{uuid.uuid4().hex}")
    write_csv(df, staging)
    if files.exists(spark, target):
        target = f"{target}.{uuid.uuid4().hex[:8]}"
    if not files.rename(spark, staging, target):
        raise OSError(f"could not move {staging} to {target}")
    return target


COMMIT_MARKER = "_COMMITTED"


def table_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers present in a versioned table folder, committed or not."""
    return sorted(int(n[1:]) for n in files.list_names(spark, table) if n.startswith("v") and n[1:].isdigit())


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    for v in reversed(table_versions(spark, table)):
        folder = files.join(table, f"v{v:06d}")
        if files.exists(spark, files.join(folder, COMMIT_MARKER)):
            return folder
    return None


def new_version(spark: SparkSession, table: str) -> str:
    """Folder for the next version (after every existing one, committed or not)."""
    return files.join(table, f"v{max(table_versions(spark, table), default=0) + 1:06d}")


def commit_version(spark: SparkSession, folder: str, note: str = "") -> None:
    files.write_text(spark, files.join(folder, COMMIT_MARKER), note)


def write_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next committed version of the Parquet table ``table`` and return it."""
    spark = df.sparkSession
    folder = new_version(spark, table)
    df.write.mode("errorifexists").parquet(files.join(folder, "data"))
    commit_version(spark, folder)
    return spark.read.schema(df.schema).parquet(files.join(folder, "data"))


def read_table_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a versioned table, or None when it has none."""
    folder = current_version(spark, table)
    return None if folder is None else spark.read.parquet(files.join(folder, "data"))


def inventory_load(spark: SparkSession, inv: Inventory, target: str) -> DataFrame:
    """Write the report's 23 relations as tables under ``target``; one row per relation with its count.

    Each relation is a versioned table: re-running writes a new version that
    replaces the old one for readers, so the counts are the same every time.
    Rows are counted while they are written.
    """
    def write(relation: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = relation
        written = Observation()
        write_table(df.observe(written, F.count(F.lit(1)).alias("rows")), files.join(target, name))
        return name, written.get.get("rows", 0)

    # small tables leave cores idle, so a few are written side by side
    with ThreadPoolExecutor(4) as writers:
        rows = list(writers.map(write, inv.shared("components").relations().items()))
    schema = T.StructType([T.StructField("relation", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def components_replay_dedup(inv: Inventory, target: str) -> DataFrame:
    """Write the discovery feed without replays as a table and return it."""
    return write_table(dedup_components(inv.raw_components), target)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Upsert ``batch`` into ``current``: per key, the row that ranks highest wins.

    Ranking is by ``order`` (NULLs lowest), then by the remaining columns, so
    the result is the same whatever the batch order or how often a batch is
    applied: the merge is associative, commutative and idempotent.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, key, order)


def mount_current_merge(spark: SparkSession, batches: list[DataFrame], table: str) -> DataFrame:
    """Upsert mount feed batches in turn into the current-state table at ``table``.

    Starts from the table's current version when it has one. Each batch is
    merged and written as a new version, so the table survives the job, a
    stopped job resumes from the last committed batch, and a re-applied
    batch changes nothing.
    """
    current = read_table_version(spark, table)
    for batch in batches:
        merged = merge_latest(current, batch, "mountpoint_pk", MOUNT_ORDER)
        current = write_table(merged, table)
    if current is None:
        raise ValueError("no batches to merge")
    return current


def split_feed(feed: DataFrame, parts: int, seed: int = 7) -> list[DataFrame]:
    """Split a feed into ``parts`` disjoint batches (by a hash of every column)."""
    bucket = F.pmod(F.xxhash64(*feed.columns, F.lit(seed)), F.lit(parts))
    return [feed.filter(bucket == i) for i in range(parts)]
