"""Reusable column expressions.

Everything here compiles to Catalyst expressions (no Python UDFs), so the
operators that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator of the report's text lists.
LIST_SEP = " | "

# Network filesystem types (compared lower-cased): mounts of these types are
# remote storage and never count as local disks.
REMOTE_FS = ("nfs", "nfs4", "cifs", "smb", "smbfs", "dfsfuse_dfs", "objfs")

# Filesystem types (compared lower-cased) whose non-Windows mounts count as
# local storage.
LOCAL_FS = (
    "ntfs", "fat32", "vfat", "ext2", "ext3", "ext4", "apfs", "btrfs", "dev", "fd",
    "fdescfs", "ffs", "udf", "ufs", "xfs", "zfs", "vmfs",
)

# Python string of two backslashes: the prefix of a UNC path such as \\host\share.
UNC_PREFIX = "\\\\"

_WS = r"^[\s]+|[\s]+$"


def stripped(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _WS, "")


def sorted_list(c: Column, sep: str = LIST_SEP) -> Column:
    """Aggregate: non-NULL values sorted by code point and joined; NULL when none.

    Repeats are kept. ``collect_list`` skips NULLs and aggregates partially on
    the map side; sorting happens once per group after the shuffle.
    """
    values = F.collect_list(c)
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def sorted_distinct_list(c: Column, sep: str = LIST_SEP) -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined; NULL when none."""
    values = F.collect_set(c)
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def mb_to_gb(c: Column) -> Column:
    """Whole GB of a MB figure, truncated per row (SQL integer division ``div``)."""
    return F.call_function("div", c, F.lit(1024))


def host_part(c: Column) -> Column:
    """Address text before any '/', i.e. without its prefix length."""
    return F.substring_index(c, "/", 1)


def ip_as_text(c: Column) -> Column:
    """Address with its prefix length: kept when present, else /128 for IPv6, /32 for IPv4."""
    return (
        F.when(c.contains("/"), c)
        .when(c.contains(":"), F.concat(c, F.lit("/128")))
        .otherwise(F.concat(c, F.lit("/32")))
    )


def is_loopback(host: Column) -> Column:
    """True for 127.* and ::1 hosts."""
    return host.startswith("127.") | (host == "::1")


_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_to_long(host: Column) -> Column:
    """32-bit value of a dotted-quad IPv4 host; NULL when the text is not one."""
    octets = F.split(host, r"\.")
    value = (
        octets.getItem(0).cast("long") * 16777216
        + octets.getItem(1).cast("long") * 65536
        + octets.getItem(2).cast("long") * 256
        + octets.getItem(3).cast("long")
    )
    return F.when(host.rlike(IPV4_PATTERN), value)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps without time zone), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``, then by all other columns.

    NULLs rank lowest in every ordering column. Implemented as ``max`` of a
    struct, a hash aggregate with map-side partial aggregation, so a key that
    repeats many times never needs a sort or a whole-group buffer. The trailing
    columns make the survivor deterministic whatever the input partitioning.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_best")
    return df.groupBy(key).agg(F.max(ranked).alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]
    ).select(*df.columns)
