"""Column expressions shared by the operators; all are built-in Spark functions."""

from assetlens.functions.columns import (
    LIST_SEP,
    LOCAL_FS,
    REMOTE_FS,
    days_between,
    host_part,
    ip_as_text,
    ipv4_to_long,
    is_loopback,
    latest_per_key,
    mb_to_gb,
    sorted_distinct_list,
    sorted_list,
    stripped,
)

__all__ = [
    "LIST_SEP",
    "LOCAL_FS",
    "REMOTE_FS",
    "days_between",
    "host_part",
    "ip_as_text",
    "ipv4_to_long",
    "is_loopback",
    "latest_per_key",
    "mb_to_gb",
    "sorted_distinct_list",
    "sorted_list",
    "stripped",
]
