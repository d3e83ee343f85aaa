"""Run a saved Spark SQL query over an inventory and save a timestamped CSV snapshot.

Usage (``spark-submit`` or plain Python with a local session)::

    python -m assetlens.export --tables /data/inventory queries/all_devices.sql /data/reports

The query runs over the raw tables, the report's derived relations and the
address-to-record pairs, all registered as views. The snapshot folder is
``<out>/<query>-<YYYYMMDDHHMMSS>.csv`` (UTC), written whole or not at all.
"""

from __future__ import annotations

import argparse
import sys

from assetlens.session import build_session
from assetlens.sources.inventory import Inventory
from assetlens.sources.jobs import export_snapshot


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", help="path of a .sql file")
    parser.add_argument("out", help="existing folder for the snapshot")
    parser.add_argument("--tables", required=True, help="folder holding one table per inventory relation")
    parser.add_argument("--format", default="parquet", help="storage format of the tables (parquet or csv)")
    parser.add_argument("--master", default=None, help="Spark master; the submitting environment's by default")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    inv = Inventory.load(spark, args.tables, args.format)
    path = export_snapshot(spark, args.query, args.out, inv)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
