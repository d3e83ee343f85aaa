"""Where iterative jobs cut lineage and where jobs keep their tables.

Iterative operators (graph walks, connected components) checkpoint their
intermediate DataFrames so the plan does not grow with every round, and a
lost executor only recomputes the last round. Checkpoints go to the shared
folder the cluster names in ``spark.checkpoint.dir``; only a session without
one (a local test session) gets a private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a local session without one, a fresh private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors (HDFS, S3, ...)"
        )
    folder = tempfile.mkdtemp(prefix="assetlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the shared checkpoint folder."""
    import uuid

    from assetlens.functions import files

    base = checkpoint_dir(spark)
    folder = files.join(base, f"{name}-{uuid.uuid4().hex}")
    files.mkdirs(spark, folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (materialised in the shared checkpoint folder)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the checkpoint folder and read it back.

    Unlike an RDD checkpoint, later readers of the table get column pruning,
    filter pushdown and compressed columnar scans; like it, the lineage is cut
    at the table. Shuffle files behind the table are of no more use and are
    removed, so a job of many steps needs the disk of its largest step.
    """
    spark = df.sparkSession
    path = work_dir(spark, name) + "/table"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
