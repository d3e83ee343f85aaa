"""Device type inference: learn ``type`` from discovered attributes and fill it in where missing.

Features come from the device row (subtypes, flags, CPU and RAM figures,
which identifiers are present) and from per-device aggregates of its mounts,
components and cloud instances, each computed by one grouped aggregation and
joined on the device key. The model is a Spark ML random forest; training
and prediction run on the executors, and the forest is small (bounded by
tree count and depth, not by data size).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.sources.inventory import Inventory

CATEGORICAL = ("physicalsubtype", "virtualsubtype", "service_level", "os_architecture", "ram_size_type")
NUMERIC = ("total_cpus", "core_per_cpu", "threads_per_core", "cpu_speed", "ram")
FLAGS = ("virtual_host", "network_device", "in_service")
PRESENT = ("serial_no", "asset_no", "hardware_fk", "os_fk", "bios_version", "calculated_rack_fk", "calculated_building_fk")
KINDS = ("software", "service", "appcomp", "share", "part")
SEED = 20240611


def _flag(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(-1.0)).when(c, F.lit(1.0)).otherwise(F.lit(0.0))


def device_features(inv: Inventory) -> DataFrame:
    """One row per device: device_pk, type (the label, NULL when missing) and the raw features."""
    d = inv.devices
    comp = inv.components.filter(F.col("device_fk").isNotNull()).groupBy("device_fk").agg(
        *[F.count_if(F.col("kind") == k).cast("double").alias(f"n_{k}") for k in KINDS]
    )
    mounts = inv.mounts.filter(F.col("device_fk").isNotNull()).groupBy("device_fk").agg(
        F.count(F.lit(1)).cast("double").alias("n_mounts"),
        F.count_if(F.col("mountpoint") == F.col("label")).cast("double").alias("n_win_mounts"),
        F.count_if(F.lower("fstype_name") == "overlay").cast("double").alias("n_overlay"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("double").alias("capacity_mb"),
    )
    cloud = inv.cloud_instances.filter(F.col("device_fk").isNotNull()).groupBy("device_fk").agg(
        F.count(F.lit(1)).cast("double").alias("n_cloud")
    )
    base = d.select(
        "device_pk", "type",
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC],
        *[_flag(F.col(c)).alias(c) for c in FLAGS],
        *[F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in PRESENT],
    )
    out = base
    for agg in (comp, mounts, cloud):
        out = out.join(agg.withColumnRenamed("device_fk", "device_pk"), "device_pk", "left")
    counts = [f"n_{k}" for k in KINDS] + ["n_mounts", "n_win_mounts", "n_overlay", "capacity_mb", "n_cloud"]
    return out.fillna(0.0, subset=counts)


def _feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("device_pk", "type") and c not in CATEGORICAL]


def type_pipeline(features: DataFrame, trees: int = 60, depth: int = 12) -> Pipeline:
    """String indexing of categories, one feature vector, a random forest and label decoding."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    label = StringIndexer(inputCol="type", outputCol="label")
    # The rank by frequency as a plain number: a forest then needs no bin for each distinct value.
    ranks = SQLTransformer(statement=f"SELECT *, {', '.join(f'{c}_ix + 0 AS {c}_rank' for c in CATEGORICAL)} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[f"{c}_rank" for c in CATEGORICAL] + _feature_columns(features), outputCol="features"
    )
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=SEED
    )
    return Pipeline(stages=[*indexers, label, ranks, assembler, forest])


def train_type_model(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on devices with a known type."""
    model = type_pipeline(labelled).fit(labelled)
    return model.copy()  # without the training summary, whose session cannot always be sent to tasks


def predict_types(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(device_pk, predicted_type) for every row of ``features``."""
    labels = model.stages[len(CATEGORICAL)].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return decode.transform(model.transform(features)).select("device_pk", "predicted_type")


def device_type_inference(inv: Inventory) -> DataFrame:
    """Predicted type for every device whose type is missing, from a model trained on all the others."""
    features = device_features(inv)
    labelled = features.filter(F.col("type").isNotNull()).persist()
    model = train_type_model(labelled)
    labelled.unpersist()
    return predict_types(model, features.filter(F.col("type").isNull()))


def holdout_accuracy(inv: Inventory, held_out: Column) -> float:
    """Share of labelled devices matching ``held_out`` whose type a model trained on the rest predicts."""
    features = device_features(inv).filter(F.col("type").isNotNull()).persist()
    try:
        model = train_type_model(features.filter(~held_out))
        test = features.filter(held_out)
        scored = predict_types(model, test).join(test.select("device_pk", "type"), "device_pk")
        row = scored.agg(F.avg((F.col("predicted_type") == F.col("type")).cast("double")).alias("acc")).first()
        return float(row["acc"] or 0.0)
    finally:
        features.unpersist()
