"""Per-device regression: one model per sensor device, stored and then used for scoring.

Each device has its own linear relation between its three features and the
label, so each gets its own least-squares model.  Training runs on sums
(see ``basalt.operators.per_group``), so the gateway device that sends a
large share of all readings uses every one of its rows without being
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators import per_group as G
from basalt.operators.experiments import RunStore
from basalt.session import new_work_dir
from basalt.sources.tables import read_table

FEATURES = ["feature_1", "feature_2", "feature_3"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def train_device_models(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Fit, store (one folder per device) and log one model per device; return the summary."""
    models = G.fit_linear_per_group(readings, "device_id", FEATURES, "label")
    models_path = f"{root}/models"
    models.write.mode("errorifexists").partitionBy("device_id").parquet(models_path)
    stored = spark.read.parquet(models_path)
    errors = G.training_error(readings, stored, "device_id", FEATURES, "label")
    summary = (stored.join(errors, "device_id")
                     .select(F.col("device_id").cast("bigint").alias("device_id"), "n_used",
                             F.concat(F.lit(f"{models_path}/device_id="),
                                      F.col("device_id").cast("string")).alias("model_path"),
                             "mse"))
    runs = summary.select(
        F.md5(F.concat(F.lit(root), F.lit(":"), F.col("device_id").cast("string"))).alias("run_id"),
        F.lit(0).cast("bigint").alias("experiment_id"),
        F.lit(None).cast("string").alias("parent_run_id"),
        F.concat(F.lit("device_"), F.col("device_id").cast("string")).alias("run_name"),
        F.lit("FINISHED").alias("status"),
        F.localtimestamp().alias("start_time"), F.localtimestamp().alias("end_time"),
        F.lit(0).alias("dataset_version"),
        F.array(F.struct(F.lit("model").alias("key"), F.lit("linear_regression").alias("value")),
                F.struct(F.lit("device_id").alias("key"),
                         F.col("device_id").cast("string").alias("value"))).alias("params"),
        F.array(F.struct(F.lit("mse").alias("key"), F.col("mse").alias("value")),
                F.struct(F.lit("n_used").alias("key"),
                         F.col("n_used").cast("double").alias("value"))).alias("metrics"),
        F.array(F.struct(F.lit("model_path").alias("key"), F.col("model_path").alias("value")))
         .alias("tags"))
    RunStore(spark, f"{root}/runs").append(runs)
    return summary


def device_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One model per device with rows used, training MSE and the model's storage path."""
    root = out_dir or new_work_dir(spark, "device_models")
    train_device_models(spark, _readings(spark, data_dir), root)
    return logged_summary(spark, root)


def logged_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per-device summary as logged in the run records (no recomputation)."""
    runs = RunStore(spark, f"{root}/runs").read()
    return runs.select(F.col("params")["device_id"].cast("bigint").alias("device_id"),
                       F.col("metrics")["n_used"].cast("bigint").alias("n_used"),
                       F.col("tags")["model_path"].alias("model_path"),
                       F.col("metrics")["mse"].alias("mse"))


def device_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every reading with the stored model of its own device."""
    root = out_dir or new_work_dir(spark, "device_models")
    readings = _readings(spark, data_dir)
    train_device_models(spark, readings, root)
    models = spark.read.parquet(f"{root}/models")
    scored = G.predict_linear(readings, models, "device_id", FEATURES)
    return scored.select("record_id", "device_id", "label", "prediction")


def device_model_monitor(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Monthly error of each device's model on readings from ``cutoff`` on, beside its training error.

    The models learn from earlier readings only, so a rising error shows which
    devices have changed and need a new one.
    """
    readings = _readings(spark, data_dir)
    past = F.col("ts") < F.lit(cutoff).cast(readings.schema["ts"].dataType)
    return monitor_models(readings.where(past), readings.where(~past), new_work_dir(spark, "device_monitor"))


def monitor_models(past: DataFrame, later: DataFrame, root: str) -> DataFrame:
    """Fit one model per device on ``past`` and measure it per month of ``later``.

    Readings without all features are left out, and devices without a model too.
    """
    spark = past.sparkSession
    path = f"{root}/models"
    G.fit_linear_per_group(past, "device_id", FEATURES, "label").write.mode("errorifexists").parquet(path)
    models = spark.read.parquet(path)
    trained = G.training_error(past, models, "device_id", FEATURES, "label").withColumnRenamed("mse", "train_mse")
    scored = G.predict_linear(later.where(G.usable(FEATURES)), models, "device_id", FEATURES)
    months = scored.where(F.col("prediction").isNotNull()).groupBy(
        "device_id", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_scored"), F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse"))
    return months.join(trained, "device_id").select("device_id", "month", "n_scored", "mse", "train_mse")
