"""Laws of the embedding jobs: PCA, k-means, elbow, and per-device models."""

from __future__ import annotations

import numpy as np
from basalt.plans import devices


def test_device_models_error_equals_scoring_error(spark, sf001):
    from pyspark.sql import functions as F

    models = {r["device_id"]: r for r in devices.device_models(spark, sf001).collect()}
    scored = devices.device_scoring(spark, sf001)
    errs = (scored.where(F.col("prediction").isNotNull()).groupBy("device_id")
                  .agg(F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse")).collect())
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    var = {r["device_id"]: r["v"] for r in
           readings.groupBy("device_id").agg(F.var_pop("label").alias("v")).collect()}
    for r in errs:
        m = models[r["device_id"]]
        assert abs(r["mse"] - m["mse"]) <= 1e-6 * max(m["mse"], 1e-12)
        assert m["mse"] <= var[r["device_id"]] * (1 + 1e-9)
    assert scored.count() == readings.count()


def test_every_usable_reading_of_each_device_is_used(spark, sf001):
    from pyspark.sql import functions as F

    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    usable = (readings.where(F.col("feature_1").isNotNull() & F.col("feature_2").isNotNull()
                             & F.col("feature_3").isNotNull())
                      .groupBy("device_id").count().collect())
    models = {r["device_id"]: r["n_used"] for r in devices.device_models(spark, sf001).collect()}
    assert models == {r["device_id"]: r["count"] for r in usable}
