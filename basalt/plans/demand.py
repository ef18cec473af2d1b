"""Demand planning over the purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators.forecasts import forecast_groups
from basalt.plans.purchases import DAY, PRODUCT, QTY
from basalt.session import new_work_dir
from basalt.sources.sinks import write_parquet, write_report
from basalt.sources.tables import read_table

HORIZON = 3


def product_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly quantity of every product for the last three known months and the next three.

    The known months are forecast as if they were still to come.
    ``<out_dir>/error`` compares the sum of those errors with what repeating
    the month before them would have given.
    """
    lines = read_table(spark, data_dir, "purchases").withColumn(
        "period", (F.year(DAY) * 12 + F.month(DAY) - 1).cast("int"))
    totals = (lines.groupBy(PRODUCT, "period").agg(F.sum(QTY).alias("quantity"))
              .withColumnRenamed(PRODUCT, "pk_producto")
              .join(read_table(spark, data_dir, "products").select("pk_producto").distinct(), "pk_producto", "left_semi"))
    root = out_dir or new_work_dir(spark, "product_demand_forecast")
    totals = spark.read.parquet(write_parquet(totals, f"{root}/monthly"))
    first, last = lines.agg(F.min("period"), F.max("period")).first()
    if last is None:
        return spark.createDataFrame([], "pk_producto bigint, month string, actual bigint, forecast double")
    found = forecast_groups(totals, "pk_producto", first, last, HORIZON)
    found = spark.read.parquet(write_parquet(found, f"{root}/forecast"))
    before = totals.where(F.col("period") == last - HORIZON).select("pk_producto", F.col("quantity").alias("repeated"))
    known = found.where("actual IS NOT NULL").join(before, "pk_producto", "left").na.fill(0, ["repeated"])
    write_report(known.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
                           F.sum(F.abs(F.col("repeated") - F.col("actual"))).alias("repeated_month_error")),
                 f"{root}/error")
    month = F.format_string("%04d-%02d", F.floor(F.col("period") / 12), F.col("period") % 12 + 1)
    return found.select("pk_producto", month.alias("month"), "actual", "forecast")
