"""Totals per day kept current from a stream of lines that may be loaded twice or late.

Spark's state store remembers the lines seen so far and the totals of every
day, so each run reads only new files.  There is no watermark: a line counts
however late it comes, which makes the state grow with the number of different
lines.  The RocksDB state store keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def update_daily_totals(lines: DataFrame, folder: str, *, day: str, quantity: str, loaded: str) -> None:
    """Count all pending files of the stream ``lines`` and publish the totals below ``folder``.

    Equal lines count once, whether they arrive together or apart.  Called again
    with the same folder it goes on where it stopped, also after a failure: a
    batch that is repeated publishes the same totals again.
    """
    totals = lines.dropDuplicates().groupBy(day).agg(
        F.count("*").alias("lines"), F.sum(quantity).alias("total_quantity"), F.max(loaded).alias("last_load"))

    def publish(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").partitionBy("batch").parquet(f"{folder}/totals")

    query = (totals.writeStream.outputMode("complete").option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the newest batch."""
    published = spark.read.parquet(f"{folder}/totals")
    newest = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == newest).drop("batch").distinct()
