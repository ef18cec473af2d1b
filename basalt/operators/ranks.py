"""Exact ranks and quantiles of columns of any size, without sorting in one task.

Rows are first counted by value.  The counted values are divided by range, so
each part only needs the number of rows in the parts before it, and the running
total inside a part gives the rank of every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basalt.session import checkpoint_dir


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """The non-NULL values of numeric columns one below the other: column, value (double)."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
               for c in columns]
    return df.select(F.inline(F.array(*entries))).where("value IS NOT NULL")


def ranked_values(values: DataFrame) -> DataFrame:
    """Every distinct value of each column with its rank.

    ``values`` has column and value.  Returns column, value, n (rows with the
    value), below (rows with a smaller one) and total (rows of the column).
    NaN counts as the greatest value.
    """
    spark = values.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (values.groupBy("column", "value").agg(F.count("*").alias("n"))
               .repartitionByRange(parts, "column", "value")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    # one row for each part and column
    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (counted.groupBy("column", "part").agg(F.sum("n").alias("size"))
             .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
             .withColumn("total", F.sum("size").over(Window.partitionBy("column"))).drop("size"))
    inside = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("smaller", F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .join(sizes, ["column", "part"])
            .select("column", "value", "n", (F.col("start") + F.col("smaller")).alias("below"), "total"))


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """For each column the smallest values with at least the given shares of rows up to them.

    The same values as SQL's ``percentile_disc``: for 1, 2, 3, 4 and 0.5 it is
    2.  Columns without values get None.
    """
    reached = (F.col("below") + F.col("n")) / F.col("total")
    found = ranked_values(long_values(df, columns)).groupBy("column").agg(
        F.array(*[F.min(F.when(reached >= share, F.col("value"))) for share in shares]).alias("values"))
    return {c: [None] * len(shares) for c in columns} | {r["column"]: r["values"] for r in found.collect()}


def score_cuts(values: DataFrame, classes: int) -> dict[str, list[float]]:
    """Where scores from 1 to ``classes`` begin when each counts the share of rows that do worse.

    A value scores 1 + floor(classes * below / total); equal values score the
    same.  Returns the least value of every score from 2 on, for each column;
    infinity where no value scores that high.
    """
    cuts = [F.coalesce(F.min(F.when(F.col("below") * classes >= F.col("total") * k, F.col("value"))),
                       F.lit(float("inf"))) for k in range(1, classes)]
    return {r["column"]: r["cuts"] for r in
            ranked_values(values).groupBy("column").agg(F.array(*cuts).alias("cuts")).collect()}
