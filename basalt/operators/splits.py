"""Train/validate/test splits that do not depend on partitioning.

Every row's side comes from a hash of its key and a seed (see
``basalt.functions.keys``), so a split is repeatable however the data is
partitioned, and rows are tagged in one pass (none lost or doubled, unlike
splitting by set difference).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from basalt.functions.keys import pick_by_weights, unit_hash


def tag_random(df: DataFrame, key: Column | str, labels: list[str], weights: list[float],
               seed: int = 42, name: str = "split") -> DataFrame:
    """Tag each row with one of ``labels``, drawn with ``weights`` from the key hash."""
    return df.withColumn(name, pick_by_weights(unit_hash(key, seed), labels, weights))


def tag_stratified(df: DataFrame, class_col: str, key: str, train_fraction: float = 0.8,
                   seed: int = 42, name: str = "split", resolution_bits: int = 20) -> DataFrame:
    """Exactly ``floor(train_fraction * n_c + 0.5)`` rows of every class go to 'train'.

    Rows of a class are ordered by (key hash, key) and the first quota rows
    are 'train'.  A class can hold a large share of all rows, so the order is
    never materialised in one task: hashes are bucketed into 2^resolution_bits
    cells, per-(class, cell) counts (a table bounded by classes x cells) locate
    the cell where each class's quota ends, and only the rows of that single
    boundary cell are ranked individually.
    """
    NULL_CLASS = "\u0000<null>"
    u = unit_hash(key, seed)
    cells = 1 << resolution_bits
    tagged = df.withColumns({
        "_cls": F.coalesce(F.col(class_col).cast("string"), F.lit(NULL_CLASS)),
        "_u": u,
    }).withColumn("_cell", F.floor(F.col("_u") * cells).cast("int"))

    counts = tagged.groupBy("_cls", "_cell").agg(F.count(F.lit(1)).alias("_c"))
    per_class = Window.partitionBy("_cls")
    running = per_class.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("_total", F.sum("_c").over(per_class))
                 .withColumn("_upto", F.sum("_c").over(running))
                 .withColumn("_quota", F.floor(F.col("_total") * F.lit(train_fraction) + 0.5))
                 .withColumn("_before", F.col("_upto") - F.col("_c")))
    # cells wholly inside the quota are train, wholly after it test; one cell per class straddles
    cell_side = cum.select(
        "_cls", "_cell",
        F.when(F.col("_upto") <= F.col("_quota"), F.lit("train"))
         .when(F.col("_before") >= F.col("_quota"), F.lit("test"))
         .otherwise(F.lit(None)).alias("_side"),
        (F.col("_quota") - F.col("_before")).alias("_take"))
    joined = tagged.join(cell_side, ["_cls", "_cell"])
    boundary = joined.where(F.col("_side").isNull())
    in_cell = Window.partitionBy("_cls", "_cell").orderBy("_u", key)
    boundary = boundary.withColumn(
        "_side", F.when(F.row_number().over(in_cell) <= F.col("_take"), F.lit("train"))
                  .otherwise(F.lit("test")))
    decided = joined.where(F.col("_side").isNotNull())
    out = decided.unionByName(boundary)
    return out.withColumnRenamed("_side", name).drop("_cls", "_u", "_cell", "_take")


def class_balance(df: DataFrame, split_col: str, class_col: str) -> DataFrame:
    """Per (split, class): rows, share within the split, share overall and their difference."""
    n = df.count()
    cells = df.groupBy(split_col, class_col).agg(F.count(F.lit(1)).alias("count"))
    split_tot = df.groupBy(split_col).agg(F.count(F.lit(1)).alias("_split_n"))
    class_tot = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("_class_n"))
    out = (cells.join(split_tot, split_col)
                .join(class_tot, cells[class_col].eqNullSafe(class_tot[class_col]))
                .drop(class_tot[class_col]))
    return out.select(
        split_col, class_col, "count",
        (F.col("count") / F.col("_split_n")).alias("share"),
        (F.col("_class_n") / F.lit(float(max(n, 1)))).alias("overall_share"),
        ((F.col("count") / F.col("_split_n")) - (F.col("_class_n") / F.lit(float(max(n, 1)))))
        .alias("diff"))
