"""Profiling operators: per-column statistics, missing values, summaries, histograms,
correlations and value counts.

Per-column statistics are computed in one wide aggregate (one scan for all
columns) that produces a single row of structs, which ``inline`` turns into one
row per column, so nothing but the final small result is assembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from basalt.operators.cleaning import is_sentinel
from basalt.operators.ranks import long_values, ranked_values


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def profile(df: DataFrame) -> DataFrame:
    """Type, non-NULL and NULL counts, distinct count, min, max (as text), mean and stddev.

    Distinct values are counted from one table of (column, value), which partial
    aggregation keeps as small as the number of different values.
    """
    parts, values = [], []
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        is_double = isinstance(f.dataType, (DoubleType, FloatType))
        # adding 0 makes negative zero the same as zero
        values.append(F.struct(F.lit(f.name).alias("column_name"),
                               (c + F.lit(0.0) if is_double else c).cast("string").alias("value")))
        parts.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(c).alias("non_null"),
            F.count_if(c.isNull()).alias("nulls"),
            F.min(c).cast("string").alias("min"),
            F.max(c).cast("string").alias("max"),
            (F.avg(c) if is_double else F.lit(None).cast("double")).alias("mean"),
            (F.stddev_samp(c) if is_double else F.lit(None).cast("double")).alias("stddev"),
        ).alias(f"p{i}"))
    wide = df.agg(*parts)
    stats = wide.select(F.inline(F.array(*[F.col(f"p{i}") for i in range(len(parts))])))
    different = (df.select(F.inline(F.array(*values))).where("value IS NOT NULL").distinct()
                 .groupBy("column_name").agg(F.count("*").alias("distinct")))
    return (stats.join(different, "column_name", "left")
            .select("column_name", "data_type", "non_null", "nulls", F.coalesce("distinct", F.lit(0)).alias("distinct"),
                    "min", "max", "mean", "stddev"))


def missing_report(df: DataFrame) -> DataFrame:
    """NULLs and sentinel values (NaN, blank, 'null', 'none', 'nan', 'n/a') per column."""
    parts = []
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        parts.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.count_if(c.isNull()).alias("nulls"),
            F.count_if(c.isNotNull() & is_sentinel(c, f.dataType)).alias("sentinels"),
        ).alias(f"p{i}"))
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *parts)
    long = wide.select("_n", F.inline(F.array(*[F.col(f"p{i}") for i in range(len(parts))])))
    missing = F.col("nulls") + F.col("sentinels")
    return long.select("column_name", "nulls", "sentinels", missing.alias("missing"),
                       (F.lit(100.0) * missing / F.col("_n")).alias("missing_pct"))


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min, discrete quartiles and max for each column."""
    reached = (F.col("below") + F.col("n")) / F.col("total")
    # columns without values are missing among the quartiles
    quartiles = ranked_values(long_values(df, columns)).groupBy("column").agg(
        *[F.min(F.when(reached >= share, F.col("value"))).alias(name)
          for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])
    parts = []
    for i, name in enumerate(columns):
        c = _q(name)
        parts.append(F.struct(
            F.lit(name).alias("column_name"), F.count(c).alias("count"),
            F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
            F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max")).alias(f"p{i}"))
    wide = df.agg(*parts)
    moments = wide.select(F.inline(F.array(*[F.col(f"p{i}") for i in range(len(parts))])))
    return (moments.join(quartiles.withColumnRenamed("column", "column_name"), "column_name", "left")
            .select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage of every value (NULL included), most frequent first."""
    n = df.count()
    counts = df.groupBy(_q(column).alias("value")).count()
    return (counts.select(F.col("value").cast("string").alias("value"), "count",
                          (F.lit(100.0) * F.col("count") / F.lit(float(max(n, 1)))).alias("pct"))
                  .orderBy(F.col("count").desc(), F.col("value").asc_nulls_first()))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the smallest and largest value.

    The largest value falls in the last bin; empty bins appear with count 0;
    when all values are equal there is one bin holding every row.
    """
    spark = df.sparkSession
    values = df.where(_q(column).isNotNull())
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(lo), float(hi)
    if hi == lo:
        n = values.count()
        return spark.createDataFrame([(0, lo, lo, n)], "bin int, lower double, upper double, count bigint")
    width = (hi - lo) / bins
    b = F.least(F.floor((_q(column) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(b.alias("bin")).count()
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair, over rows where both values are present.

    NULL when fewer than two such rows or a column is constant on them; the
    diagonal is exactly 1 when defined.  Each row is expanded in the pipeline
    into one (pair, a, b) row per unordered pair and reduced by a small
    grouped aggregate, which Spark combines map-side, so only one partial row
    per pair and task is shuffled.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("_pair"), _q(columns[i]).cast("double").alias("_a"),
                 _q(columns[j]).cast("double").alias("_b"))
        for k, (i, j) in enumerate(pairs)])))
    both = long.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    stats = both.groupBy("_pair").agg(
        F.corr("_a", "_b").alias("_c"), F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_a").alias("_sa"), F.stddev_samp("_b").alias("_sb"))
    pair_names = df.sparkSession.createDataFrame(
        [(k, columns[i], columns[j]) for k, (i, j) in enumerate(pairs)],
        "_pair int, col_a string, col_b string")
    full = pair_names.join(stats, "_pair", "left")
    defined = (F.col("_n") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0)
    diagonal = F.col("col_a") == F.col("col_b")
    value = F.when(defined, F.when(diagonal, F.lit(1.0)).otherwise(F.col("_c")))
    there = F.struct(F.col("col_a").alias("col_a"), F.col("col_b").alias("col_b"),
                     value.alias("corr"))
    back = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"),
                    value.alias("corr"))
    both_ways = F.when(diagonal, F.array(there)).otherwise(F.array(there, back))
    return full.select(F.inline(both_ways))


def numeric_columns(df: DataFrame, only_double: bool = False) -> list[str]:
    kinds = (DoubleType, FloatType) if only_double else (NumericType,)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def pivot_wide(df: DataFrame, key: list[str], pivot_col: str, value_col: str,
               values: list | None = None, agg: str = "first") -> DataFrame:
    """Long to wide: one column per value of ``pivot_col``.

    Give ``values`` to skip the extra pass Spark needs to discover them.
    """
    grouped = df.groupBy(*key).pivot(pivot_col, values)
    return grouped.agg(getattr(F, agg)(value_col))


def unpivot_long(df: DataFrame, key: list[str], columns: list[str], name: str = "name",
                 value: str = "value") -> DataFrame:
    """Wide to long: one row per key and listed column (NULL values kept)."""
    return df.unpivot(key, columns, name, value)
