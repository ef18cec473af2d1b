"""Cleaning and data-quality operators.

Each operator is one pass of column expressions or one aggregate followed by
a projection; per-column statistics are computed in a single wide ``agg`` (one
job for all columns) and only those few numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, FloatType, NumericType, StringType,
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def columns_of_type(df: DataFrame, *types) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def normalize_nulls(df: DataFrame, sentinels: tuple[str, ...] = ("null",)) -> DataFrame:
    """Sentinel text (exact match) becomes NULL in string columns; other columns untouched."""
    targets = set(string_columns(df))
    return df.select(*[
        (F.when(F.col(f"`{c}`").isin(*sentinels), F.lit(None).cast("string"))
          .otherwise(F.col(f"`{c}`")).alias(c)) if c in targets else F.col(f"`{c}`")
        for c in df.columns])


def yes_no_to_bool(c: Column, yes: str = "Yes", no: str = "No") -> Column:
    """'Yes' -> true, 'No' -> false, anything else NULL (exact, case-sensitive)."""
    return F.when(c == yes, F.lit(True)).when(c == no, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def int_flag_to_bool(c: Column) -> Column:
    """1 -> true, 0 -> false, anything else NULL."""
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


#: Digits with an optional sign, decimal point and exponent; no words such as NaN.
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number(c: Column) -> Column:
    """Text read as a decimal number after trimming white space; anything else gives NULL."""
    return F.regexp_extract(c, rf"^\s*({DECIMAL})\s*$", 1).try_cast("double")


def parse_currency(c: Column) -> Column:
    """'$1,200.00' -> 1200.0: drop '$' and ',' then parse; unreadable text gives NULL."""
    return parse_number(F.translate(c, "$,", ""))


def fill_by_type(df: DataFrame, number: float = 0.0, flag: bool = False,
                 text: str = "No") -> DataFrame:
    """Fill NULLs with a constant chosen by column type."""
    numeric = columns_of_type(df, NumericType)
    flags = columns_of_type(df, BooleanType)
    texts = columns_of_type(df, StringType)
    out = df
    if numeric:
        out = out.na.fill(number, subset=numeric)
    if flags:
        out = out.na.fill(flag, subset=flags)
    if texts:
        out = out.na.fill(text, subset=texts)
    return out


def null_counts(df: DataFrame, columns: list[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and NULL count per column, in one aggregate pass."""
    cols = columns or df.columns
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}")
                   for i, c in enumerate(cols)]).first()
    return int(row["__n"]), {c: int(row[f"m{i}"]) for i, c in enumerate(cols)}


def sparse_column_report(df: DataFrame, max_share: float = 0.6,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: NULL count, share of rows, and whether it is kept (share < max_share)."""
    cols = df.columns
    n_expr = F.count(F.lit(1))
    wide = df.agg(n_expr.alias("__n"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    long = wide.select("__n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"m{i}").cast("bigint").alias("missing"))
        for i, c in enumerate(cols)])))
    share = F.col("missing") / F.col("__n")
    kept = (share < F.lit(max_share)) | F.col("column_name").isin(*keep) if keep else share < F.lit(max_share)
    return (long.select("column_name", "position", "missing", share.alias("share"),
                        F.coalesce(kept, F.lit(True)).alias("kept")))


def drop_sparse_columns(df: DataFrame, max_share: float = 0.6, keep: tuple[str, ...] = ()) -> DataFrame:
    report = sparse_column_report(df, max_share, keep).where(~F.col("kept")).collect()
    return df.drop(*[r["column_name"] for r in report])


def non_null_count(columns: list[str]) -> Column:
    """Number of non-NULL values among ``columns`` in a row."""
    return sum((F.col(f"`{c}`").isNotNull().cast("int") for c in columns), F.lit(0))


def drop_sparse_rows(df: DataFrame, min_non_null: int) -> DataFrame:
    """Keep rows with at least ``min_non_null`` non-NULL values."""
    return df.where(non_null_count(df.columns) >= min_non_null)


def drop_rare_groups(df: DataFrame, group_col: str, value_col: str, *, n_smallest: int = 2,
                     max_share: float = 0.2, max_mean: float = 20.0) -> DataFrame:
    """Drop rows of the smallest groups when those groups are both small and cheap.

    Of the ``n_smallest`` groups by row count (ties: smaller value first), a
    group is removed when its share of all rows is below ``max_share`` and its
    mean ``value_col`` is below ``max_mean``.  Rows with a NULL group always
    remain.  The smallest groups come from a distributed top-k over the
    per-group table; removal is an anti join against the few removed values.
    """
    groups = (df.where(F.col(group_col).isNotNull())
                .groupBy(group_col)
                .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value_col).alias("mean_value")))
    total = df.count()
    smallest = groups.orderBy(F.col("cnt"), F.col(group_col)).limit(n_smallest)
    removed = smallest.where((F.col("cnt") / F.lit(float(max(total, 1))) < F.lit(max_share))
                             & (F.col("mean_value") < F.lit(max_mean)))
    return df.join(removed.select(group_col), group_col, "left_anti")


def missing_flags(df: DataFrame, columns: list[str], suffix: str = "_na") -> DataFrame:
    """Add ``<c>_na`` = 1.0 where ``c`` is NULL, else 0.0."""
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("double") for c in columns})


def is_sentinel(c: Column, dtype) -> Column:
    """NaN for floating columns; blank or 'null'/'none'/'nan'/'n/a' (any case) for text."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.isnan(c)
    if isinstance(dtype, StringType):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).isin("", "null", "none", "nan", "n/a")
    return F.lit(False)
