"""Aggregate-expression helpers used across profiling, cleaning and metrics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def lower_quantile(col: str, q: float) -> Column:
    """Exact discrete quantile: the smallest value v with at least a fraction q of values <= v.

    This is SQL's ``percentile_disc``; for 1, 2, 3, 4 and q = 0.5 it gives 2.
    NULLs are ignored.  The aggregate keeps a value -> count map per group, so
    memory follows the number of distinct values, not rows.
    """
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{col}`)")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num / den)
