"""Feature-engineering operators: bins, bands, ordinal maps, encoders and scalers.

Anything learned from data (category order, quantiles, deviations, means) is
fitted on training rows only, with one aggregate, and then applied to every
row as a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basalt.operators.ranks import exact_quantiles


def bucketize(c: Column, splits: list[float]) -> Column:
    """Left-closed bins: [s0, s1) -> 0, [s1, s2) -> 1, ...; below s0, NULL or beyond -> NULL."""
    expr = None
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = c >= F.lit(float(lo))
        if hi != float("inf"):
            cond = cond & (c < F.lit(float(hi)))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr.otherwise(F.lit(None).cast("double"))


def band_label(c: Column, bands: list[tuple[float, float, str]], fallback: str = "invalid",
               first_closed: bool = True) -> Column:
    """Right-closed bands (lo, hi] named by label; the first band also includes lo."""
    expr = None
    for i, (lo, hi, name) in enumerate(bands):
        lower = (c >= F.lit(lo)) if (i == 0 and first_closed) else (c > F.lit(lo))
        cond = lower & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback))


def ordinal_map(c: Column, mapping: dict[str, int]) -> Column:
    """Exact-text lookup into a fixed map; anything else (and NULL) gives NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def fit_frequency_index(train: DataFrame, col: str) -> list[str]:
    """Category order for indexing: training count descending, ties by code point.

    Returns the ordered category values (one per distinct value, a small list).
    """
    rows = (train.where(F.col(col).isNotNull()).groupBy(col).count()
                 .orderBy(F.col("count").desc(), F.col(col)).collect())
    return [r[col] for r in rows]


def apply_index(c: Column, labels: list[str]) -> Column:
    """Index of the value in ``labels``; NULL or unseen values get len(labels)."""
    if not labels:
        return F.lit(0.0)
    pairs = [x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(float(len(labels))))


def one_hot_array(index: Column, size: int) -> Column:
    """Array of ``size`` doubles with 1.0 at ``index`` (index == size: all zeros)."""
    if size == 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == index.cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)))


def fit_iqr(train: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Interquartile range (discrete quartiles) of each column over non-NULL training values."""
    quartiles = exact_quantiles(train, cols, [0.25, 0.75])
    return {c: None if q1 is None else q3 - q1 for c, (q1, q3) in quartiles.items()}


def fit_stddev(train: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column over non-NULL training values."""
    row = train.agg(*[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (None if row[f"s{i}"] is None else float(row[f"s{i}"])) for i, c in enumerate(cols)}


def scale_by(c: Column, scale: float | None) -> Column:
    """x / scale; NULL stays NULL; 0.0 when the scale is 0 or undefined."""
    if scale is None or scale == 0 or scale != scale:
        return F.when(c.isNotNull(), F.lit(0.0))
    return c.cast("double") / F.lit(float(scale))


def target_mean_encode(df: DataFrame, train: DataFrame, category: str, target: str,
                       name: str) -> DataFrame:
    """Replace a category by the mean training target of that category (unseen: NULL).

    The per-category table has one row per distinct value and is joined back
    with an equi-join; Spark broadcasts it at runtime when its measured size
    is small.
    """
    means = train.groupBy(category).agg(F.avg(target).alias(name))
    return df.join(means, df[category].eqNullSafe(means[category]) & means[category].isNotNull(),
                   "left").drop(means[category])
