"""One model per group, trained from sufficient statistics.

A least-squares fit needs only the Gram matrix X'X, X'y and the row count of
each group.  Those are sums, so Spark computes them with a partial (map-side)
aggregate: a group holding a third of all rows is reduced inside every task
before anything is shuffled, and no group's rows are ever gathered in one
place.  The tiny per-group systems are then solved in Arrow batches, and the
training error is a second distributed pass with the fitted coefficients
joined back by group key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def usable(features: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in features])


def fit_linear_per_group(df: DataFrame, group: str, features: list[str], label: str) -> DataFrame:
    """Ordinary least squares with intercept per group, on rows with all features present.

    Returns ``group``, ``n_used`` and ``coefficients`` (intercept first).
    """
    cols = ["_one", *features]
    rows = df.where(usable(features) & F.col(label).isNotNull()).withColumn("_one", F.lit(1.0))
    aggs = [F.count(F.lit(1)).alias("n_used")]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a) * F.col(cols[j])).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"b_{i}"))
    stats = rows.groupBy(group).agg(*aggs)
    p = len(cols)
    gtype = dict(df.dtypes)[group]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            coefs = []
            for _, r in pdf.iterrows():
                g = np.zeros((p, p))
                for i in range(p):
                    for j in range(i, p):
                        g[i, j] = g[j, i] = r[f"g_{i}_{j}"]
                b = np.array([r[f"b_{i}"] for i in range(p)])
                coefs.append(list(np.linalg.lstsq(g, b, rcond=None)[0]))
            yield pd.DataFrame({group: pdf[group], "n_used": pdf["n_used"], "coefficients": coefs})

    return stats.mapInPandas(solve, f"{group} {gtype}, n_used bigint, coefficients array<double>")


def predict_linear(df: DataFrame, models: DataFrame, group: str, features: list[str],
                   name: str = "prediction") -> DataFrame:
    """Score rows with their group's coefficients; NULL if a feature is NULL or no model."""
    joined = df.join(models.select(group, "coefficients"), group, "left")
    pred = F.col("coefficients")[0]
    for i, c in enumerate(features):
        pred = pred + F.col("coefficients")[i + 1] * F.col(c)
    return joined.withColumn(name, F.when(usable(features), pred)).drop("coefficients")


def training_error(df: DataFrame, models: DataFrame, group: str, features: list[str],
                   label: str) -> DataFrame:
    """Mean squared error of each group's model on its own usable rows."""
    scored = predict_linear(df.where(usable(features)), models, group, features, "_p")
    return scored.groupBy(group).agg(F.avg((F.col(label) - F.col("_p")) ** 2).alias("mse"))
