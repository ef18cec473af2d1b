"""Short vectors for category values, from how often values occur together.

A value of a column is a token.  The tokens of columns with few values are
anchors: their co-occurrence counts with every token are whole numbers, summed
by Spark, so they are the same however rows are partitioned.  The leading
eigenvectors of the small anchor-by-anchor matrix give the directions, and
every other token is projected on them by its counts with the anchors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from basalt.session import checkpoint_dir

#: Columns with more training values than this have no anchors.
MOST_VALUES = 20


def _association(together: np.ndarray, first: np.ndarray, second: np.ndarray, rows: int) -> np.ndarray:
    """log of how much more often two tokens occur together than by chance, 0 if they don't."""
    with np.errstate(divide="ignore"):
        return np.maximum(0.0, np.log(together * float(rows) / (first[:, None] * second[None, :].astype(float))))


def _directions(matrix: np.ndarray, size: int) -> np.ndarray:
    """Matrix that turns associations with the anchors into vectors of ``size`` numbers."""
    values, vectors = np.linalg.eigh(matrix)
    top = np.argsort(-values, kind="stable")[:size]
    top = top[values[top] > 1e-9]
    chosen = vectors[:, top]
    # of the two possible signs, the one that makes the largest entry positive
    chosen = chosen * np.sign(chosen[np.abs(chosen).round(9).argmax(axis=0), np.arange(len(top))])
    out = np.zeros((len(matrix), size))
    out[:, : len(top)] = chosen / np.sqrt(values[top])
    return out


def embed_categories(df: DataFrame, key: str, columns: list[str], train: DataFrame, size: int = 5,
                     most_values: int = MOST_VALUES) -> DataFrame:
    """key and embedding: the mean vector of the row's values that occur in ``train``.

    NULLs are no values.  Rows without a known value get zeros.  Rows with equal
    values get equal embeddings, and running again gives the same numbers.
    """
    checkpoint_dir(df.sparkSession)

    def long(rows: DataFrame, names: list[str], *others: Column) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in names]
        return rows.select(*others, F.inline(F.array(*entries))).where("value IS NOT NULL")

    counts = long(train, columns).groupBy("column", "value").count().checkpoint()
    few = [r["column"] for r in counts.groupBy("column").count().where(F.col("count") <= most_values).collect()]
    anchors = counts.where(F.col("column").isin(few)).orderBy("column", "value").collect()
    many = [c for c in columns if c not in few]
    if not anchors:
        return df.select(key, F.array(*[F.lit(0.0)] * size).alias("embedding"))

    held = [F.coalesce((F.col(a["column"]) == a["value"]).cast("int"), F.lit(0)) for a in anchors]
    marked = [x.alias(f"_a{i}") for i, x in enumerate(held)]
    sums = F.array(*[F.sum(f"_a{i}") for i in range(len(anchors))]).alias("together")
    rows = train.count()
    seen = np.array([a["count"] for a in anchors])
    pairs = {(r["column"], r["value"]): r["together"] for r in
             long(train, few, *marked).groupBy("column", "value").agg(sums).collect()}
    together = np.array([pairs[a["column"], a["value"]] for a in anchors])
    associations = _association(together, seen, seen, rows)
    directions = _directions(associations, size)
    vectors = associations @ directions

    def literal(numbers: np.ndarray) -> Column:
        return F.array(*[F.lit(float(x)) for x in numbers])

    # anchors need no join: each row looks its own up by column and value
    parts: dict[str, Column] = {}
    for column in few:
        own = [(a["value"], literal(v)) for a, v in zip(anchors, vectors) if a["column"] == column]
        parts[column] = F.try_element_at(F.create_map(*[x for value, v in own for x in (F.lit(value), v)]), F.col(column))
    if many:
        chance = F.lit(float(rows)) / F.col("count")
        scores = F.zip_with("together", literal(1.0 / seen), lambda n, share: F.greatest(
            F.lit(0.0), F.when(n > 0, F.log(n * share * chance)).otherwise(F.lit(0.0))))
        projected = [F.aggregate(F.zip_with("scores", literal(directions[:, i]), lambda a, b: a * b), F.lit(0.0),
                                 lambda total, x: total + x) for i in range(size)]
        known = (long(train, many, *marked).groupBy("column", "value")
                 .agg(sums, F.count("*").alias("count")).withColumn("scores", scores)
                 .select("column", "value", F.array(*projected).alias("vector")).checkpoint())
    for i, column in enumerate(many):
        own = known.where(F.col("column") == column).select(F.col("value").alias(column), F.col("vector").alias(f"_v{i}"))
        df = df.join(own, column, "left")
        parts[column] = F.col(f"_v{i}")
    # always added in the same order
    vectors_of_row = F.filter(F.array(*[parts[c] for c in columns]), lambda v: v.isNotNull())
    zeros = F.array(*[F.lit(0.0)] * size)
    mean = F.transform(F.aggregate("_vectors", zeros, lambda total, v: F.zip_with(total, v, lambda a, b: a + b)),
                       lambda x: x / F.greatest(F.size("_vectors"), F.lit(1)))
    return df.withColumn("_vectors", vectors_of_row).select(key, mean.alias("embedding"))
