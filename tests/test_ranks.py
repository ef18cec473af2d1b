"""Distributed ranks and quantiles against a plain sort; category vectors that repeat exactly."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from basalt.operators.category_vectors import embed_categories
from basalt.operators.ranks import exact_quantiles, long_values, ranked_values
from basalt.plans import churn


def test_ranks_and_quantiles_equal_a_plain_sort(spark):
    draw = random.Random(5)
    # half of all rows hold one value, some none, one is not a number
    rows = [(draw.choice([7.0, 7.0, draw.gauss(0, 9), None]), draw.randint(0, 3), None) for _ in range(3000)]
    rows += [(float("nan"), None, None), (-math.inf, 5, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double").repartition(5)

    def order(v):
        return math.isnan(v), v

    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    found = exact_quantiles(df, ["a", "b", "c"], shares)
    assert found["c"] == [None] * len(shares)
    for i, name in enumerate("ab"):
        values = sorted((float(r[i]) for r in rows if r[i] is not None), key=order)
        expected = [next(v for k, v in enumerate(values, 1) if k / len(values) >= share) for share in shares]
        assert repr(found[name]) == repr(expected)
        ranked = {repr(r["value"]): (r["n"], r["below"], r["total"]) for r in
                  ranked_values(long_values(df, [name])).collect()}
        texts = [repr(v) for v in values]
        assert ranked == {t: (texts.count(t), texts.index(t), len(texts)) for t in set(texts)}
    assert exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}


def test_category_vectors_repeat_and_place_like_values_together(spark, sf001):
    subscribers = churn.subscribers(spark, sf001)
    columns = ["InternetService", "OnlineSecurity", "StreamingTV", "Contract", "TotalCharges"]

    def embedded(parts: int, most_values: int = 20) -> dict:
        df = subscribers.repartition(parts)
        return {r[0]: r[1] for r in embed_categories(
            df, "customerID", columns, df.where(churn.standard_split() == "train"), 4, most_values).collect()}

    first = embedded(1)
    assert first == embedded(7) and len(first) == subscribers.count()
    assert all(len(v) == 4 and all(map(math.isfinite, v)) for v in first.values())
    no_internet = "No internet service"
    train = subscribers.where(churn.standard_split() == "train")
    values = {"a": ("No", no_internet), "b": (None, no_internet), "c": ("DSL", "Yes"), "d": (None, None), "e": ("?", "?")}
    rows = spark.createDataFrame([(k, *v) for k, v in values.items()],
                                 "customerID string, InternetService string, OnlineSecurity string")
    v = {r[0]: r[1] for r in embed_categories(rows, "customerID", ["InternetService", "OnlineSecurity"], train).collect()}

    def cosine(x, y):
        return sum(a * b for a, b in zip(x, y)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))

    assert v["d"] == v["e"] == [0.0] * 5
    assert cosine(v["a"], v["b"]) > 0.9 > 0.5 > cosine(v["a"], v["c"])
    assert embed_categories(rows, "customerID", ["OnlineSecurity"], train.limit(0)).select(
        F.max(F.array_max("embedding"))).first()[0] == 0.0
