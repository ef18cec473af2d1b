"""Basket operators on hand-built purchase lines, and windowed rules against brute force."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from basalt.operators.rowid import sequential_ids

D0 = dt.date(2022, 1, 1)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(c, D0 + dt.timedelta(days=d), p, q) for c, d, p, q in rows],
        "fk_cliente bigint, fk_fecha_servicio date, fk_producto bigint, cantidad_producto bigint")


def _brute_force_rules(baskets, min_support, min_conf):
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    items = sorted(set().union(*sets)) if sets else []
    freq = {}
    frontier = [frozenset([i]) for i in items]
    while frontier:
        nxt = []
        for s in frontier:
            c = sum(1 for b in sets if s <= b)
            if c / n >= min_support:
                freq[s] = c
                nxt.append(s)
        cand = {a | b for a, b in itertools.combinations(nxt, 2) if len(a | b) == len(a) + 1}
        frontier = [c for c in cand if c not in freq]
    out = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for r in range(1, len(s)):
            for a in itertools.combinations(sorted(s), r):
                a = frozenset(a)
                cons = s - a
                conf = c / freq[a]
                if conf >= min_conf:
                    out[(tuple(sorted(a)), tuple(sorted(cons)))] = (c / n, conf, conf / (freq[cons] / n))
    return out


def test_sequential_ids_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    out = sequential_ids(df, ["k"], "rid").collect()
    assert sorted(r["rid"] for r in out) == list(range(1, 1001))
    assert all(r["rid"] == r["k"] + 1 for r in out)
