"""Deterministic per-key randomness.

``rand(seed)`` depends on how rows are partitioned, so a re-run on a
different cluster (or a retried task after repartitioning) can tag rows
differently.  These helpers derive a uniform number in [0, 1) from the row's
key instead: the first 8 hex digits of ``md5(seed || ':' || key)`` divided by
2^32.  The same key and seed always give the same number.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def unit_hash(key: Column | str, seed: int | str) -> Column:
    """Uniform value in [0, 1) from a key column and a seed."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def row_fingerprint(*cols: Column | str) -> Column:
    """A text key built from several columns, NULL-safe, for hashing whole rows."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000"))
             for c in cols]
    return F.concat_ws("\u0001", *parts)


def pick_by_weights(u: Column, labels: list[str], weights: list[float]) -> Column:
    """Map a uniform value to a label by cumulative weights (weights are normalised)."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for label, w in zip(labels[:-1], weights[:-1]):
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
