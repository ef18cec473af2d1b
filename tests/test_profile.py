"""Profiles, schema differences and loads against plain versions."""

from __future__ import annotations

import math

from basalt.operators.profiling import profile
from basalt.plans import churn, listings, purchases


def test_profile_counts_every_column(spark, sf0001):
    rows = [(1.5, "a", 3), (-0.0, "A", None), (0.0, "a ", 3), (None, None, 4), (1.5, "a", 3)]
    found = {r["column_name"]: tuple(r)[1:] for r in
             profile(spark.createDataFrame(rows, "x double, `a.b` string, n bigint")).collect()}
    assert found["a.b"] == ("string", 4, 1, 3, "A", "a ", None, None)
    assert found["n"] == ("bigint", 4, 1, 2, "3", "4", None, None)
    assert found["x"][:4] == ("double", 4, 1, 2) and found["x"][5] == "1.5"
    assert math.isclose(found["x"][6], 0.75) and math.isclose(found["x"][7], math.sqrt(0.75))
    raw = listings.raw_listings(spark, sf0001)
    frame = raw.toPandas()
    whole = {r["column_name"]: r for r in listings.listings_profile(spark, sf0001).collect()}
    assert set(whole) == set(raw.columns)
    for c, r in whole.items():
        assert (r["non_null"], r["nulls"], r["distinct"]) == (frame[c].count(), frame[c].isna().sum(), frame[c].nunique())


def test_schema_diff_names_fields_that_one_side_lacks(spark, sf0001):
    left, right = dict(churn.subscribers(spark, sf0001).dtypes), dict(churn.updates(spark, sf0001).dtypes)
    expected = {(n, left.get(n), right.get(n)) for n in left | right if left.get(n) != right.get(n)}
    found = [tuple(r) for r in churn.churn_schema_diff(spark, sf0001).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_running_a_load_again_gives_the_same_tables(spark, sf0001, tmp_path):
    first, again = (sorted(map(tuple, purchases.purchases_validated_load(spark, sf0001, str(tmp_path)).collect()), key=repr)
                    for _ in range(2))
    assert first == again and sum(r[5] for r in first) == purchases.read_table(spark, sf0001, "purchases").count()
    cleaned = [listings.listings_cleanse(spark, sf0001, str(tmp_path / "clean")).count() for _ in range(2)]
    assert cleaned[0] == cleaned[1] > 0
