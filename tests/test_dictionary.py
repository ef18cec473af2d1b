"""The data dictionary describes every stored column and leaves the catalog as it was."""

from __future__ import annotations

import os

import pytest

from basalt.plans.dictionary import RAW_TABLES, catalog_data_dictionary
from basalt.sources.tables import read_table


def catalog(spark) -> tuple:
    return tuple(d.name for d in spark.catalog.listDatabases()), tuple(t.name for t in spark.catalog.listTables())


def test_dictionary_lists_all_columns_and_removes_its_schema(spark, sf0001):
    before, files = catalog(spark), sorted(os.listdir(sf0001))
    rows = sorted(map(tuple, catalog_data_dictionary(spark, sf0001).collect()))
    expected = []
    for name in RAW_TABLES:
        table = read_table(spark, sf0001, name)
        n = table.count()
        expected += [(name, i, c, kind, n) for i, (c, kind) in enumerate(table.dtypes, 1)]
    assert rows == sorted(expected)
    assert catalog(spark) == before and sorted(os.listdir(sf0001)) == files


def test_catalog_is_unchanged_after_a_failure_half_way(spark, sf0001, tmp_path):
    before = catalog(spark)
    with pytest.raises(Exception, match="infer schema"):
        catalog_data_dictionary(spark, sf0001, ("purchases", "missing", "people"))
    assert catalog(spark) == before
    spark.range(0).selectExpr("id AS Id", "named_struct('a', array(id)) AS nested").write.parquet(f"{tmp_path}/none.parquet")
    assert [tuple(r) for r in catalog_data_dictionary(spark, str(tmp_path), ("none",)).collect()] == [
        ("none", 1, "Id", "bigint", 0), ("none", 2, "nested", "struct<a:array<bigint>>", 0)]
