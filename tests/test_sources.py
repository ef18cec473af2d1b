"""Readers and writers: multi-line CSV, nested JSON, other formats, reports and catalog tables."""

from __future__ import annotations

import glob
import json

import pytest

from basalt.sources import sinks, tables


def test_multiline_csv_keeps_quoted_newlines(spark, tmp_path):
    # invented survey comments, made up for this test
    path = tmp_path / "comments.csv"
    path.write_text('id,text\n1,"línea uno\nlínea dos, con ""comillas"""\n2,simple\n', encoding="utf-8")
    df = tables.read_csv(spark, str(path), schema="id int, text string", multiline=True)
    rows = {r["id"]: r["text"] for r in df.collect()}
    assert rows == {1: 'línea uno\nlínea dos, con "comillas"', 2: "simple"}


def test_nested_json_lines(spark, tmp_path):
    path = tmp_path / "runs.json"
    path.write_text("\n".join(json.dumps(r) for r in [
        {"run": "a", "params": {"depth": 3}, "tags": ["x", "y"]},
        {"run": "b", "params": {"depth": 5}, "tags": []}]) + "\n")
    df = tables.read_json(spark, str(path))
    got = {r["run"]: (r["params"]["depth"], list(r["tags"])) for r in df.collect()}
    assert got == {"a": (3, ["x", "y"]), "b": (5, [])}


@pytest.mark.parametrize("fmt", ["json", "orc", "parquet"])
def test_formats_round_trip(spark, tmp_path, fmt):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "k int, s string, x double")
    path = sinks.write_format(df, str(tmp_path / fmt), fmt)
    back = tables.read_format(spark, path, fmt, schema="k int, s string, x double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_and_report_outputs(spark, tmp_path):
    df = spark.createDataFrame([("uno",), ("dos",)], "value string")
    sinks.write_format(df, str(tmp_path / "t"), "text")
    assert sorted(r[0] for r in tables.read_format(spark, str(tmp_path / "t"), "text").collect()) == \
        ["dos", "uno"]
    rules = spark.createDataFrame([([1, 2], 0.5)], "items array<bigint>, support double")
    sinks.write_report(rules, str(tmp_path / "r"), sort_by=["support"])
    files = glob.glob(str(tmp_path / "r" / "*.csv"))
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").read().splitlines() == ['items,support', '"[1,2]",0.5']


def test_fixed_file_count_and_existing_output_is_kept(spark, tmp_path):
    df = spark.range(100)
    sinks.write_parquet(df, str(tmp_path / "p"), files=4)
    assert len(glob.glob(str(tmp_path / "p" / "*.parquet"))) == 4
    with pytest.raises(Exception):
        sinks.write_parquet(df, str(tmp_path / "p"))
    assert spark.read.parquet(str(tmp_path / "p")).count() == 100


def test_catalog_table_append_matches_columns_by_name(spark, tmp_path):
    name = "appended_by_name_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = spark.createDataFrame([(1, "a")], "k int, s string")
    spark.sql(f"CREATE TABLE {name} (k int, s string) USING parquet LOCATION '{tmp_path / 'tbl'}'")
    sinks.save_table(first, name, mode="append")
    sinks.save_table(spark.createDataFrame([("b", 2)], "s string, k int"), name, mode="append")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "b")]
    spark.sql(f"DROP TABLE {name}")
    assert spark.read.parquet(str(tmp_path / "tbl")).count() == 2
