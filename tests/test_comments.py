"""The comment index: incremental syncs equal a rebuild, unchanged texts are not re-encoded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basalt.plans import comments as CM
from basalt.sources.sinks import write_csv_export
from basalt.streaming.index_sync import EmbeddingIndex, hashing_encoder
from tests.oracle import assert_same


def _feed(spark):
    # invented survey comments, made up for this test
    rows = [
        (1, "Muy buen servicio", "insert", 0), (2, "Lento", "insert", 0), (3, None, "insert", 1),
        (2, "Lento", "update_preimage", 2), (2, "Muy lento", "update_postimage", 2),
        (1, "Muy buen servicio", "delete", 3), (4, "", "insert", 3),
        (3, None, "update_preimage", 4), (3, "Ahora sí", "update_postimage", 4),
        (1, "Volví", "insert", 5), (4, "", "update_preimage", 5), (4, "", "update_postimage", 5),
        (2, "Muy lento", "delete", 6),
    ]
    return spark.createDataFrame(
        rows, "Columna1 bigint, Comentarios_y_Sugerencias string, _change_type string, "
              "_commit_version bigint")


def test_version_by_version_equals_rebuild(spark, tmp_path):
    feed = _feed(spark)
    step = EmbeddingIndex(spark, str(tmp_path / "step"), "Columna1")
    for v in range(7):
        step.sync(feed, "Comentarios_y_Sugerencias", up_to=v)
    whole = EmbeddingIndex(spark, str(tmp_path / "whole"), "Columna1")
    whole.sync(feed, "Comentarios_y_Sugerencias")
    a = sorted((r[0], r[1], r[2], tuple(r[3])) for r in step.read().collect())
    b = sorted((r[0], r[1], r[2], tuple(r[3])) for r in whole.read().collect())
    assert a == b
    assert [(r[0], r[1], r[2]) for r in a] == [(1, "Volví", 5), (3, "Ahora sí", 4), (4, "", 5)]


def test_unchanged_text_is_not_reencoded(spark, tmp_path):
    feed = _feed(spark)
    index = EmbeddingIndex(spark, str(tmp_path / "i"), "Columna1")
    index.sync(feed, "Comentarios_y_Sugerencias", up_to=4)
    stats = index.sync(feed, "Comentarios_y_Sugerencias", up_to=5)
    # version 5 re-inserts comment 1 (new text) and rewrites comment 4 with the same text
    assert stats["encoded"] == 1
    assert index.last_synced() == 5


def test_encoder_sees_batches_of_at_most_one_hundred(spark):
    from basalt.streaming.index_sync import encode_texts

    def encoder(texts):
        assert len(texts) <= 100
        return [[float(len(texts))] + v[1:] for v in hashing_encoder(8)(texts)]

    df = spark.range(250).select(F.col("id").cast("string").alias("text")).coalesce(1)
    out = encode_texts(df, "text", encoder).collect()
    assert len(out) == 250 and all(len(r["embedding"]) == 8 for r in out)
    assert sorted({r["embedding"][0] for r in out}) == [50.0, 100.0]


def test_index_matches_live_comments(spark, sf001, duck_sf001):
    idx = CM.comment_index_sync(spark, sf001)
    assert_same(idx.select("Columna1", "text", "commit_version"), duck_sf001, CM.CURRENT_COMMENTS_SQL)


def test_monthly_terms_count_each_live_comment_once(spark):
    # invented survey comments, made up for this test
    rows = [(1, "Muy MUY bueno, 10 de 10", "insert", 0, "2024-01-05"), (2, "bueno\u0301!", "insert", 0, "2024-01-06"),
            (3, None, "insert", 0, "2024-01-07"), (4, "123", "insert", 1, "2024-01-31"),
            (5, "malo", "insert", 1, "2024-01-31"), (5, "malo", "delete", 1, "2024-01-31"),
            (6, "malo", "insert", 1, "2024-01-31"), (6, "Éxito", "update_postimage", 2, "2024-02-01")]
    feed = spark.createDataFrame(rows, "Columna1 long, Comentarios_y_Sugerencias string, _change_type string, "
                                       "_commit_version long, day string")
    found = CM.terms_monthly(feed.withColumn("_commit_timestamp", F.to_timestamp("day")))
    assert {tuple(r) for r in found.collect()} == {
        ("2024-01", "muy", 1, 1 / 3), ("2024-01", "bueno", 1, 1 / 3), ("2024-01", "de", 1, 1 / 3),
        ("2024-01", "bueno\u0301", 1, 1 / 3), ("2024-02", "éxito", 1, 1.0)}


def test_search_finds_live_comments_only(spark, tmp_path):
    table = str(tmp_path / "in")
    _feed(spark).write.parquet(f"{table}/comments.parquet")
    out = str(tmp_path / "index")
    for _ in range(2):  # the second time the index is up to date already
        rows = CM.comment_search(spark, table, ("ahora sí", "Volví", "lento", ""), k=2, out_dir=out).collect()
        best = {r["query"]: r for r in rows if r["rank"] == 1}
        assert {r["text"] for r in rows} == {"Volví", "Ahora sí"} and "" not in best
        assert best["Volví"]["text"] == "Volví" and abs(best["Volví"]["score"] - 1) < 1e-5
        assert best["ahora sí"]["Columna1"] == 3 and abs(best["ahora sí"]["score"] - 1) < 1e-5


def test_import_keeps_every_character_and_sets_bad_records_aside(spark, tmp_path):
    # invented texts, some deliberately corrupted, made up for this test
    texts = [None, "", " ", "null", "12", "a\r\nb", "a\rb", "\n", "\r\n", '"', '""', 'a"b', "\\", 'a\\"b', "\\N", "a,b", ",",
             "  x  ", "\tx\t", "#x", "\ufeffq", "\U0001f600 e\u0301", "a\x00b", '"\n"', 'x\\', '"\\', "b\n\n\nc\n", "z" * 5000]
    rows = [(i, t, "insert", 7, dt.datetime(2024, 1, 2, 3, 4, 5, 678901 + i)) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, CM.FEED)
    export = write_csv_export(feed.repartition(3), str(tmp_path / "export"))
    (tmp_path / "export" / "part-extra.csv").write_text(
        f"{','.join(feed.columns)}\nseven,text,insert,1,2024-01-02T03:04:05.000001\n8,too short\n")
    found = CM.import_comments(spark, export, str(tmp_path / "out"))
    assert found.columns == feed.columns and sorted(map(tuple, found.collect())) == rows
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside"))
    assert sorted(r[0].split(",")[0] for r in aside.collect()) == ["8", "seven"]
    counts = spark.read.option("header", True).csv(str(tmp_path / "out" / "counts")).first()
    assert tuple(counts) == (str(len(rows)), "2")
