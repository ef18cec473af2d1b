"""Streamed totals against one reading of the whole table, over restarts and lines loaded twice."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from basalt.plans.purchases import purchases_stream_totals
from basalt.sources.tables import read_table


def test_totals_follow_new_files_after_a_stop(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "purchases")
    parts = [lines.where(F.xxhash64(*lines.columns) % 3 == i) for i in (-1, 0, 1)]
    # lines of the first part are loaded again with the last, and some days come in all parts
    parts[2] = parts[2].unionByName(parts[0].limit(400)).unionByName(parts[2].limit(50))
    out = str(tmp_path / "out")
    seen = None
    for part in parts:
        part.repartition(2).write.mode("append").parquet(str(tmp_path / "in" / "purchases.parquet"))
        seen = part if seen is None else seen.unionByName(part)
        whole = seen.distinct().groupBy("fk_fecha_servicio").agg(
            F.count("*"), F.sum("cantidad_producto"), F.max("fecha_carga"))
        expected = sorted(map(tuple, whole.collect()))
        assert sorted(map(tuple, purchases_stream_totals(spark, str(tmp_path / "in"), out).collect())) == expected
        # nothing new: nothing changes
        assert sorted(map(tuple, purchases_stream_totals(spark, str(tmp_path / "in"), out).collect())) == expected


def test_a_batch_that_was_not_recorded_is_counted_once(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "purchases").limit(500)
    source, out = str(tmp_path / "in"), tmp_path / "out"
    lines.write.parquet(f"{source}/purchases.parquet")
    first = sorted(map(tuple, purchases_stream_totals(spark, source, str(out)).collect()))
    # as after a failure between publishing a batch and recording it
    again = tmp_path / "again"
    shutil.copytree(out, again, ignore=shutil.ignore_patterns("commits"))
    assert sorted(map(tuple, purchases_stream_totals(spark, source, str(again)).collect())) == first
