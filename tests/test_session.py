"""Work folders follow the session's shared checkpoint folder; numbering is stable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basalt.operators.rowid import sequential_ids
from basalt.session import checkpoint_dir, new_work_dir, shuffles_released, work_root


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    assert work_root(spark).startswith(root.replace("file:", ""))
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark))


def test_explicit_work_folder_setting_wins(spark, tmp_path):
    spark.conf.set("spark.basalt.work.dir", str(tmp_path))
    try:
        assert new_work_dir(spark, "x").startswith(str(tmp_path))
    finally:
        spark.conf.unset("spark.basalt.work.dir")


def test_numbering_is_stable_when_read_again(spark):
    df = spark.range(0, 5000, numPartitions=9).select((F.col("id") * 37 % 5000).alias("k"))
    ids = sequential_ids(df, ["k"], "rid")
    first = sorted((r["k"], r["rid"]) for r in ids.collect())
    second = sorted((r["k"], r["rid"]) for r in ids.collect())
    assert first == second and [r for _, r in first] == list(range(1, 5001))


def test_released_shuffles_leave_results_readable_and_the_setting_as_it_was(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    with shuffles_released(spark):
        assert spark.conf.get(name) == "true"
        stored = counts.checkpoint()
        assert counts.count() == 7
    assert spark.conf.get(name) == before
    assert sorted(stored.collect()) == sorted(counts.collect())
    with pytest.raises(ValueError), shuffles_released(spark):
        raise ValueError
    assert spark.conf.get(name) == before
