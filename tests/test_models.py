"""Laws of the model jobs: held-out quality against baselines, probabilities, repeatability,
stream equals batch, and splits within their allowed error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basalt.operators.metrics import area_under_curves, regression_metrics
from basalt.plans import churn, listings, listings_models


@pytest.fixture(scope="module")
def mean_baseline_rmse(spark, sf001):
    df = listings.clean_listings(spark, sf001)
    mean = df.where(~listings.is_test()).agg(F.avg("price")).first()[0]
    test = df.where(listings.is_test()).withColumn("_p", F.lit(mean))
    return regression_metrics(test, "price", "_p")["rmse"]


def _rmse(df):
    return regression_metrics(df, "price", "prediction")["rmse"]


def test_price_models_beat_the_mean(spark, sf001, mean_baseline_rmse):
    lin = listings_models.listings_price_regression(spark, sf001)
    m = regression_metrics(lin, "price", "prediction")
    assert m["rmse"] < mean_baseline_rmse and m["r2"] > 0
    log = listings_models.listings_log_price_regression(spark, sf001)
    assert log.where(F.col("prediction") <= 0).count() == 0
    assert _rmse(log) < mean_baseline_rmse
    ridge = listings_models.listings_ridge_regression(spark, sf001)
    assert regression_metrics(ridge, "price", "prediction")["mse"] < mean_baseline_rmse ** 2


def test_tree_and_boosted_models(spark, sf001, mean_baseline_rmse):
    tree = listings_models.listings_tree_regression(spark, sf001)
    assert tree.agg(F.max("depth")).first()[0] <= 5
    assert tree.select("prediction").distinct().count() <= 32
    assert _rmse(tree) < mean_baseline_rmse
    with pytest.raises(ValueError):
        listings_models.listings_tree_regression(spark, sf001, max_bins=2)
    boosted = listings_models.listings_boosted_regression(spark, sf001, trees=20)
    assert boosted.where(F.col("prediction") <= 0).count() == 0
    assert _rmse(boosted) < mean_baseline_rmse


def test_importances_sum_to_one(spark, sf001):
    rows = listings_models.listings_feature_importance(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in rows)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert sum(r["top10"] for r in rows) == min(10, len(rows))


def test_grid_search_and_folds(spark, sf001):
    grid = listings_models.listings_forest_tuned(spark, sf001).collect()
    best = [r for r in grid if r["is_best"]]
    assert len(grid) == 4 and len(best) == 1
    assert best[0]["cv_rmse"] == min(r["cv_rmse"] for r in grid)
    assert all((r["test_rmse"] is None) != r["is_best"] for r in grid)
    folds = {r["fold"]: r for r in listings_models.listings_cross_validate(spark, sf001).collect()}
    assert set(folds) == {"0", "1", "2", "mean"}
    assert math.isclose(folds["mean"]["rmse"], sum(folds[f]["rmse"] for f in "012") / 3)
    assert folds["mean"]["rows"] == sum(folds[f]["rows"] for f in "012")


def test_sequential_and_parallel_trials(spark, sf001):
    trials = listings_models.listings_adaptive_tuning(spark, sf001, trials=6).collect()
    assert len(trials) <= 6 and sum(r["is_best"] for r in trials) == 1
    assert all(2 <= r["max_depth"] <= 5 and 10 <= r["num_trees"] <= 100 for r in trials)
    one = {r["trial"]: r["val_rmse"] for r in listings_models.listings_parallel_trials(
        spark, sf001, parallelism=1, depths=(2, 3), tree_counts=(10,)).collect()}
    two = {r["trial"]: r["val_rmse"] for r in listings_models.listings_parallel_trials(
        spark, sf001, parallelism=2, depths=(2, 3), tree_counts=(10,)).collect()}
    assert one == two and len(one) == 2


def test_expensive_classifier(spark, sf001):
    out = listings_models.listings_expensive_classifier(spark, sf001)
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert out.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0
    assert area_under_curves(out, "price_class", "probability")["areaUnderROC"] > 0.75


def test_stream_equals_batch_and_model_lookup(spark, sf001, tmp_path):
    streamed = listings_models.listings_stream_scoring(spark, sf001, str(tmp_path / "s")).collect()
    stream = {r["id"]: r["prediction"] for r in streamed}
    batch = listings_models.listings_batch_scoring(spark, sf001, str(tmp_path / "b")).collect()
    # the restart neither lost nor repeated rows: same multiset of ids as the batch
    assert sorted(r["id"] for r in streamed) == sorted(r["id"] for r in batch)
    for r in batch:
        assert math.isclose(stream[r["id"]], r["prediction"], rel_tol=1e-9, abs_tol=1e-9)


def test_split_shares_within_error(spark, sf001):
    tags = churn.churn_split_column(spark, sf001).groupBy("custom_split").count().collect()
    n = sum(r["count"] for r in tags)
    for r in tags:
        ratio = 0.8 if r["custom_split"] == "train" else 0.1
        assert abs(r["count"] / n - ratio) <= 4 * math.sqrt(ratio * (1 - ratio) / n) + 1 / n
    raw = listings.raw_listings(spark, sf001).count()
    sample = listings.listings_sample(spark, sf001).count()
    assert abs(sample - 0.1 * raw) <= 4 * math.sqrt(0.09 * raw) + 1


def test_comment_vectors_are_unit_length_or_zero(spark, sf001):
    from basalt.plans import comments

    for r in comments.comment_embed(spark, sf001).collect():
        n = math.sqrt(sum(x * x for x in r["embedding"]))
        assert abs(n - 1) < 1e-5 or n == 0


def test_random_split_share_and_repeatability(spark, sf001):
    a = listings.listings_split_random(spark, sf001)
    n = a.count()
    train = a.where(F.col("split") == "train").count()
    assert abs(train / n - 0.8) <= 4 * math.sqrt(0.16 / n) + 1 / n
    b = listings.listings_split_random(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_parallel_trials_are_each_logged(spark, sf001, tmp_path):
    from basalt.operators.experiments import RunStore

    out = listings_models.listings_parallel_trials(spark, sf001, depths=(2,), tree_counts=(10, 20),
                                                   out_dir=str(tmp_path / "p"))
    runs = RunStore(spark, str(tmp_path / "p" / "runs")).read()
    assert runs.count() == out.count() == 2
    assert out.where(F.col("val_rmse") < 0).count() == 0


def test_price_models_keep_rows_with_missing_numbers(spark, data_root):
    import os

    from basalt.plans import listings_models as LM

    odd = os.path.join(data_root, "odd")
    df, nums, _ = LM.model_frame(spark, odd)
    test = df.where("id % 5 = 0")
    assert test.where(" OR ".join(f"{c} IS NULL" for c in nums)).count() > 0
    assert LM.listings_tree_regression(spark, odd).count() == test.count()


def test_copies_of_a_listing_are_drawn_independently(spark):
    from basalt.functions.keys import unit_hash
    from basalt.plans.listings import numbered_copies

    rows = spark.createDataFrame([(1, 5.0)] * 1000, "id long, price double")
    drawn = [numbered_copies(rows.repartition(n)).where(unit_hash("copy", 42) < 0.8).count() for n in (1, 7)]
    assert drawn[0] == drawn[1] and 700 < drawn[0] < 900


def test_only_decimal_numbers_parse(spark):
    from pyspark.sql import functions as F

    from basalt.operators.cleaning import parse_currency

    texts = ["$1,200.00", " 5\t", "NaN", "12d", "Infinity", "", ".5", "-3e2", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_currency(F.col("t"))).collect()
    assert [r[0] for r in got] == [1200.0, 5.0, None, None, None, None, 0.5, -300.0, None]
