"""Price models on the cleaned listings: training, evaluation, tuning, registry and scoring.

Features: every string column is a category (rows with a NULL category are
dropped; test rows with a category unseen in training are dropped by the
fitted indexer), and the double columns other than ``price`` and ``id`` are
numeric inputs.  The standard split puts ``id mod 5 = 0`` in test.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators import models as M
from basalt.operators import tuning as T
from basalt.operators.experiments import RunStore
from basalt.operators.metrics import area_under_curves, binary_metrics, confusion_counts, \
    regression_metrics
from basalt.operators.profiling import numeric_columns, text_columns
from basalt.plans.listings import EXPENSIVE_PRICE, clean_listings, is_test
from basalt.session import new_work_dir
from basalt.sources.sinks import write_parquet

MODEL_NAME = "listings_price"
BINS = 40


def price_learner(label: str = "price") -> LinearRegression:
    """The linear price model: Huber loss, so a handful of extreme prices cannot dominate the fit."""
    return LinearRegression(featuresCol="features", labelCol=label, loss="huber")


def model_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    """Cleaned listings without NULL categories, plus the numeric and category column lists."""
    df = clean_listings(spark, data_dir)
    cats = text_columns(df)
    nums = [c for c in numeric_columns(df, only_double=True) if c not in ("price", "id")]
    return df.na.drop(subset=cats), nums, cats


def _scored(model: PipelineModel, df: DataFrame, prediction=None) -> DataFrame:
    out = model.transform(df)
    pred = F.col("prediction") if prediction is None else prediction
    return out.select("id", "price", pred.alias("prediction"))


# --------------------------------------------------------------------------- linear price model

def train_price_model(spark: SparkSession, data_dir: str, root: str) -> dict:
    """Fit the linear price model on train, save it with its encoders, log and register it."""
    df, nums, cats = model_frame(spark, data_dir)
    stages = M.feature_stages(nums, cats, one_hot=True, handle_invalid="skip")
    stages.append(price_learner())
    model = M.fit_pipeline(df.where(~is_test()), stages)
    path = f"{root}/model"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    test_scored = _scored(loaded, df.where(is_test()))
    m = regression_metrics(test_scored, "price", "prediction")
    store = RunStore(spark, f"{root}/runs")
    run_id = M.log_run(store, params={"model": "linear_regression", "loss": "huber",
                                      "features": len(nums) + len(cats)},
                       metrics={"rmse": m["rmse"], "r2": m["r2"]}, tags={"model_path": path},
                       run_name="listings_price_regression")
    registry = M.ModelRegistry(spark, f"{root}/registry", store)
    version = registry.register(MODEL_NAME, run_id)
    registry.set_alias(MODEL_NAME, "Champion", version)
    return {"model_path": path, "run_id": run_id, "version": version, "registry": registry,
            "metrics": m}


def listings_price_regression(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Linear price model with encoded categories; test predictions (model saved and logged)."""
    root = out_dir or new_work_dir(spark, "listings_price_model")
    info = train_price_model(spark, data_dir, root)
    df, _, _ = model_frame(spark, data_dir)
    return _scored(PipelineModel.load(info["model_path"]), df.where(is_test()))


def listings_batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           alias: str = "champion") -> DataFrame:
    """Score all cleaned listings with the saved model, found by run, by version or by alias."""
    root = out_dir or new_work_dir(spark, "listings_price_model")
    info = train_price_model(spark, data_dir, root)
    registry = info["registry"]
    paths = {registry.model_path(run_id=info["run_id"]),
             registry.model_path(name=MODEL_NAME, version=info["version"]),
             registry.model_path(name=MODEL_NAME, alias=alias)}
    if len(paths) != 1:
        raise LookupError(f"run, version and alias resolve to different models: {paths}")
    df, _, _ = model_frame(spark, data_dir)
    return _scored(PipelineModel.load(paths.pop()), df)


def listings_log_price_regression(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Linear model of log(price); predictions exp'd back to the price scale."""
    df, nums, cats = model_frame(spark, data_dir)
    stages = M.feature_stages(nums, cats, one_hot=True, handle_invalid="skip")
    stages.append(LinearRegression(featuresCol="features", labelCol="_log_price"))
    train = df.where(~is_test()).withColumn("_log_price", F.log("price"))
    model = M.fit_pipeline(train, stages)
    root = out_dir or new_work_dir(spark, "listings_log_price")
    scored = spark.read.parquet(write_parquet(_scored(model, df.where(is_test()), F.exp("prediction")),
                                              f"{root}/predictions"))
    m = regression_metrics(scored, "price", "prediction")
    M.log_run(RunStore(spark, f"{root}/runs"), params={"model": "linear_regression", "label": "log(price)"},
              metrics={"rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"]},
              run_name="listings_log_price_regression")
    return scored


def listings_ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 0.9,
                              out_dir: str | None = None) -> DataFrame:
    """L2-penalised linear model on the numeric columns.

    The objective is ||y - Xw||^2 + alpha ||w||^2 (intercept unpenalised);
    MLlib's objective divides the squared error by 2n, so regParam = alpha / n.
    """
    df = clean_listings(spark, data_dir)
    nums = [c for c in numeric_columns(df, only_double=True) if c not in ("price", "id")]
    train = df.where(~is_test())
    n = train.count()
    stages = M.feature_stages(nums, [], handle_invalid="skip")
    stages.append(LinearRegression(featuresCol="features", labelCol="price",
                                   regParam=alpha / max(n, 1), elasticNetParam=0.0,
                                   standardization=False))
    model = M.fit_pipeline(train, stages)
    root = out_dir or new_work_dir(spark, "listings_ridge")
    scored = spark.read.parquet(write_parquet(_scored(model, df.where(is_test())),
                                              f"{root}/predictions"))
    m = regression_metrics(scored, "price", "prediction")
    M.log_run(RunStore(spark, f"{root}/runs"), params={"model": "ridge", "alpha": alpha},
              metrics={"mse": m["mse"], "rmse": m["rmse"]}, run_name="listings_ridge_regression")
    return scored


# --------------------------------------------------------------------------- trees

def _tree_stages(nums, cats, learner, handle_invalid="skip"):
    return M.feature_stages(nums, cats, one_hot=False, handle_invalid=handle_invalid) + [learner]


def listings_tree_regression(spark: SparkSession, data_dir: str, max_depth: int = 5,
                             max_bins: int = BINS) -> DataFrame:
    """Regression tree on indexed categories; test predictions with the tree's depth and size."""
    df, nums, cats = model_frame(spark, data_dir)
    train = df.where(~is_test())
    M.check_bins(train, cats, max_bins)
    learner = DecisionTreeRegressor(featuresCol="features", labelCol="price", maxDepth=max_depth,
                                    maxBins=max_bins, seed=42)
    model = M.fit_pipeline(train, _tree_stages(nums, cats, learner))
    depth, nodes = M.tree_size(model.stages[-1])
    return _scored(model, df.where(is_test())).select(
        "id", "price", "prediction", F.lit(depth).alias("depth"), F.lit(nodes).alias("nodes"))


def listings_boosted_regression(spark: SparkSession, data_dir: str, trees: int = 100,
                                step: float = 0.1, max_depth: int = 4) -> DataFrame:
    """Boosted trees on log(price), evaluated back on the price scale."""
    df, nums, cats = model_frame(spark, data_dir)
    train = df.where(~is_test()).withColumn("_log_price", F.log("price"))
    M.check_bins(train, cats, BINS)
    learner = GBTRegressor(featuresCol="features", labelCol="_log_price", maxIter=trees,
                           stepSize=step, maxDepth=max_depth, maxBins=BINS, seed=42)
    model = M.fit_pipeline(train, _tree_stages(nums, cats, learner))
    return _scored(model, df.where(is_test()), F.exp("prediction"))


def listings_feature_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Random-forest importances named by input column, ranked, top ten flagged."""
    df, nums, cats = model_frame(spark, data_dir)
    train = df.where(~is_test())
    learner = RandomForestRegressor(featuresCol="features", labelCol="price", maxBins=BINS, seed=42)
    model = M.fit_pipeline(train, _tree_stages(nums, cats, learner))
    names = nums + cats
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(((names[i], float(imp[i])) for i in range(len(names))), key=lambda r: (-r[1], r[0]))
    out = [(name, value, rank + 1, rank < top) for rank, (name, value) in enumerate(rows)]
    return spark.createDataFrame(out, "feature string, importance double, rank int, top10 boolean")


def _forest(depth: int, trees: int) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="price", maxDepth=depth,
                                 numTrees=trees, maxBins=BINS, seed=42)


def _rmse_of(model, df) -> float:
    return regression_metrics(_scored(model, df), "price", "prediction")["rmse"]


def listings_forest_tuned(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          depths: tuple[int, ...] = (2, 5), tree_counts: tuple[int, ...] = (5, 10),
                          folds: int = 3) -> DataFrame:
    """Grid of forest settings scored by 3-fold CV on train (encoders fitted per fold)."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    df, nums, cats = model_frame(spark, data_dir)
    train = df.where(~is_test()).withColumn("_fold", F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int"))
    forest = _forest(2, 5)
    pipe = Pipeline(stages=_tree_stages(nums, cats, forest))
    grid = (ParamGridBuilder().addGrid(forest.maxDepth, list(depths))
                              .addGrid(forest.numTrees, list(tree_counts)).build())
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, foldCol="_fold",
                        evaluator=RegressionEvaluator(labelCol="price", metricName="rmse"),
                        parallelism=2, seed=42)
    cv_model = cv.fit(train)
    settings = [(int(pm[forest.maxDepth]), int(pm[forest.numTrees]), float(score))
                for pm, score in zip(grid, cv_model.avgMetrics)]
    best = min(settings, key=lambda s: (s[2], s[0], s[1]))
    refit = Pipeline(stages=_tree_stages(nums, cats, _forest(best[0], best[1]))).fit(train)
    root = out_dir or new_work_dir(spark, "listings_forest_tuned")
    refit.write().save(f"{root}/best_model")
    test_rmse = _rmse_of(refit, df.where(is_test()))
    rows = [(d, t, s, (d, t) == best[:2], test_rmse if (d, t) == best[:2] else None)
            for d, t, s in settings]
    return spark.createDataFrame(
        rows, "max_depth int, num_trees int, cv_rmse double, is_best boolean, test_rmse double")


def listings_cross_validate(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Per-fold and mean RMSE, MAE and R^2 of the linear price model (fold = id mod 3)."""
    df, nums, cats = model_frame(spark, data_dir)
    df = df.withColumn("_fold", F.pmod(F.col("id"), F.lit(folds)))
    rows = []
    for f in range(folds):
        stages = M.feature_stages(nums, cats, one_hot=True, handle_invalid="skip")
        stages.append(price_learner())
        model = M.fit_pipeline(df.where(F.col("_fold") != f), stages)
        m = regression_metrics(_scored(model, df.where(F.col("_fold") == f)), "price", "prediction")
        rows.append((str(f), m["rows"], m["rmse"], m["mae"], m["r2"]))
    def mean(i: int) -> float:
        return sum(r[i] for r in rows) / len(rows)

    rows.append(("mean", sum(r[1] for r in rows), mean(2), mean(3), mean(4)))
    return spark.createDataFrame(rows, "fold string, rows bigint, rmse double, mae double, r2 double")


def _three_way(df: DataFrame):
    r = F.pmod(F.col("id"), F.lit(5))
    return df.where(r >= 2), df.where(r == 1), df.where(r == 0)


def listings_adaptive_tuning(spark: SparkSession, data_dir: str, trials: int = 10,
                             seed: int = 42) -> DataFrame:
    """Sequential search of forest depth (2-5) and tree count (10-100) on validation RMSE."""
    df, nums, cats = model_frame(spark, data_dir)
    train, val, test = _three_way(df)
    train.cache()

    def objective(p: dict) -> float:
        model = Pipeline(stages=_tree_stages(nums, cats, _forest(p["max_depth"], p["num_trees"]))).fit(train)
        return _rmse_of(model, val)

    history = T.sequential_search(objective, {"max_depth": (2, 5), "num_trees": (10, 100)},
                                  trials=trials, seed=seed)
    best = T.best_trial(history)
    refit = Pipeline(stages=_tree_stages(nums, cats, _forest(best["max_depth"], best["num_trees"]))
                     ).fit(train.unionByName(val))
    test_rmse = _rmse_of(refit, test)
    train.unpersist()
    rows = [(h["trial"], h["max_depth"], h["num_trees"], h["loss"], h is best,
             test_rmse if h is best else None) for h in history]
    return spark.createDataFrame(rows, "trial int, max_depth int, num_trees int, val_rmse double, "
                                       "is_best boolean, test_rmse double")


def listings_parallel_trials(spark: SparkSession, data_dir: str, parallelism: int = 2,
                             depths: tuple[int, ...] = (2, 3, 4, 5),
                             tree_counts: tuple[int, ...] = (10, 100),
                             out_dir: str | None = None) -> DataFrame:
    """Independent forest trials, at most ``parallelism`` fitting at once; each logged as a run."""
    df, nums, cats = model_frame(spark, data_dir)
    train, val, _ = _three_way(df)
    train.cache()
    encoded = M.encode_once(train, [val], ["id", "price"],
                            M.feature_stages(nums, cats, one_hot=False, handle_invalid="skip"))
    store = RunStore(spark, f"{out_dir or new_work_dir(spark, 'listings_trials')}/runs")
    settings = [{"trial": i + 1, "max_depth": d, "num_trees": t}
                for i, (d, t) in enumerate((d, t) for d in depths for t in tree_counts)]

    def fit(s: dict) -> dict:
        model = _forest(s["max_depth"], s["num_trees"]).fit(encoded[0])
        return {**s, "val_rmse": _rmse_of(model, encoded[1])}

    results = T.parallel_trials(fit, settings, parallelism)
    for r in results:
        M.log_run(store, params={"model": "random_forest", "max_depth": r["max_depth"],
                                 "num_trees": r["num_trees"]},
                  metrics={"rmse": r["val_rmse"]}, run_name=f"trial_{r['trial']}")
    for part in (train, *encoded):
        part.unpersist()
    return spark.createDataFrame([(r["trial"], r["max_depth"], r["num_trees"], r["val_rmse"])
                                  for r in results],
                                 "trial int, max_depth int, num_trees int, val_rmse double")


def listings_auto_regress(spark: SparkSession, data_dir: str, budget_seconds: float = 300.0,
                          max_trials: int = 10) -> DataFrame:
    """Try several model families on the prepared listings and rank them, within a time budget."""
    import time

    df, nums, cats = model_frame(spark, data_dir)
    train, val, test = _three_way(df)
    candidates = [
        ("linear_regression", True, lambda: LinearRegression(featuresCol="features", labelCol="price")),
        ("ridge", True, lambda: LinearRegression(featuresCol="features", labelCol="price",
                                                 regParam=0.1, elasticNetParam=0.0)),
        ("decision_tree", False, lambda: DecisionTreeRegressor(featuresCol="features",
                                                               labelCol="price", maxDepth=5,
                                                               maxBins=BINS, seed=42)),
        ("random_forest", False, lambda: _forest(5, 20)),
        ("gbt", False, lambda: GBTRegressor(featuresCol="features", labelCol="price", maxIter=20,
                                            maxDepth=4, maxBins=BINS, seed=42)),
    ]
    start = time.perf_counter()
    rows = []
    for i, (name, one_hot, make) in enumerate(candidates[:max_trials]):
        if time.perf_counter() - start > budget_seconds:
            break
        t0 = time.perf_counter()
        stages = M.feature_stages(nums, cats, one_hot=one_hot, handle_invalid="skip") + [make()]
        model = Pipeline(stages=stages).fit(train)
        rows.append((i + 1, name, _rmse_of(model, val), _rmse_of(model, test),
                     round(time.perf_counter() - t0, 3)))
    ranked = sorted(rows, key=lambda r: (r[2], r[0]))
    out = [(r[0], r[1], r[2], r[3], r[4], k + 1) for k, r in enumerate(ranked)]
    return spark.createDataFrame(out, "trial int, model string, val_rmse double, test_rmse double, "
                                      "seconds double, rank int")


def listings_formula_features(spark: SparkSession, data_dir: str,
                              formula: str = "price ~ . - id") -> DataFrame:
    """Feature vector and label built from a model formula (categories one-hot encoded).

    Missing numbers become the median of the training rows.
    """
    df, nums, _ = model_frame(spark, data_dir)
    df = Imputer(inputCols=nums, outputCols=nums, strategy="median").fit(df.where(~is_test())).transform(df)
    rf = RFormula(formula=formula, featuresCol="features", labelCol="label", handleInvalid="skip")
    out = rf.fit(df).transform(df)
    return out.select("id", vector_to_array("features").alias("features"), "label")


# --------------------------------------------------------------------------- classification

def listings_expensive_classifier(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Random forest for price >= 150; test probabilities, with metrics logged as a run."""
    from pyspark.ml.classification import RandomForestClassifier

    df, nums, cats = model_frame(spark, data_dir)
    df = df.withColumn("price_class", (F.col("price") >= EXPENSIVE_PRICE).cast("int"))
    train, test = df.where(~is_test()), df.where(is_test())
    learner = RandomForestClassifier(featuresCol="features", labelCol="price_class", maxBins=BINS,
                                     seed=42)
    model = M.fit_pipeline(train, _tree_stages(nums, cats, learner))
    p = M.probability_of()
    scored = model.transform(test).select(
        "id", "price_class", p.alias("probability"),
        (p > 0.5).cast("int").alias("prediction"))
    root = out_dir or new_work_dir(spark, "listings_expensive_classifier")
    stored = spark.read.parquet(write_parquet(scored, f"{root}/predictions"))
    counts = confusion_counts(stored, "price_class", "prediction")
    metrics = {**binary_metrics(counts), **area_under_curves(stored, "price_class", "probability"),
               **{k: float(v) for k, v in counts.items()}}
    M.log_run(RunStore(spark, f"{root}/runs"), params={"model": "random_forest_classifier"},
              metrics=metrics, run_name="listings_expensive_classifier")
    return stored


# --------------------------------------------------------------------------- streaming

def listings_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            files: int = 8) -> DataFrame:
    """Score the cleaned listings read as a stream of files with the saved price model.

    The cleaned table is laid out as ``files`` files; the first half is scored,
    the query stops, the rest arrives, and the restarted query resumes from its
    checkpoint.  The sink then holds each scorable row exactly once.
    """
    from basalt.streaming.scoring import read_sink, score_file_stream

    root = out_dir or new_work_dir(spark, "listings_stream_scoring")
    info = train_price_model(spark, data_dir, f"{root}/price_model")
    df, _, _ = model_frame(spark, data_dir)
    staged = f"{root}/cleaned_files"
    write_parquet(df, staged, files=files)
    parts = sorted(p for p in spark.read.parquet(staged).inputFiles())
    source = f"{root}/incoming"
    first, rest = parts[: len(parts) // 2], parts[len(parts) // 2:]
    cols = ["id", "price", "prediction"]
    spark.read.parquet(*first).write.mode("append").parquet(source)
    score_file_stream(spark, source, df.schema, info["model_path"], f"{root}/sink",
                      f"{root}/checkpoint", cols)
    spark.read.parquet(*rest).write.mode("append").parquet(source)
    score_file_stream(spark, source, df.schema, info["model_path"], f"{root}/sink",
                      f"{root}/checkpoint", cols)
    return read_sink(spark, f"{root}/sink").select(*cols)
