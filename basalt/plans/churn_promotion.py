"""Retraining of the churn model, with promotion only of a model that is better."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators.experiments import RunStore
from basalt.operators.metrics import binary_metrics, confusion_counts
from basalt.operators.models import ModelRegistry, log_run
from basalt.plans import churn as CH
from basalt.plans.churn_models import LABEL, MODEL_NAME, SCORING_FEATURES, predict_churn, scoring_rows, train_scoring_tree
from basalt.session import work_root

CHAMPION = "champion"


def churn_retrain_promote(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a challenger, test it beside the champion, and hand it the alias if its F1 is higher.

    Works on the registry of the batch scoring job, so the next lookup of the
    champion finds the better model.  With ``out_dir``, the registry there is
    used.  Where no champion is registered yet, the batch job's tree is trained.
    """
    root = f"{out_dir or f'{work_root(spark)}/churn_batch_scoring'}/run"
    registry = ModelRegistry(spark, f"{root}/registry", RunStore(spark, f"{root}/runs"))
    champions = registry.state().where((F.col("model_name") == MODEL_NAME) & F.array_contains("aliases", CHAMPION))
    if champions.isEmpty():
        train_scoring_tree(spark, data_dir, root)
    rows = scoring_rows(CH.typed_subscribers(spark, data_dir))
    return compare_and_promote(registry, rows.where("_split <> 'test'"), rows.where("_split = 'test'"), root)


def compare_and_promote(registry: ModelRegistry, train: DataFrame, test: DataFrame, root: str) -> DataFrame:
    """One row for the champion and one for the challenger: test metrics, and whether it was promoted.

    Metrics that are undefined, as without test rows, are 0.
    """
    spark = train.sparkSession
    champion = PipelineModel.load(registry.model_path(name=MODEL_NAME, alias=CHAMPION))
    challenger = Pipeline(stages=[
        VectorAssembler(inputCols=SCORING_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, seed=42)]).fit(train)
    path = f"{root}/models/{uuid.uuid4().hex}"
    challenger.write().save(path)

    rows = []
    for role, model, tags in ((CHAMPION, champion, {}), ("challenger", challenger, {"model_path": path})):
        counts = confusion_counts(predict_churn(model, test), LABEL, "prediction", positive="Yes")
        metrics = {name: value or 0.0 for name, value in binary_metrics(counts).items()}
        run_id = log_run(registry.runs, params={"role": role}, metrics=metrics, tags=tags, run_name="churn_comparison")
        rows.append((role, sum(counts.values()), *(metrics[m] for m in ("accuracy", "precision", "recall", "f1"))))
    version = registry.register(MODEL_NAME, run_id)
    better = rows[1][-1] > rows[0][-1]
    if better:
        registry.set_alias(MODEL_NAME, CHAMPION, version)
    return spark.createDataFrame([(*rows[0], False), (*rows[1], better)], "role string, n_test bigint, accuracy double, "
                                 "precision double, recall double, f1 double, promoted boolean")
