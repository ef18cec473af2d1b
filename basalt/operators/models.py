"""Model-building helpers on MLlib pipelines.

Category encoders are fitted inside the pipeline, so they learn from training
rows only and travel with the saved model to batch and stream scoring.
Learners run distributed (MLlib aggregates statistics per partition); only
model parameters reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators.experiments import RUN_SCHEMA, RunStore, registry_state


def feature_stages(numeric: list[str], categories: list[str], *, one_hot: bool = True,
                   handle_invalid: str = "skip", features: str = "features") -> list:
    """Index (and optionally one-hot encode) categories, then assemble one feature vector.

    ``handle_invalid='skip'`` drops rows whose category was unseen in
    training; ``'keep'`` gives them an extra slot.  A missing number becomes
    the median of the training rows, so no row is lost for it.
    """
    inputs = [f"{c}__filled" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=inputs, strategy="median")] if numeric else []
    if categories:
        idx = [f"{c}__idx" for c in categories]
        stages.append(StringIndexer(inputCols=categories, outputCols=idx,
                                    handleInvalid=handle_invalid, stringOrderType="frequencyDesc"))
        if one_hot:
            ohe = [f"{c}__ohe" for c in categories]
            stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"
                                        if handle_invalid == "keep" else "error"))
            inputs += ohe
        else:
            inputs += idx
    stages.append(VectorAssembler(inputCols=inputs, outputCol=features, handleInvalid="error"))
    return stages


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def encode_once(train: DataFrame, others: list[DataFrame], keep: list[str], stages: list) -> list[DataFrame]:
    """``train`` and ``others`` with the columns ``keep`` and features, encoded as learned from ``train``.

    Models that are fitted and tried on the same rows share this work: the
    results are persisted, for the caller to unpersist.
    """
    encoders = fit_pipeline(train, stages)
    return [encoders.transform(df).select(*keep, "features").persist() for df in (train, *others)]


def vector_to_array_col(col: str):
    return vector_to_array(F.col(col))


def probability_of(col: str = "probability", index: int = 1):
    return vector_to_array(F.col(col))[index]


def largest_category_count(df: DataFrame, categories: list[str]) -> int:
    if not categories:
        return 0
    row = df.agg(*[F.count_distinct(c).alias(c) for c in categories]).first()
    return max(int(row[c]) for c in categories)


def check_bins(train: DataFrame, categories: list[str], max_bins: int) -> int:
    """Fail clearly when a category has more values than the tree may split on."""
    largest = largest_category_count(train, categories)
    if largest > max_bins:
        raise ValueError(f"maxBins={max_bins} is below the largest category count {largest}; "
                         f"raise maxBins to at least {largest}")
    return largest


def tree_size(tree_model) -> tuple[int, int]:
    return int(tree_model.depth), int(tree_model.numNodes)


# --------------------------------------------------------------------------- runs and registry

def log_run(store: RunStore, *, params: dict, metrics: dict, tags: dict | None = None,
            parent_run_id: str | None = None, run_name: str | None = None,
            experiment_id: int = 0, dataset_version: int = 0) -> str:
    """Append one finished run record; returns its id."""
    spark = store.spark
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    clean_metrics = [(k, float(v)) for k, v in metrics.items()
                     if v is not None and not (isinstance(v, float) and math.isnan(v))]
    row = (run_id, experiment_id, parent_run_id, run_name, "FINISHED", now, now, dataset_version,
           [(k, str(v)) for k, v in params.items()], clean_metrics,
           [(k, str(v)) for k, v in (tags or {}).items()])
    store.append(spark.createDataFrame([row], RUN_SCHEMA))
    return run_id


EVENT_SCHEMA = ("event_id bigint, model_name string, version bigint, event_type string, "
                "stage string, alias string, run_id string, event_time timestamp_ntz")


class ModelRegistry:
    """Registered model versions as an append-only event log (same shape as a registry export)."""

    def __init__(self, spark: SparkSession, path: str, runs: RunStore):
        self.spark = spark
        self.path = path
        self.runs = runs

    def _events(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _append(self, rows: list[tuple]) -> None:
        events = self._events()
        start = 0 if events is None else int(events.agg(F.max("event_id")).first()[0] or 0)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        numbered = [(start + i + 1, *r, now) for i, r in enumerate(rows)]
        self.spark.createDataFrame(numbered, EVENT_SCHEMA).write.mode("append").parquet(self.path)

    def state(self) -> DataFrame:
        events = self._events()
        if events is None:
            return self.spark.createDataFrame(
                [], "model_name string, version bigint, stage string, aliases array<string>, "
                    "run_id string, is_latest boolean")
        return registry_state(events)

    def register(self, name: str, run_id: str) -> int:
        """Create the next version of ``name`` from the model logged by ``run_id``."""
        current = self.state().where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        version = int(current or 0) + 1
        self._append([(name, version, "CREATED", None, None, run_id)])
        return version

    def set_alias(self, name: str, alias: str, version: int) -> None:
        self._append([(name, version, "ALIAS_SET", None, alias, None)])

    def transition(self, name: str, version: int, stage: str) -> None:
        self._append([(name, version, "STAGE_TRANSITION", stage, None, None)])

    def run_of(self, name: str, version: int | None = None, alias: str | None = None) -> str:
        st = self.state().where(F.col("model_name") == name)
        if alias is not None:
            st = st.where(F.array_contains("aliases", alias.strip().lower()))
        elif version is not None:
            st = st.where(F.col("version") == version)
        else:
            st = st.where(F.col("is_latest"))
        rows = st.select("run_id").collect()
        if not rows:
            raise LookupError(f"no registered version of {name} matches version={version} alias={alias}")
        return rows[0]["run_id"]

    def model_path(self, *, run_id: str | None = None, name: str | None = None,
                   version: int | None = None, alias: str | None = None) -> str:
        """Where the model is stored, found by its run, its version or an alias."""
        rid = run_id or self.run_of(name, version, alias)
        rows = (self.runs.read().where(F.col("run_id") == rid)
                    .select(F.col("tags")["model_path"].alias("p")).collect())
        if not rows or rows[0]["p"] is None:
            raise LookupError(f"run {rid} logged no model")
        return rows[0]["p"]
