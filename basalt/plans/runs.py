"""Experiment-tracking jobs over the ``runs`` table and the ``model_events`` registry log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basalt.operators import experiments as X
from basalt.operators.hierarchy import top_ancestors
from basalt.session import new_work_dir
from basalt.sources.sinks import write_format
from basalt.sources.tables import read_format, read_table

RUN_LOG = ("run_id string, experiment_id bigint, parent_run_id string, run_name string, status string, "
           "start_time timestamp_ntz, end_time timestamp_ntz, dataset_version int, "
           "params array<struct<key:string,value:string>>, metrics array<struct<key:string,value:double>>, "
           "tags array<struct<key:string,value:string>>")
_LOG_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def runs_search(spark: SparkSession, data_dir: str, model: str = "gbt", max_rmse: float = 100.0,
                max_results: int = 10) -> DataFrame:
    """Finished runs of one model family with RMSE under a bound, best ten by RMSE."""
    found = X.search_runs(_runs(spark, data_dir), status="FINISHED", param=("model", model),
                          metric="rmse", metric_below=max_rmse, max_results=max_results)
    return found.select("rank", "run_id", "experiment_id", "parent_run_id", "rmse", "start_time")


def runs_by_data_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs per dataset version: count, mean and best RMSE, and the best run."""
    return X.runs_by_version(_runs(spark, data_dir), "rmse").select(
        "dataset_version", "runs", "mean_rmse", "min_rmse", "best_run_id")


def runs_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged metric of every run, one row each."""
    return X.metrics_long(_runs(spark, data_dir))


def runs_log(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Record all runs in an experiment store and read them back, one row per run.

    The store refuses any later append that repeats a recorded run id.
    """
    store = X.RunStore(spark, store_path or new_work_dir(spark, "experiment_runs"))
    store.append(_runs(spark, data_dir))
    return store.read().select("run_id", "experiment_id", "parent_run_id", "run_name", "status",
                               "start_time", "end_time", "dataset_version", "params", "metrics",
                               "tags")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every registered model version, replayed from the event log."""
    return X.registry_state(read_table(spark, data_dir, "model_events"))


def write_run_log(runs: DataFrame, path: str) -> str:
    """Write runs as JSON lines with their lists of params, metrics and tags nested."""
    return write_format(runs, path, "json", mode="errorifexists", **_LOG_TIMES)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log of runs written as nested JSON lines."""
    return read_format(spark, path, "json", RUN_LOG, **_LOG_TIMES)


def first_of_key(entries: str, key: str) -> Column:
    """Value of the first entry with ``key`` in a list of keys and values; NULL if there is none."""
    return F.get(F.filter(entries, lambda x: x["key"] == key), 0)["value"]


def first_values(entries: str) -> Column:
    """A list of keys and values as a map: the first entry of each key counts, NULL keys are left out."""
    keys = F.transform(entries, lambda x: x["key"])
    return F.map_from_entries(
        F.filter(entries, lambda x, i: x["key"].isNotNull() & (F.array_position(keys, x["key"]) == i + 1)))


def device_routes(log: DataFrame) -> DataFrame:
    """The newest finished run of each device with its model and metrics, for routing requests.

    Runs name their device in the tag ``device``.  Of runs that ended together,
    the one that started later counts, then the greater run_id.
    """
    metrics = F.coalesce(first_values("metrics"), F.create_map().cast("map<string,double>"))
    finished = log.select(
        first_of_key("tags", "device").alias("device"), "run_id", "experiment_id", "start_time", "end_time",
        first_of_key("params", "model").alias("model"), metrics.alias("metrics")).where(
        (F.col("status") == "FINISHED") & F.col("end_time").isNotNull() & F.col("device").isNotNull())
    result = F.struct("run_id", "experiment_id", "end_time", "model", "metrics")
    newest = finished.groupBy("device").agg(
        F.max_by(result, F.struct("end_time", "start_time", "run_id")).alias("run"))
    return newest.select("device", "run.*")


def tuning_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each top run, the runs started under it at any depth and the best settings they found."""
    return campaigns(_runs(spark, data_dir))


def campaigns(runs: DataFrame) -> DataFrame:
    """One row per run without a parent: size, depth, failures and best finished run of its tree.

    A parent that is no run counts as none.  Where parents form a loop, its
    smallest run_id stands for the top.  The best run has the lowest RMSE.
    """
    tops = top_ancestors(runs.select(F.col("run_id").alias("node"), F.col("parent_run_id").alias("parent")))
    rmse = first_of_key("metrics", "rmse")
    ranked = F.when((F.col("status") == "FINISHED") & rmse.isNotNull() & ~F.isnan(rmse), F.struct(rmse, "run_id"))
    found = F.struct("run_id", rmse.alias("rmse"), first_values("params").alias("params"))
    trees = (runs.join(tops.withColumnRenamed("node", "run_id"), "run_id").groupBy(F.col("top").alias("top_run_id"))
             .agg(F.max(F.when(F.col("run_id") == F.col("top"), F.col("experiment_id"))).alias("experiment_id"),
                  F.count("*").alias("runs"), F.max("depth").cast("int").alias("depth"),
                  F.count_if(F.col("status") == "FAILED").alias("failed"), F.min_by(found, ranked).alias("best")))
    return trees.select("top_run_id", "experiment_id", "runs", "depth", "failed", F.col("best.run_id").alias("best_run_id"),
                        F.col("best.rmse").alias("best_rmse"), F.col("best.params").alias("best_params"))


# --------------------------------------------------------------------------- equivalent SQL
# Plain-SQL statements of the same results (DuckDB dialect), used by the tests.

RUNS_SEARCH_SQL = """
WITH r AS (
  SELECT run_id, experiment_id, parent_run_id, start_time, status,
         list_filter(params, lambda x: x.key = 'model')[1].value AS model,
         list_filter(metrics, lambda x: x.key = 'rmse')[1].value AS rmse
  FROM runs)
SELECT CAST(row_number() OVER (ORDER BY rmse, start_time, run_id) AS INTEGER) AS rank,
       run_id, experiment_id, parent_run_id, rmse, start_time
FROM r WHERE status = 'FINISHED' AND model = 'gbt' AND rmse < 100
ORDER BY rmse, start_time, run_id LIMIT 10
"""

RUNS_BY_DATA_VERSION_SQL = """
WITH r AS (
  SELECT run_id, dataset_version, start_time,
         list_filter(metrics, lambda x: x.key = 'rmse')[1].value AS rmse
  FROM runs WHERE status = 'FINISHED')
SELECT dataset_version, count(*) AS runs, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse,
       arg_min(run_id, (rmse, start_time, run_id)) AS best_run_id
FROM r WHERE rmse IS NOT NULL GROUP BY dataset_version
"""

RUNS_METRICS_LONG_SQL = """
SELECT run_id, experiment_id, status, m.key AS metric, m.value AS value
FROM (SELECT run_id, experiment_id, status, unnest(metrics) AS m FROM runs)
"""
