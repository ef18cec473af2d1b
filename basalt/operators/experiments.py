"""Experiment runs and a model registry kept as ordinary tables.

A run record carries ``params``, ``metrics`` and ``tags`` as lists of
key/value structs (the order they were logged in).  Reading turns them into
maps where the first entry of a repeated key wins.  The registry is an event
log (CREATED, STAGE_TRANSITION, ALIAS_SET, ALIAS_DELETED, DELETED); the
current state of every version is derived from it with per-key windows and
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


def first_entries(entries: str) -> Column:
    """Keep the first struct for every key of a key/value list."""
    return F.expr(f"filter({entries}, (x, i) -> NOT exists(slice({entries}, 1, i), y -> y.key = x.key))")


def entry_value(entries: str, key: str) -> Column:
    """Value of the first entry with ``key`` (NULL when absent)."""
    return F.expr(f"get(filter({entries}, x -> x.key = '{key}'), 0).value")


def as_map(entries: str) -> Column:
    return F.map_from_entries(first_entries(entries))


class RunStore:
    """Append-only table of run records under a folder (Parquet)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _existing(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def append(self, runs: DataFrame) -> int:
        """Append run records; refuse the batch if any run_id is already recorded."""
        existing = self._existing()
        if existing is not None:
            clash = runs.select("run_id").join(existing.select("run_id"), "run_id", "left_semi")
            taken = [r["run_id"] for r in clash.limit(5).collect()]
            if taken:
                raise ValueError(f"run ids already recorded: {taken}")
        dups = runs.groupBy("run_id").count().where(F.col("count") > 1).limit(1).count()
        if dups:
            raise ValueError("the batch repeats a run id")
        runs.write.mode("append").parquet(self.path)
        return 1

    def read(self) -> DataFrame:
        """One row per run with params, metrics and tags as maps."""
        df = self.spark.read.parquet(self.path)
        return df.withColumns({c: as_map(c) for c in ("params", "metrics", "tags")
                               if c in df.columns})


def make_run_records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Run records from Python dicts (params/metrics/tags given as dicts)."""
    out = []
    for r in rows:
        out.append((r["run_id"], r.get("experiment_id", 0), r.get("parent_run_id"), r.get("run_name"),
                    r.get("status", "FINISHED"), r.get("start_time"), r.get("end_time"),
                    r.get("dataset_version", 0),
                    [(k, str(v)) for k, v in (r.get("params") or {}).items()],
                    [(k, float(v)) for k, v in (r.get("metrics") or {}).items()],
                    [(k, str(v)) for k, v in (r.get("tags") or {}).items()]))
    return spark.createDataFrame(out, RUN_SCHEMA)


RUN_SCHEMA = ("run_id string, experiment_id bigint, parent_run_id string, run_name string, "
              "status string, start_time timestamp_ntz, end_time timestamp_ntz, dataset_version int, "
              "params array<struct<key:string,value:string>>, "
              "metrics array<struct<key:string,value:double>>, "
              "tags array<struct<key:string,value:string>>")


def search_runs(runs: DataFrame, *, status: str = "FINISHED", param: tuple[str, str] | None = None,
                metric: str = "rmse", metric_below: float | None = None,
                max_results: int = 10) -> DataFrame:
    """Filter runs by status, a parameter value and a metric bound; best ``max_results`` by metric.

    The limit is a distributed top-k (each task keeps its best rows), then the
    few survivors are numbered.
    """
    df = runs.where(F.col("status") == status).withColumn(metric, entry_value("metrics", metric))
    if param is not None:
        df = df.where(entry_value("params", param[0]) == F.lit(param[1]))
    if metric_below is not None:
        df = df.where(F.col(metric) < F.lit(metric_below))
    order = [F.col(metric), F.col("start_time"), F.col("run_id")]
    top = df.orderBy(*order).limit(max_results)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def runs_by_version(runs: DataFrame, metric: str = "rmse") -> DataFrame:
    """Per dataset version: finished runs with the metric, mean and best value, best run."""
    df = (runs.where(F.col("status") == "FINISHED")
              .withColumn("_m", entry_value("metrics", metric))
              .where(F.col("_m").isNotNull()))
    return (df.groupBy("dataset_version")
              .agg(F.count(F.lit(1)).alias("runs"), F.avg("_m").alias(f"mean_{metric}"),
                   F.min("_m").alias(f"min_{metric}"),
                   F.min_by("run_id", F.struct("_m", "start_time", "run_id")).alias("best_run_id")))


def metrics_long(runs: DataFrame) -> DataFrame:
    """Every logged metric entry of every run as one row."""
    return runs.select("run_id", "experiment_id", "status",
                       F.explode("metrics").alias("_m")).select(
        "run_id", "experiment_id", "status", F.col("_m.key").alias("metric"),
        F.col("_m.value").alias("value"))


def registry_state(events: DataFrame) -> DataFrame:
    """Current stage, aliases, source run and latest flag of every remaining model version.

    Events apply per model in (event_time, event_id) order.  A deletion takes
    effect only when the version's stage is 'Archived' at that moment.  Alias
    names compare trimmed and lower-cased; an alias points at the version of
    its last ALIAS_SET unless a later ALIAS_DELETED names that same version,
    and a removed version loses its aliases.
    """
    order = [F.col("event_time"), F.col("event_id")]
    per_version = Window.partitionBy("model_name", "version").orderBy(*order)
    before = per_version.rowsBetween(Window.unboundedPreceding, -1)
    staged = events.where(F.col("event_type").isin("CREATED", "STAGE_TRANSITION", "DELETED"))
    staged = staged.withColumn(
        "_stage_before", F.last(F.when(F.col("event_type") == "STAGE_TRANSITION", F.col("stage")),
                                ignorenulls=True).over(before))
    effective = staged.where((F.col("event_type") != "DELETED")
                             | (F.col("_stage_before") == "Archived"))
    versions = (effective.groupBy("model_name", "version").agg(
        F.max_by("event_type", F.struct(F.when(F.col("event_type").isin("CREATED", "DELETED"), 1)
                                         .otherwise(0), "event_time", "event_id")).alias("_life"),
        F.max_by("stage", F.struct(F.when(F.col("event_type") == "STAGE_TRANSITION", 1).otherwise(0),
                                   "event_time", "event_id")).alias("_last_stage"),
        F.count_if(F.col("event_type") == "STAGE_TRANSITION").alias("_transitions"),
        F.max_by("run_id", F.struct(F.when(F.col("event_type") == "CREATED", 1).otherwise(0),
                                    "event_time", "event_id")).alias("run_id"),
        F.count_if(F.col("event_type") == "CREATED").alias("_created")))
    alive = (versions.where((F.col("_created") > 0) & (F.col("_life") == "CREATED"))
                     .withColumn("stage", F.when(F.col("_transitions") > 0, F.col("_last_stage"))
                                          .otherwise(F.lit("None"))))

    alias_events = (events.where(F.col("event_type").isin("ALIAS_SET", "ALIAS_DELETED"))
                          .withColumn("alias_name", F.lower(F.trim(F.col("alias")))))
    last_set = (alias_events.where(F.col("event_type") == "ALIAS_SET")
                            .groupBy("model_name", "alias_name")
                            .agg(F.max_by(F.struct("version", "event_time", "event_id"),
                                          F.struct("event_time", "event_id")).alias("_s")))
    unset = alias_events.where(F.col("event_type") == "ALIAS_DELETED").select(
        "model_name", "alias_name", F.col("version").alias("_dv"),
        F.struct("event_time", "event_id").alias("_dorder"))
    cleared = (last_set.join(unset, ["model_name", "alias_name"], "left")
                       .where((F.col("_dv") == F.col("_s.version"))
                              & (F.col("_dorder") > F.struct(F.col("_s.event_time"),
                                                             F.col("_s.event_id"))))
                       .select("model_name", "alias_name").distinct())
    pointing = (last_set.join(cleared, ["model_name", "alias_name"], "left_anti")
                        .select("model_name", F.col("_s.version").alias("version"), "alias_name"))
    aliases = pointing.groupBy("model_name", "version").agg(
        F.array_sort(F.collect_set("alias_name")).alias("aliases"))

    out = alive.join(aliases, ["model_name", "version"], "left")
    latest = Window.partitionBy("model_name")
    return out.select(
        "model_name", "version", "stage",
        F.coalesce(F.col("aliases"), F.array().cast("array<string>")).alias("aliases"),
        "run_id", (F.col("version") == F.max("version").over(latest)).alias("is_latest"))
