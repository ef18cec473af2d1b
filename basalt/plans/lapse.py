"""Which customers are about to be lost: the chance that no purchase follows in time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators.experiments import RunStore
from basalt.operators.metrics import area_under_curves
from basalt.operators.models import log_run, probability_of
from basalt.plans.purchases import CUSTOMER, DAY
from basalt.session import new_work_dir
from basalt.sources.sinks import write_parquet
from basalt.sources.tables import read_table

HABITS = ["recency", "span", "days", "days_in_horizon", "days_in_two", "usual_gaps_since"]


def customer_lapse_prediction(spark: SparkSession, data_dir: str, horizon: int = 180,
                              out_dir: str | None = None) -> DataFrame:
    """The chance that each customer buys nothing for ``horizon`` days, as of the last day and one horizon earlier."""
    return predict_lapses(read_table(spark, data_dir, "purchases"), horizon,
                          out_dir or new_work_dir(spark, "customer_lapse"))


def habits(lines: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Per date and customer who had bought by then: buying habits up to that day, and ``lapsed`` behind it.

    ``lapsed`` is true if no purchase follows within ``horizon`` days.  All
    dates are read off one grouping of the lines by customer.
    """
    bought = lines.select(CUSTOMER, DAY).distinct()
    sums = []
    for i, date in enumerate(dates):
        ago = F.date_diff(F.lit(date), DAY)
        known = ago >= 0
        sums.append(F.struct(
            F.lit(date).alias("as_of"), F.min(F.when(known, ago)).alias("recency"), F.max(F.when(known, ago)).alias("span"),
            F.count_if(known).alias("days"), F.count_if(known & (ago < horizon)).alias("days_in_horizon"),
            F.count_if(known & (ago < 2 * horizon)).alias("days_in_two"),
            (F.count_if((ago < 0) & (ago >= -horizon)) == 0).alias("lapsed")).alias(f"at_{i}"))
    rows = bought.groupBy(CUSTOMER).agg(*sums).select(
        CUSTOMER, F.explode(F.array(*[f"at_{i}" for i in range(len(dates))])).alias("at")).select(CUSTOMER, "at.*")
    usual_gap = (F.col("span") - F.col("recency") + 1) / F.col("days")
    return rows.where("days > 0").withColumn("usual_gaps_since", F.col("recency") / usual_gap)


def _fit(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="features"),
                            LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)]).fit(rows)


def predict_lapses(lines: DataFrame, horizon: int, root: str) -> DataFrame:
    """as_of, customer, lapse_probability and, where it is known, whether the customer lapsed.

    The model for a date learns from the habits one horizon earlier and what
    followed them up to that date, so nothing later has a part in it.  Without
    any earlier customer to learn from, the probability is a half.  Models are
    saved under ``root``, and the ROC area of the earlier date is logged there.
    """
    spark = lines.sparkSession
    latest = lines.agg(F.max(DAY)).first()[0]
    if latest is None:
        return spark.createDataFrame([], f"as_of date, {CUSTOMER} {dict(lines.dtypes)[CUSTOMER]}, "
                                         "lapse_probability double, lapsed boolean")
    before, earlier = (latest - dt.timedelta(days=horizon * i) for i in (2, 1))
    rows = habits(lines, [before, earlier, latest], horizon)
    scaled = rows.withColumns({c: F.log1p(F.col(c).cast("double")) for c in HABITS})
    stored = spark.read.parquet(write_parquet(scaled.withColumn("label", F.col("lapsed").cast("double")), f"{root}/habits"))
    parts = []
    for learned, date in ((before, earlier), (earlier, latest)):
        train, asked = stored.where(F.col("as_of") == learned), stored.where(F.col("as_of") == date)
        if train.isEmpty():
            scored = asked.withColumn("lapse_probability", F.lit(0.5))
        else:
            model = _fit(train)
            model.write().save(f"{root}/models/{date}")
            scored = model.transform(asked).withColumn("lapse_probability", probability_of())
        parts.append(scored.select("as_of", CUSTOMER, "lapse_probability",
                                   F.when(F.col("as_of") < latest, F.col("lapsed")).alias("lapsed")))
    result = spark.read.parquet(write_parquet(parts[0].unionByName(parts[1]), f"{root}/predictions"))
    known = result.where(F.col("lapsed").isNotNull())
    areas = area_under_curves(known, "lapsed", "lapse_probability") if known.select("lapsed").distinct().count() == 2 else {}
    log_run(RunStore(spark, f"{root}/runs"), params={"model": "logistic_regression", "horizon": horizon, "as_of": earlier},
            metrics=areas, tags={"model_path": f"{root}/models/{latest}"}, run_name="customer_lapse")
    return result
