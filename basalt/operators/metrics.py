"""Evaluation metrics computed as single aggregates over scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def confusion_counts(scored: DataFrame, label: str, prediction: str, positive=1) -> dict[str, int]:
    """tp, fp, tn, fn for the ``positive`` class, in one pass."""
    y = F.col(label) == F.lit(positive)
    p = F.col(prediction) == F.lit(positive)
    row = scored.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                     F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn")).first()
    return {k: int(row[k]) for k in ("tp", "fp", "tn", "fn")}


def binary_metrics(counts: dict[str, int]) -> dict[str, float | None]:
    tp, fp, tn, fn = counts["tp"], counts["fp"], counts["tn"], counts["fn"]
    n = tp + fp + tn + fn
    accuracy = (tp + tn) / n if n else None
    precision = tp / (tp + fp) if tp + fp else None
    recall = tp / (tp + fn) if tp + fn else None
    f1 = (2 * precision * recall / (precision + recall)
          if precision is not None and recall is not None and precision + recall else None)
    return {"accuracy": accuracy, "precision": precision, "recall": recall, "f1": f1}


def binary_metrics_long(scored: DataFrame, label: str, prediction: str, positive=1) -> DataFrame:
    """One row per metric: accuracy, precision, recall, f1, tp, fp, tn, fn."""
    counts = confusion_counts(scored, label, prediction, positive)
    m = binary_metrics(counts)
    rows = [(k, m[k]) for k in ("accuracy", "precision", "recall", "f1")]
    rows += [(k, float(counts[k])) for k in ("tp", "fp", "tn", "fn")]
    return scored.sparkSession.createDataFrame(rows, "metric string, value double")


def confusion_table(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts by (label, prediction)."""
    return scored.groupBy(label, prediction).count()


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> dict[str, float | None]:
    """rmse, mse, mae and r2 (1 - SSE / SST around the scored rows' mean label)."""
    mean_row = scored.agg(F.avg(label).alias("m"), F.count(F.lit(1)).alias("n")).first()
    if not mean_row["n"]:
        return {"rmse": None, "mse": None, "mae": None, "r2": None, "rows": 0}
    err = F.col(label) - F.col(prediction)
    row = scored.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                     F.sum(err * err).alias("sse"),
                     F.sum((F.col(label) - F.lit(mean_row["m"])) ** 2).alias("sst")).first()
    mse = float(row["mse"])
    sst = float(row["sst"])
    return {"rmse": mse ** 0.5, "mse": mse, "mae": float(row["mae"]),
            "r2": (1.0 - float(row["sse"]) / sst) if sst else None, "rows": int(mean_row["n"])}


def area_under_curves(scored: DataFrame, label: str, score: str) -> dict[str, float]:
    """Areas under the ROC and precision-recall curves (exact, no binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", numBins=0)
    return {"areaUnderROC": ev.setMetricName("areaUnderROC").evaluate(data),
            "areaUnderPR": ev.setMetricName("areaUnderPR").evaluate(data)}
