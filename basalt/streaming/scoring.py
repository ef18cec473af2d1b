"""Scoring a stream of files with a saved pipeline model.

The model is row-wise (encoders, assembler, learner), so the stream needs no
state beyond file offsets; a checkpoint records which files were consumed, so
a stopped query resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def score_file_stream(spark: SparkSession, source: str, schema: StructType, model_path: str,
                      sink: str, checkpoint: str, columns: list[str],
                      files_per_trigger: int = 1) -> int:
    """Score every file not yet consumed and append the predictions to a Parquet sink.

    Runs with an ``availableNow`` trigger: all pending files are processed, one
    file per micro-batch, then the query stops.  Returns the number of
    micro-batches run.
    """
    stream = (spark.readStream.schema(schema)
                   .option("maxFilesPerTrigger", files_per_trigger)
                   .parquet(source))
    scored = PipelineModel.load(model_path).transform(stream).select(*columns)
    query = (scored.writeStream.format("parquet")
                   .option("path", sink)
                   .option("checkpointLocation", checkpoint)
                   .outputMode("append")
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    batches = len(query.recentProgress)
    query.stop()
    return batches


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
