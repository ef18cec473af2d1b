"""From raw documents to training shards, in five stages.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``; the last writes token shards and describes them.
Stages decide on rows, not on ids: a row without a doc_id is treated like any
other, and rows that share one are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basalt.llm.decontamination import find_contamination
from basalt.llm.mixing import mixed_documents
from basalt.llm.near_duplicates import near_duplicates
from basalt.llm.pieces import read_vocabulary
from basalt.llm.queries import held_out, vocabulary_path
from basalt.llm.toxicity import fit_toxicity, score_toxicity
from basalt.llm.training_order import write_shards
from basalt.session import checkpoint_dir, new_work_dir
from basalt.sources.tables import read_table


#: Bits of a row key that hold the place in a file; the others hold the file's number.
PLACE_BITS = 40


def by_row(docs: DataFrame) -> DataFrame:
    """The rows of a table read from Parquet files, with a key of their own as ``doc_id``.

    The key is the place at which the row is stored, so it is the same at every
    reading.  ``stored`` has the whole row as it is in the table.
    """
    checkpoint_dir(docs.sparkSession)
    path = F.col("_metadata.file_path").alias("_path")
    # one row for each file: no more than the list of files that Spark's driver keeps for the scan anyway
    files = docs.select(path).distinct().select(
        "_path", F.row_number().over(Window.orderBy("_path")).cast("long").alias("_file")).checkpoint()
    placed = (docs.select(F.struct("*").alias("stored"), path, F.col("_metadata.row_index").alias("_place"))
              .join(F.broadcast(files), "_path"))
    key = F.shiftleft("_file", PLACE_BITS) + F.col("_place")
    return placed.select(key.alias("doc_id"), "stored.text", "stored.source", "stored")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    return rows.join(kept.select("doc_id"), "doc_id", "left_semi").select("stored.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grammar learned from the labels doesn't find toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    rows = by_row(docs)
    return _only(rows, score_toxicity(rows, model).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = by_row(docs)
    return _only(rows, near_duplicates(rows).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    rows = by_row(docs)
    found = find_contamination(rows, read_table(spark, sf_dir, "benchmark"))
    return _only(rows, found.where("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix; those of favoured sources occur more than once."""
    return mixed_documents(by_row(docs)).select("stored.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order, one row for each file."""
    return write_shards(spark, docs, read_vocabulary(vocabulary_path()), new_work_dir(spark, "corpus-shards"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
