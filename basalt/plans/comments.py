"""Survey-comment jobs: text encoding and an embedding index synced from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators.vectors import cosine_top_k
from basalt.session import new_work_dir
from basalt.sources.sinks import write_parquet, write_report
from basalt.sources.tables import read_csv_export, read_table
from basalt.streaming.index_sync import (
    EmbeddingIndex, Encoder, current_rows, encode_texts, hashing_encoder,
)

KEY, TEXT = "Columna1", "Comentarios_y_Sugerencias"
FEED = f"{KEY} bigint, {TEXT} string, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz"
QUESTIONS = ("servicio muy lento", "personal amable", "problema con la factura")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def current_comments(feed: DataFrame) -> DataFrame:
    """The comment table as of the newest version: one row per live comment."""
    d = current_rows(feed, KEY, TEXT)
    live = d.where(F.col("_up").isNotNull() & (
        F.col("_deleted_at").isNull() | (F.col("_deleted_at") < F.col("_up.commit_version"))))
    return live.select(KEY, F.col("_up.text").alias("text"),
                       F.col("_up.commit_version").alias("commit_version"))


def comment_embed(spark: SparkSession, data_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Encode every live comment's text with the caller's encoder, 100 texts at a time."""
    live = current_comments(_feed(spark, data_dir)).where(F.col("text").isNotNull())
    return encode_texts(live, "text", encoder or hashing_encoder())


def comment_index_sync(spark: SparkSession, data_dir: str, encoder: Encoder | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Build the comment index up to the middle version, then resume and sync the rest."""
    feed = _feed(spark, data_dir)
    index = EmbeddingIndex(spark, out_dir or new_work_dir(spark, "comment_index"), KEY, encoder)
    lo, hi = feed.agg(F.min("_commit_version"), F.max("_commit_version")).first()
    if lo is not None:
        index.sync(feed, TEXT, up_to=(lo + hi) // 2)
        index.sync(feed, TEXT)
    return index.read().select(KEY, "text", "commit_version", "embedding")


def comment_search(spark: SparkSession, data_dir: str, questions: tuple[str, ...] = QUESTIONS, k: int = 10,
                   encoder: Encoder | None = None, out_dir: str | None = None) -> DataFrame:
    """The ``k`` live comments closest in meaning to each question.

    The index below ``out_dir`` is brought up to date first; comments and
    questions are encoded alike.
    """
    encoder = encoder or hashing_encoder()
    index = EmbeddingIndex(spark, out_dir or new_work_dir(spark, "comment_search"), KEY, encoder)
    index.sync(_feed(spark, data_dir), TEXT)
    comments = index.read()
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "query string")
    found = cosine_top_k(comments, encode_texts(asked, "query", encoder, "question"), cand_id=KEY,
                         cand_vec="embedding", query_id="query", query_vec="question", k=k)
    return found.join(comments.select(KEY, "text"), KEY).select("query", "rank", KEY, "text", "score")


def import_comments(spark: SparkSession, export: str, out_dir: str) -> DataFrame:
    """Import a CSV export of the comment feed; its texts may run over several lines.

    Records that don't fit the columns are set aside as text in
    ``<out_dir>/set_aside``, and ``<out_dir>/counts`` has the number of records
    imported and set aside.
    """
    read = spark.read.parquet(write_parquet(read_csv_export(spark, export, FEED), f"{out_dir}/records"))
    malformed = F.col("_malformed").isNotNull()
    write_parquet(read.where(malformed).select("_malformed"), f"{out_dir}/set_aside")
    write_report(read.agg(F.count_if(~malformed).alias("imported"), F.count_if(malformed).alias("set_aside")),
                 f"{out_dir}/counts")
    return read.where(~malformed).drop("_malformed")


def comment_terms_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, how many live comments use each word, and their share."""
    return terms_monthly(_feed(spark, data_dir))


def terms_monthly(feed: DataFrame) -> DataFrame:
    """Monthly word use in the live comments of a change feed.

    A word is a run of letters and combining marks in lower case.  A comment
    counts once for each of its words, in the month of its last change.
    """
    written = F.when(F.col("_change_type").isin("insert", "update_postimage"),
                     F.struct("_commit_version", "_commit_timestamp", TEXT))
    deleted = F.when(F.col("_change_type") == "delete", F.col("_commit_version"))
    last = feed.groupBy(KEY).agg(F.max(written).alias("last"), F.max(deleted).alias("deleted"))
    live = last.where("last IS NOT NULL AND (deleted IS NULL OR deleted < last._commit_version)")
    texts = live.select(F.date_format("last._commit_timestamp", "yyyy-MM").alias("month"),
                        F.lower(f"last.{TEXT}").alias("text")).where("text IS NOT NULL")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    used = (texts.select("month", F.explode(words).alias("word")).groupBy("month", "word")
            .agg(F.count("*").alias("comments")))
    months = texts.groupBy("month").agg(F.count("*").alias("total"))
    return used.join(months, "month").select("month", "word", "comments",
                                             (F.col("comments") / F.col("total")).alias("share"))


# --------------------------------------------------------------------------- equivalent SQL
# The live comments in plain SQL (DuckDB dialect); the tests compare the index's keys,
# texts and versions with it.

CURRENT_COMMENTS_SQL = """
WITH u AS (SELECT Columna1, Comentarios_y_Sugerencias AS text, _commit_version AS commit_version
           FROM (SELECT *, row_number() OVER (PARTITION BY Columna1
                        ORDER BY _commit_version DESC) AS rn
                 FROM comments WHERE _change_type IN ('insert', 'update_postimage'))
           WHERE rn = 1),
d AS (SELECT Columna1, max(_commit_version) AS deleted_at FROM comments
      WHERE _change_type = 'delete' GROUP BY Columna1)
SELECT u.Columna1, u.text, u.commit_version
FROM u LEFT JOIN d ON u.Columna1 = d.Columna1
WHERE (d.deleted_at IS NULL OR d.deleted_at < u.commit_version) AND u.text IS NOT NULL
"""
