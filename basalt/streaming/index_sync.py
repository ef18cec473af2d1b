"""A keyed embedding index kept in step with a table's change feed.

The feed holds rows tagged 'insert', 'update_preimage', 'update_postimage' and
'delete' with a commit version.  A key's current text is its newest insert or
post-image, unless a delete at the same or a later version removed it.

Each sync reads only feed rows after the last synced version (remembered in
the index's manifest), reduces them to one decision per key with partial
aggregates, re-encodes only texts that actually changed, and writes the new
index as the next version of a ``VersionedTable``.  Syncing version by
version or all at once gives the same index as a rebuild.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.operators.snapshots import VersionedTable

Encoder = Callable[[list[str]], list[list[float]]]
BATCH_SIZE = 100
UPSERTS = ("insert", "update_postimage")


def hashing_encoder(dim: int = 64) -> Encoder:
    """A deterministic bag-of-words encoder by feature hashing (unit length; zeros if empty)."""

    def encode(texts: list[str]) -> list[list[float]]:
        out = []
        for text in texts:
            v = np.zeros(dim, dtype=np.float64)
            for token in text.lower().split():
                h = zlib.crc32(token.encode("utf-8"))
                v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append(list(v / n) if n > 0 else list(v))
        return out

    return encode


def encode_texts(df: DataFrame, text_col: str, encoder: Encoder, out_col: str = "embedding",
                 batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``out_col`` = ``encoder`` applied to ``text_col``, ``batch_size`` texts per call.

    An iterator pandas UDF: each task receives Arrow batches and calls the
    encoder on slices of ``batch_size`` texts, so an encoder that loads a model
    does so once per task, not once per row.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.tolist()
            vectors: list = []
            for i in range(0, len(values), batch_size):
                vectors.extend(encoder(values[i:i + batch_size]))
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in vectors])

    return df.withColumn(out_col, encode(F.col(text_col)))


def current_rows(changes: DataFrame, key: str, text: str, kind: str = "_change_type",
                 version: str = "_commit_version") -> DataFrame:
    """Per key: newest upsert (text, version) and newest delete version among ``changes``."""
    is_upsert = F.col(kind).isin(*UPSERTS)
    return changes.groupBy(key).agg(
        F.max_by(F.struct(F.col(text).alias("text"), F.col(version).alias("commit_version")),
                 F.when(is_upsert, F.col(version))).alias("_up"),
        F.max(F.when(F.col(kind) == "delete", F.col(version))).alias("_deleted_at"))


class EmbeddingIndex:
    """Index rows (key, text, commit_version, embedding) stored as table versions."""

    def __init__(self, spark: SparkSession, path: str, key: str, encoder: Encoder | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.key = key
        self.encoder = encoder or hashing_encoder()

    def last_synced(self) -> int | None:
        versions = self.table.versions()
        if not versions:
            return None
        return int(versions[-1]["operation"].split(":")[1])

    def read(self) -> DataFrame:
        return self.table.read()

    def sync(self, feed: DataFrame, text: str, up_to: int | None = None) -> dict:
        """Apply feed rows after the last synced version (up to ``up_to``); returns counts."""
        key = self.key
        start = self.last_synced()
        window = feed if start is None else feed.where(F.col("_commit_version") > start)
        if up_to is not None:
            window = window.where(F.col("_commit_version") <= up_to)
        target = window.agg(F.max("_commit_version")).first()[0]
        if target is None:
            return {"version": start, "encoded": 0, "removed": 0}
        decisions = current_rows(window, key, text)
        upserted = decisions.where(F.col("_up").isNotNull() & (
            F.col("_deleted_at").isNull() | (F.col("_deleted_at") < F.col("_up.commit_version"))))
        touched = decisions.where(F.col("_up").isNotNull() | F.col("_deleted_at").isNotNull()
                                  ).select(key)
        new_rows = upserted.select(key, F.col("_up.text").alias("text"),
                                   F.col("_up.commit_version").alias("commit_version"))
        if start is None:
            old = self.spark.createDataFrame(
                [], f"{key} bigint, text string, commit_version bigint, embedding array<float>")
        else:
            old = self.read()
        # texts that did not change keep their vector; only the rest are encoded
        reuse = (new_rows.join(old.select(key, F.col("text").alias("_old_text"), "embedding"), key)
                         .where(F.col("text") == F.col("_old_text"))
                         .select(key, "text", "commit_version", "embedding"))
        to_encode = (new_rows.where(F.col("text").isNotNull())
                             .join(reuse.select(key), key, "left_anti"))
        staged = self.table.path + f"/_staging_{target}_{uuid.uuid4().hex[:8]}"
        to_encode.write.mode("errorifexists").parquet(staged)
        to_encode = self.spark.read.parquet(staged)
        encoded = encode_texts(to_encode, "text", self.encoder)
        kept = old.join(touched, key, "left_anti")
        index = kept.unionByName(reuse).unionByName(encoded)
        self.table.write(index, f"SYNC:{target}", primary_keys=[key])
        removed = old.join(touched, key, "left_semi").join(new_rows.where(F.col("text").isNotNull())
                                                          .select(key), key, "left_anti").count()
        return {"version": target, "encoded": to_encode.count(), "removed": removed}
