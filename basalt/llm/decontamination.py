"""Find benchmark passages in training texts by winnowing.

Of every window of consecutive word groups only the least hash is kept, so any
shared passage of ten words leaves an equal fingerprint on both sides, however
it is placed.  Texts that share a fingerprint with a benchmark item are then
compared window by window, which extends each hit to all words it covers.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from basalt.session import checkpoint_dir, new_work_dir

WINDOW = 10
#: Words hashed together; 10 - 5 + 1 hashes of a window compete.
GROUP = 5


def benchmark_words(text: Column | str) -> Column:
    """Words of a text: runs of digits, a-z and characters beyond ASCII, after lower-casing A-Z."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(text) == F.char_length(text)  # lower() would change letters beyond ASCII
    lowered = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"), F.lit(0))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` and its lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _each_run(words: Column, length: int, use: Callable[[Column], Column], empty: str) -> Column:
    """``use(i)`` for the places i, from 1, of all runs of ``length`` words."""
    count = F.size(words) - length + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), use)).otherwise(F.array().cast(empty))


def _groups(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    return _each_run(words, length, lambda i: F.xxhash64(F.lit(length), F.slice(words, i, length)), "array<bigint>")


def _prints(words: Column, short: list[int]) -> Column:
    """The least hash of each window, and all hashes for the lengths of items below ten words."""
    least = with_value(_groups(words, GROUP), lambda hashes: F.array_distinct(_each_run(
        words, WINDOW, lambda i: F.array_min(F.slice(hashes, i, WINDOW - GROUP + 1)), "array<bigint>")))
    return F.concat(least, *[_groups(words, n) for n in short])


def _windows(words: Column, lengths: list[int]) -> Column:
    """All runs of words of the given lengths: at (from 1), length and a hash of the run."""
    def runs(length: int) -> Column:
        return _each_run(words, length, lambda i: F.struct(
            i.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.lit(length), F.slice(words, i, length)).alias("run")),
            "array<struct<at:int,length:int,run:bigint>>")

    return F.concat(*map(runs, lengths))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark documents (doc_id, text) that hold passages of benchmark items (item_id, text).

    A passage is ten consecutive words of an item, or the whole of an item with
    fewer.  Returns doc_id, n_words, n_hit (words inside any passage), n_items,
    items_sha256 (digest of the sorted item ids) and contaminated.  NULL and
    empty texts have no words and match nothing; an empty benchmark matches
    nothing.  Rows repeated under one doc_id give one row.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    folder = new_work_dir(spark, "decontamination")
    (benchmark.select("item_id", benchmark_words("text").alias("words")).where("size(words) > 0")
        .write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items")
    lengths = items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()  # ten values at most
    short = sorted(row[0] for row in lengths if row[0] < WINDOW)
    # stored, so that their size is known and Spark broadcasts them only if they are small
    own = F.when(F.size("words") >= WINDOW, _prints(F.col("words"), []))
    for n in short:
        own = own.when(F.size("words") == n, _groups(F.col("words"), n))
    items.select(F.explode(own).alias("print")).distinct().write.parquet(f"{folder}/prints")
    (items.select("item_id", F.size("words").alias("n"), F.explode(_windows(F.col("words"), [*short, WINDOW])).alias("w"))
        .where(F.col("w.length") == F.least("n", F.lit(WINDOW))).select("item_id", "w.run").distinct()
        .write.parquet(f"{folder}/windows"))
    prints, windows = spark.read.parquet(f"{folder}/prints"), spark.read.parquet(f"{folder}/windows")

    texts = documents.select("doc_id", "text")
    scanned = texts.select("doc_id", with_value(benchmark_words(F.coalesce("text", F.lit(""))), lambda words: F.struct(
        F.size(words).alias("n_words"), _prints(words, short).alias("prints"))).alias("scan"))
    shared = (scanned.select("doc_id", "scan.n_words", F.explode_outer("scan.prints").alias("print"))
              .join(prints.withColumn("shared", F.lit(True)), "print", "left").groupBy("doc_id")
              .agg(F.max("n_words").cast("long").alias("n_words"), F.max("shared").alias("shared")).checkpoint())

    runs = with_value(benchmark_words("text"), lambda words: _windows(words, [*short, WINDOW]))
    suspects = texts.join(shared.where("shared").select("doc_id"), "doc_id")
    hits = (suspects.select("doc_id", F.explode(runs).alias("w")).select("doc_id", "w.*")
            .join(windows, "run").groupBy("doc_id")
            .agg(F.collect_set(F.struct("at", "length")).alias("spans"),
                 F.collect_set(F.col("item_id").cast("string")).alias("items")))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    hits = hits.select("doc_id", F.size(covered).cast("long").alias("n_hit"), "items")
    none = F.array().cast("array<string>")
    return (shared.join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort(F.coalesce("items", none)), ","), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))
