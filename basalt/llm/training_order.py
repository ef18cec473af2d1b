"""Token ids of a corpus as fixed-stride binary shards in a keyed random order.

Texts become token ids, packed end to end into sequences of one length.  A keyed
Feistel permutation gives every sequence its own place in the training order,
so no random numbers are stored or sorted.  Shard ``k`` holds the next
``shard_sequences`` places; the record of a place has a known shard and offset,
so reading goes on from any place without an index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.llm.pieces import SLICE_BYTES, PieceMatcher, with_every_byte
from basalt.llm.text import byte_slices, mix, spaced_words

ROUNDS = 4


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, computed for single places.

    A balanced Feistel network permutes the next power of four; a value beyond
    ``size`` is sent through again until it falls inside (cycle walking).
    """
    half = np.uint64(max(1, math.ceil((max(size, 2) - 1).bit_length() / 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(mix(right + k) + k) & low)
        return (left << half) | right

    out = once(places.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= np.uint64(size))):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _record(sequence_length: int, wide: bool) -> np.dtype:
    return np.dtype([("tokens", "<u4" if wide else "<u2", sequence_length), ("end", "S1")])


def write_shards(spark: SparkSession, documents: DataFrame, vocabulary: dict[bytes, int], folder: str, *,
                 key: int = 20240229, sequence_length: int = 1024, shard_sequences: int = 4096,
                 text: str = "text") -> DataFrame:
    """Write every text's token ids to ``folder`` and describe the shards.

    The pieces of a text's tokens, joined, are the exact text with all its white
    space; ``with_every_byte(vocabulary)`` has them all.  Each text is followed
    by an end token (the first id above those); the last sequence of a task is
    filled up with end tokens.  NULL and empty texts write nothing; repeated
    rows are written as often as they occur.  An empty table writes no
    sequences.  Ids take two bytes, or four where the vocabulary needs them, and
    a line feed ends each record.

    ``documents`` is read twice, first for the number of sequences; it should
    be a stored table.  A task whose second reading differs fails.

    Returns shard, first_slot, n_sequences, n_bytes and path for each file.
    """
    vocabulary = with_every_byte(vocabulary)
    end = max(vocabulary.values()) + 1
    wide = end >= 1 << 16
    matcher = spark.sparkContext.broadcast(PieceMatcher(vocabulary, marker=b""))
    texts = documents.select(text)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = 0
        for batch in batches:
            for _, data, bounds in byte_slices(batch.column(0), SLICE_BYTES):
                starts, ends, first = spaced_words(data, bounds)
                tokens += int(matcher.value.count(data, starts, ends).sum()) + np.count_nonzero(np.diff(first))
        yield pa.RecordBatch.from_pydict(
            {"task": [TaskContext.get().partitionId()], "n": [-(-tokens // sequence_length)]})

    # one small row for each input split
    counts = dict(texts.mapInArrow(count, "task long, n long").collect())
    total = sum(counts.values())
    begins = np.zeros(max(counts, default=0) + 2, np.int64)
    for task, n in counts.items():
        begins[task + 1] = n
    begin = spark.sparkContext.broadcast(np.cumsum(begins))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        at, stop = begin.value[task: task + 2]
        rest = np.zeros(0, np.int32)

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal at
            records = tokens.reshape(-1, sequence_length).astype("<u4" if wide else "<u2")
            slots = permuted(np.arange(at, at + len(records)), total, key)
            at += len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array((slots // shard_sequences).astype(np.int32)), pa.array(slots),
                 pa.array([x.tobytes() for x in records], pa.binary())], ["shard", "slot", "tokens"])

        for batch in batches:
            for _, data, bounds in byte_slices(batch.column(0), SLICE_BYTES):
                starts, ends, first = spaced_words(data, bounds)
                ids, sizes = matcher.value.split(data, starts, ends)
                closed = np.cumsum(sizes)[first[1:][np.diff(first) > 0] - 1]
                rest = np.concatenate([rest, np.insert(ids, closed, end)])
                full = len(rest) // sequence_length * sequence_length
                if full:
                    yield rows(rest[:full])
                    rest = rest[full:]
        if len(rest):
            yield rows(np.concatenate([rest, np.full(sequence_length - len(rest), end, np.int32)]))
        if at != stop:
            raise RuntimeError(f"input split {task} changed between the two readings")

    placed = texts.mapInArrow(place, "shard int, slot long, tokens binary")
    (placed.repartitionById(max(1, -(-total // shard_sequences)), "shard").sortWithinPartitions("slot")
        .select(F.col("tokens").cast("string").alias("value"))
        .write.option("lineSep", "\n").text(folder))
    stride = _record(sequence_length, wide).itemsize
    return _shards(spark, folder).select(
        "shard", (F.col("shard") * F.lit(shard_sequences).cast("long")).alias("first_slot"),
        (F.col("length") / stride).cast("long").alias("n_sequences"), F.col("length").alias("n_bytes"), "path")


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folder)
    return files.withColumn("shard", F.regexp_extract("path", r"part-(\d+)", 1).cast("int"))


def read_shards(spark: SparkSession, folder: str, *, first_slot: int = 0, sequence_length: int = 1024,
                shard_sequences: int = 4096, wide: bool = False) -> DataFrame:
    """The sequences from ``first_slot`` on as (slot, tokens), for resuming a run."""
    record = _record(sequence_length, wide)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(content.as_buffer(), record)["tokens"].astype(np.int32)
                slots = shard * shard_sequences + np.arange(len(tokens))
                tokens, slots = tokens[slots >= first_slot], slots[slots >= first_slot]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array(list(tokens), pa.list_(pa.int32()))], ["slot", "tokens"])

    shards = _shards(spark, folder).where(F.col("shard") >= first_slot // shard_sequences)
    return shards.select("shard", "content").mapInArrow(unpack, "slot long, tokens array<int>")
