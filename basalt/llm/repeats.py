"""Byte passages that occur earlier in a corpus, by suffix arrays of shared buckets.

All strings of 100 bytes are divided by an anchor: the group of bytes inside
them with the least digest.  Equal strings have equal anchors, so each anchor's
bucket can be searched on its own, and consecutive strings with one anchor
travel as one run.  Runs that are equal as a whole need no text: all but the
first are repeats.  Different runs of one anchor can share a string only if
the bytes before or behind the anchor are equal as well.  Only the texts of such
runs are fetched, and an enhanced suffix array of the bucket is scanned with a
stack for its common-prefix intervals.

A line that stands in very many documents puts runs of all of them into one
bucket.  Such a bucket is never gathered: its strings are counted by their
digests instead, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from basalt.llm.text import Digests, byte_slices, mix
from basalt.operators.rowid import sequential_ids
from basalt.session import checkpoint_dir, shuffles_released

LENGTH = 100
ANCHOR_BYTES = 32
#: A string has at least so many bytes before its anchor, or so many behind it.
SIDE_BYTES = (LENGTH - ANCHOR_BYTES) // 2
#: Text of whole buckets that is searched together, and the most that one bucket may hold.
BUCKET_BYTES = 1 << 21
_PLACE = np.uint64((1 << 32) - 1)
_HALF = np.uint64(32)
_RUN = "anchor long, run long, sides long, doc_id long, at int, n int, also array<struct<doc_id:long,at:int>>"


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, digest, sides, start and number of strings of every run in the texts ``data[bounds[i]:bounds[i + 1]]``.

    The upper half of ``sides`` is a digest of the bytes before the anchor, the
    lower half one of those behind it; 0 where the run has too few of them.
    """
    count = len(data) - LENGTH + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    digests = Digests(data)
    grams = digests.grams(ANCHOR_BYTES)
    # the least digest of a string, and the leftmost of equal ones
    least = (mix(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, LENGTH - ANCHOR_BYTES + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach: width - reach + count])
    inside = np.ones(count + 1, dtype=bool)
    for end in bounds[1:-1]:
        inside[max(0, end - LENGTH + 1): end] = False
    inside = inside[:count]
    change = np.ones(count, dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(change)
    stops = np.append(starts[1:], count)
    starts, stops = starts[inside[starts]], stops[inside[starts]]
    places, ends = (least[starts] & _PLACE).astype(np.int64), stops + LENGTH - 1
    sides = np.zeros(len(starts), np.uint64)
    for begin, end, shift in ((places - SIDE_BYTES, places, _HALF),
                              (places + ANCHOR_BYTES, places + ANCHOR_BYTES + SIDE_BYTES, np.uint64(0))):
        enough = (begin >= starts) & (end <= ends)
        sides[enough] |= np.maximum(mix(digests.of(begin[enough], end[enough])) >> _HALF, np.uint64(1)) << shift
    return (grams[places].view(np.int64), mix(digests.of(starts, ends)).view(np.int64), sides.view(np.int64),
            starts, stops - starts)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts; equal runs of a batch are combined in the row of the first."""
    for batch in batches:
        ids, parts = batch.column(0).to_numpy(), []
        for row, data, bounds in byte_slices(batch.column(1)):
            anchor, run, sides, at, n = _runs(data, bounds)
            text = np.searchsorted(bounds, at, "right") - 1
            parts.append((anchor, run, sides, ids[row + text], at - bounds[text], n))
        if not parts:
            continue
        anchor, run, sides, doc, at, n = map(np.concatenate, zip(*parts))
        order = np.lexsort((at, doc, run, anchor))
        anchor, run, sides, doc, at, n = (x[order] for x in (anchor, run, sides, doc, at, n))
        new = np.ones(len(run), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
        first = np.flatnonzero(new)
        more = np.diff(np.append(first, len(run))) - 1
        also = pa.StructArray.from_arrays(
            [pa.array(doc[~new]), pa.array(at[~new].astype(np.int32))], ["doc_id", "at"])
        offsets = pa.array(np.append(0, np.cumsum(more)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[first]), pa.array(run[first]), pa.array(sides[first]), pa.array(doc[first]),
             pa.array(at[first].astype(np.int32)), pa.array(n[first].astype(np.int32)),
             pa.ListArray.from_arrays(offsets, also)],
            ["anchor", "run", "sides", "doc_id", "at", "n", "also"])


def maximal_repeats(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, np.ndarray]]:
    """Strings of at least ``length`` bytes that occur repeatedly: (size, places of all occurrences).

    Places count in the joined texts; strings never cross texts.  A string is
    given only if no longer one has the same occurrences: it ends where the
    texts behind it differ (an interval of common prefixes in suffix order) and
    starts where the bytes before it differ.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return
    grams = Digests(data).grams(length)
    room = np.repeat(ends, sizes)[: len(grams)] - np.arange(len(grams))
    places = np.flatnonzero(room >= length)
    # strings that occur once cannot begin a repeat
    by_gram = np.argsort(grams[places])
    same = np.diff(grams[places][by_gram]) == 0
    places = places[by_gram[np.append(same, False) | np.append(False, same)]]
    if not len(places):
        return
    # suffix order below the shared first bytes, eight bytes at a time
    longest = int(room[places].max()) - length
    padded = np.concatenate([data, np.zeros(longest + 16, np.uint8)])
    tails = np.lib.stride_tricks.sliding_window_view(padded, max(8, -(-longest // 8) * 8))[places + length].copy()
    tails[np.arange(tails.shape[1]) >= (room[places] - length)[:, None]] = 0
    words = tails.view(">u8")
    order = np.lexsort((*words.T[::-1], grams[places]))
    places, tails = places[order], tails[order]
    left = np.where(np.isin(places, np.append(0, ends)), -1, data[places - 1].astype(np.int64))
    differ = tails[1:] != tails[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), tails.shape[1])
    common = length + np.minimum(common, np.minimum(room[places[1:]], room[places[:-1]]) - length)
    common[grams[places[1:]] != grams[places[:-1]]] = 0
    # each open interval: first suffix, size of its common prefix, the byte before all its strings or -1
    stack: list[list[int]] = []
    for i, (size, before) in enumerate(zip([*common.tolist(), 0], left.tolist())):
        begin = i
        while stack and stack[-1][1] > size:
            start, depth, byte = stack.pop()
            byte = byte if byte == before else -1
            if byte == -1:
                yield depth, places[start: i + 1]
            begin, before = start, byte
        if size and stack and stack[-1][1] == size:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == before else -1
        elif size:
            stack.append([begin, size, before])


def _joined(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same spans with those that overlap or touch in a document joined."""
    order = np.lexsort((starts, docs))
    docs, starts, stops = docs[order], starts[order], stops[order]
    shift = np.cumsum(np.diff(docs, prepend=docs[:1]) != 0) << 32  # keeps documents apart
    reached = np.maximum.accumulate(stops + shift)
    new = np.ones(len(docs), dtype=bool)
    new[1:] = starts[1:] + shift[1:] > reached[:-1]
    last = np.append(np.flatnonzero(new)[1:], len(docs)) - 1
    return docs[new], starts[new], (reached - shift)[last] if len(docs) else stops


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages of buckets; rows of one anchor lie together."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        doc, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        texts = table["piece"].to_pylist()
        begins = np.cumsum([0, *map(len, texts)])
        found = []
        for size, places in maximal_repeats(texts):
            row = np.searchsorted(begins, places, "right") - 1
            docs, starts = doc[row], at[row] + places - begins[row]
            low = docs.min()
            later = (docs != low) | (starts != starts[docs == low].min())
            found.append((docs[later], starts[later], starts[later] + size))
        docs, starts, stops = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        docs, starts, stops = _joined(docs, starts, stops)
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts.astype(np.int32)),
                                           pa.array(stops.astype(np.int32))], ["doc_id", "start", "stop"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        if table["piece"].nbytes >= BUCKET_BYTES:
            anchors = table["anchor"].to_numpy()
            cut = len(anchors) - int(np.argmax(anchors[::-1] != anchors[-1])) if anchors[0] != anchors[-1] else 0
            if cut:
                yield spans(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if waiting:
        yield spans(pa.Table.from_batches(waiting))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the listed runs."""
    for batch in batches:
        rows = []
        for doc, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = text.encode()
            rows += [(r["anchor"], doc, r["at"], data[r["at"]: r["at"] + r["n"] + LENGTH - 1]) for r in runs]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
             pa.array(columns[3], pa.binary())], ["anchor", "doc_id", "at", "piece"])


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and place of each string in the listed runs."""
    for batch in batches:
        for doc, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = np.frombuffer(text.encode(), np.uint8)
            at = np.concatenate([np.arange(r["at"], r["at"] + r["n"]) for r in runs])
            digests = mix(Digests(data).of(at, at + LENGTH)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests), pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32))],
                ["string", "doc_id", "at"])


def _later_strings(strings: DataFrame) -> DataFrame:
    """Spans of all strings but the first of equal ones."""
    place = F.struct("doc_id", "at")
    firsts = (strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("string", "first"))
    return (strings.join(firsts, "string").where(place != F.col("first"))
            .select("doc_id", F.col("at").alias("start"), (F.col("at") + LENGTH).alias("stop")))


def _marked(runs: DataFrame) -> DataFrame:
    """The runs that matter, with the ``first`` of equal ones.

    ``unclear`` marks the first of equal runs where a different run of the
    anchor may share strings with it, ``large`` the buckets with too many of those.
    """
    whole = Window.partitionBy("anchor")
    before, behind = F.shiftrightunsigned("sides", 32), F.col("sides").bitwiseAND((1 << 32) - 1)
    equal = Window.partitionBy("anchor", "run").orderBy("doc_id", "at")
    is_first = F.struct("doc_id", "at") == F.col("first")

    def differ(*same: str) -> Column:
        bucket = Window.partitionBy("anchor", *same)
        return F.min("run").over(bucket) != F.max("run").over(bucket)

    return (runs.withColumn("first", F.first(F.struct("doc_id", "at")).over(equal))
            .withColumn("mixed", differ())
            .where(F.col("mixed") | (F.size("also") > 0) | ~is_first)
            .withColumns({"before": before, "behind": behind})
            .withColumn("unclear", is_first & (((F.col("before") != 0) & differ("before"))
                                               | ((F.col("behind") != 0) & differ("behind"))))
            .where(F.col("unclear") | (F.size("also") > 0) | ~is_first)
            .withColumn("large", F.sum(F.when(F.col("unclear"), F.col("n") + LENGTH)).over(whole) > BUCKET_BYTES)
            .select("anchor", "doc_id", "at", "n", "also", "first", "unclear",
                    F.coalesce("large", F.lit(False)).alias("large")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Byte spans (doc_id, start, stop) covered by 100-byte strings that also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one.  Spans of a document may overlap.  ``documents`` has doc_id, a
    whole number of its own for each text, and text; NULL and short texts have
    no spans.
    """
    checkpoint_dir(documents.sparkSession)
    with shuffles_released(documents.sparkSession):
        # each step is stored and its shuffle files are deleted before the next
        texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
        marked = _marked(texts.mapInArrow(_scan, _RUN)).checkpoint()
        places = F.concat(F.array(F.struct("doc_id", "at")), "also")
        later = (marked.select("n", F.explode(F.filter(places, lambda p: p != F.col("first"))).alias("p"))
                 .select("p.doc_id", F.col("p.at").alias("start"),
                         (F.col("p.at") + F.col("n") + LENGTH - 1).alias("stop")))

        def unclear(large: bool) -> DataFrame:
            rows = marked.where(F.col("unclear") & (F.col("large") == large))
            listed = rows.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "at", "n")).alias("runs"))
            return texts.join(listed, "doc_id").select("doc_id", "text", "runs")

        pieces = unclear(False).mapInArrow(_pieces, "anchor long, doc_id long, at int, piece binary")
        searched = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            _search, "doc_id long, start int, stop int").checkpoint()
        found = later.unionByName(searched)
        if marked.where("unclear AND large").isEmpty():
            return found
        strings = unclear(True).mapInArrow(_strings, "string long, doc_id long, at int").checkpoint()
        return found.unionByName(_later_strings(strings).checkpoint())


def _numbered(documents: DataFrame) -> DataFrame:
    """doc_id, text and number: the doc_id where each row has its own, else the place in their order.

    Rows without doc_id come last, and equal rows share a number.
    """
    rows = documents.select("doc_id", "text")
    if rows.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return rows.withColumn("number", F.col("doc_id").cast("long"))
    digest = F.sha2("text", 256)
    order = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("digest")]
    numbers = sequential_ids(rows.select("doc_id", digest.alias("digest")).distinct(), order, "number")
    same = rows["doc_id"].eqNullSafe(numbers["doc_id"]) & F.sha2(rows["text"], 256).eqNullSafe(numbers["digest"])
    return rows.join(numbers, same).select(rows["doc_id"], rows["text"], "number")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
            reached = -1
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                runs += span[0] > reached
                if span[0] > at:
                    kept.append(data[at: span[0]])
                removed += max(0, span[1] - max(at, span[0]))
                at = reached = max(at, span[1])
            kept.append(data[at:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut repeated passages: doc_id, n_bytes, n_removed, n_spans and kept, the bytes left.

    Different texts under one doc_id, or without one, are documents of their
    own; rows that are equal as a whole count as one document and get the same result.
    """
    texts = _numbered(documents)
    spans = (repeated_spans(texts.select(F.col("number").alias("doc_id"), "text"))
             .groupBy(F.col("doc_id").alias("number")).agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    return (texts.join(spans, "number", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
