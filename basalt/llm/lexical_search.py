"""Ranked search for many queries at once, sharing the terms they have in common.

Queries are sums of term scores.  Sets of terms that several queries hold are
found first and become nodes of a graph: each node adds two others, and a query
adds what is left of its terms.  Every document then computes each node once,
however many queries use it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from basalt.llm.text import LOWER, byte_slices, distinct_words, word_bounds
from basalt.session import checkpoint_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How slowly further occurrences lose value, and the percentage by which long documents are held back.
SATURATION, LENGTH_PERCENT = 2, 50
#: Terms of queries that are answered in one pass over the documents.
BLOCK_TERMS = 200_000
#: Terms of a query among which shared sets are looked for.
PART_TERMS = 64
CHUNK_DOCUMENTS = 1024
SLICE_BYTES = 1 << 22

_IN_TERM = np.ones(256, dtype=bool)
_IN_TERM[[b for b in range(128) if not chr(b).isalnum()]] = False
_NO_ID = np.iinfo(np.int64).max


class SharedSums:
    """Sums over many term sets with common parts added once.

    Values 0 to ``n_terms - 1`` are terms.  Step ``i`` makes value ``n_terms + i``
    from two earlier ones; ``rest`` has the values that make up each set.
    """

    def __init__(self, sets: list[list[int]], n_terms: int) -> None:
        self.n_terms, self.steps = n_terms, []
        uses = Counter(term for terms in sets for term in terms)
        parts, owner = [], []
        for number, terms in enumerate(sets):
            terms = sorted(terms, key=lambda term: (-uses[term], term))
            for i in range(0, len(terms), PART_TERMS):
                parts.append(set(terms[i: i + PART_TERMS]))
                owner.append(number)
        self._share(parts)
        self.rest: list[list[int]] = [[] for _ in sets]
        for number, part in zip(owner, parts):
            self.rest[number] += sorted(part)

    def _share(self, parts: list[set[int]]) -> None:
        """Replace the pair of values that most parts hold by its sum, until no two parts share any."""
        pairs, holders = Counter(), defaultdict(set)
        for number, part in enumerate(parts):
            pairs.update(combinations(sorted(part), 2))
            for value in part:
                holders[value].add(number)
        queue = [(-n, pair) for pair, n in pairs.items() if n > 1]
        heapify(queue)
        while queue:
            n, pair = heappop(queue)
            if -n != pairs[pair]:
                if pairs[pair] > 1:
                    heappush(queue, (-pairs[pair], pair))
                continue
            new = self.n_terms + len(self.steps)
            self.steps.append(pair)
            grown = Counter()
            for number in sorted(holders[pair[0]] & holders[pair[1]]):
                part = parts[number]
                part -= set(pair)
                for value in pair:
                    holders[value].discard(number)
                    pairs.subtract((min(value, other), max(value, other)) for other in part)
                grown.update((other, new) for other in part)
                part.add(new)
                holders[new].add(number)
            pairs[pair] = 0
            pairs.update(grown)
            for more, n in grown.items():
                if n > 1:
                    heappush(queue, (-n, more))

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Sums for each set (rows) and document (columns); ``terms`` has a row for each term."""
        values = np.concatenate([terms, np.empty((len(self.steps), terms.shape[1]), terms.dtype)])
        for i, (a, b) in enumerate(self.steps, self.n_terms):
            np.add(values[a], values[b], out=values[i])
        return np.stack([values[rest].sum(axis=0) for rest in self.rest])


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """Items and their distinct terms, in groups of a bounded number of terms."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = (items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
             .groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    block, size = [], 0
    for item in terms.orderBy("item_id").toLocalIterator():
        if block and size + len(item["terms"]) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((item["item_id"], item["terms"]))
        size += len(item["terms"])
    if block:
        yield block


def _term_counts(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """doc_id, n (terms) and the numbers and counts of those of ``vocabulary``, for documents with any term."""
    known = documents.sparkSession.sparkContext.broadcast([term.encode() for term in vocabulary])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(known.value, pa.large_binary())
        for batch in batches:
            for row, data, bounds in byte_slices(batch.column(1), SLICE_BYTES):
                data = LOWER[data]
                starts, ends, first = word_bounds(data, bounds, _IN_TERM)
                codes, words = distinct_words(data, starts, ends)
                term = pc.fill_null(pc.index_in(words, terms), -1).to_numpy().astype(np.int64)[codes]
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                found, counts = np.unique((text * len(terms) + term)[term >= 0], return_counts=True)
                offsets = np.searchsorted(found, np.arange(len(bounds)) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array((found % max(1, len(terms))).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts.astype(np.int32)))],
                    ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _rank_block(documents: DataFrame, items: list[tuple[object, list[str]]], kind: str, top: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary = sorted({term for _, terms in items for term in terms})
    number = {term: i for i, term in enumerate(vocabulary)}
    counted = _term_counts(documents, vocabulary).checkpoint()
    n_documents, all_terms = counted.agg(F.count("*"), F.sum("n")).first()
    # one row for each term of the block
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    plan = spark.sparkContext.broadcast(
        (weights, SharedSums([[number[term] for term in terms] for _, terms in items], len(vocabulary)),
         [item for item, _ in items]))

    def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``top`` best of each item, in order."""
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < top
        return item[kept], doc[kept], score[kept]

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sums, names = plan.value
        found = (np.zeros(0, np.int64),) * 3
        least = np.ones(len(names), np.int64)
        for chunk in (batch.slice(i, CHUNK_DOCUMENTS) for batch in batches for i in range(0, len(batch), CHUNK_DOCUMENTS)):
            doc = pc.fill_null(chunk.column(0), _NO_ID).to_numpy()
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * chunk.column(1).to_numpy() * n_documents // all_terms
            column = np.repeat(np.arange(len(doc)), chunk.column(2).value_lengths().to_numpy())
            term, n = (chunk.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            values = np.zeros((len(weights), len(doc)), np.int64)
            values[term, column] = weights[term] * (
                1_000_000_000 * n // (1000 * n + 10 * SATURATION * length[column]))
            scores = sums.of(values)
            item, column = np.nonzero(scores >= least[:, None])
            found = best(*map(np.concatenate, zip(found, (item, doc[column], scores[item, column]))))
            # a document must reach the last place of a full list
            last = np.searchsorted(found[0], np.arange(len(names)), "right") - 1
            full = np.bincount(found[0], minlength=len(names)) == top
            least[full] = found[2][last[full]]
        item, doc, score = found
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in item.tolist()]), pa.array(doc, mask=doc == _NO_ID), pa.array(score)],
            ["item_id", "doc_id", "score"])

    return counted.mapInArrow(rank, f"item_id {kind}, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item, best first: item_id, rank (from 1), doc_id, score.

    ``documents`` has doc_id and text, ``items`` item_id and text.  A document
    scores for each different term of the item: rare terms and frequent
    occurrences count more, and long documents less.  All numbers are whole,
    so results don't depend on the order of addition.  Equal scores rank by
    doc_id, documents without one last.

    NULL and empty texts hold no terms, neither match nor count as documents,
    and as items find nothing.  Rows that share an item_id, or have none, are one item; repeated
    documents are ranked one by one.
    """
    checkpoint_dir(documents.sparkSession)
    kind = items.schema["item_id"].dataType.simpleString()
    found = documents.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in _blocks(items):
        found = found.unionByName(_rank_block(documents, block, kind, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
