"""Phrases whose words stand together more often than chance, from a graph of word sequences.

The longest word sequences of a corpus are edges of a weighted de Bruijn graph:
each leads from the words it begins with to those it ends with.  One edge
starts at every word, so a shorter phrase occurs as often as the flow through
its node: the weights of all edges that begin with it, among them the short
ones where a piece of text ends.  An edge also ends where the next pair of
words is too rare for any phrase that is looked for; that loses no phrase and
keeps rare sequences, which are most of a corpus, out of the shuffle.

A phrase all of whose occurrences go on to the same neighbour lies on an
unbranched path and is given as the longer phrase at the end of that path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from basalt.llm.text import LOWER, byte_slices, distinct_words, mix, word_bounds
from basalt.session import checkpoint_dir

MOST_WORDS = 5
MIN_COUNT = 100
#: Bits for each frequent pair in the filter of pairs, and the most bits it may have.
PAIR_BITS, MOST_BITS = 16, 1 << 27
SLICE_BYTES = 1 << 23

_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[9, 32]] = False


class _Words:
    """The words of some texts: their codes, and for each but the last a digest of it and the next one.

    ``joined`` tells whether the next word belongs to the same piece of text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> None:
        data = LOWER[data]
        starts, ends, first = word_bounds(data, bounds, _IN_WORD)
        self.codes, self.distinct = distinct_words(data, starts, ends)
        self.group = np.repeat(group, np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data], dtype=np.int64)])
        self.joined = breaks[starts[1:]] == breaks[ends[:-1]]
        inner = first[1:-1]
        self.joined[inner[(inner > 0) & (inner < len(starts))] - 1] = False
        names = np.array(self.distinct.to_pylist() or [b""], dtype=object)
        digests = pd.util.hash_array(names, categorize=False)[self.codes]
        self.pairs = mix(mix(digests[:-1] + self.group[:-1]) + digests[1:])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    """Words of columns lang and text, grouped by a digest of the language, and the languages by row."""
    for batch in batches:
        langs = pc.fill_null(batch.column(0), "und")
        digests = pd.util.hash_array(langs.to_numpy(zero_copy_only=False), categorize=True)
        for row, data, bounds in byte_slices(batch.column(1), SLICE_BYTES):
            yield _Words(data, bounds, digests[row: row + len(bounds) - 1]), langs.slice(row, len(bounds) - 1)


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in _read(batches):
        place, pairs = pd.factorize(words.pairs[words.joined])
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(np.bincount(place))], ["pair", "n"])


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A filter of bits in which all pairs of words are marked that occur often enough.

    Its size follows the number of such pairs up to a fixed limit; beyond that
    more rare pairs pass, which costs time and changes no result.
    """
    pairs = (texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count).select("pair").checkpoint())
    size = min(MOST_BITS, 1 << max(16, (PAIR_BITS * pairs.count()).bit_length()))
    bit = F.col("pair").bitwiseAND(F.lit(size - 1))
    marks = pairs.groupBy(F.shiftright(bit, 6).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST((pair & {size - 1}) % 64 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[marks["place"].to_numpy()] = marks["bits"].to_numpy()
    return bits.view(np.uint64)


def _edges(texts: DataFrame, most_words: int, frequent: Broadcast) -> DataFrame:
    """The longest sequence that starts at each word, counted: lang, phrase, n."""

    def emit(words: _Words, langs: np.ndarray, at: np.ndarray, place: np.ndarray, size: int) -> pa.RecordBatch:
        first = np.zeros(int(place.max(initial=-1)) + 1, np.int64)
        first[place[::-1]] = at[::-1]
        parts = [words.distinct.take(pa.array(words.codes[first + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
        return pa.RecordBatch.from_arrays(
            [pa.array(langs[words.group[first]], pa.string()), phrase.cast(pa.large_string()).cast(pa.string()),
             pa.array(np.bincount(place))], ["lang", "phrase", "n"])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, by_row in _read(batches):
            if not len(words.codes):
                continue
            bit = words.pairs & np.uint64(64 * len(frequent.value) - 1)
            known = frequent.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
            goes_on = np.append(words.joined & (known == 1), False)
            # languages of the slice in place of their digests
            digests = pd.util.hash_array(by_row.to_numpy(zero_copy_only=False), categorize=True)
            _, row = np.unique(digests, return_index=True)
            words.group = np.searchsorted(digests[row], words.group)
            langs = np.array(by_row.take(pa.array(row)).to_pylist(), dtype=object)
            at = np.arange(len(words.codes))
            node = words.group * len(words.distinct) + words.codes
            for size in range(1, most_words + 1):
                more = goes_on[at + size - 1] if size < most_words else np.zeros(len(at), dtype=bool)
                if not more.all():
                    yield emit(words, langs, at[~more], pd.factorize(node[~more])[0], size)
                at = at[more]
                if not len(at):
                    break
                node = pd.factorize(node[more])[0] * len(words.distinct) + words.codes[at + size]

    return (texts.mapInArrow(scan, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(documents: DataFrame, *, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often all phrases of up to ``most_words`` words occur, from ``min_count`` on: lang, phrase, size, f.

    The empty phrase of a language, of size 0, has the number of all its words.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    texts = documents.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    frequent = spark.sparkContext.broadcast(_frequent_pairs(texts, min_count))
    words = F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1
    size = F.explode(F.sequence(F.lit(0), words)).alias("size")
    flow = _edges(texts, most_words, frequent).select("lang", "phrase", "n", size)
    return (flow.groupBy("lang", "size", F.expr("substring_index(phrase, ' ', size)").alias("phrase"))
            .agg(F.sum("n").alias("f")).where((F.col("f") >= min_count) | (F.col("size") == 0)).checkpoint())


def collocations(documents: DataFrame, *, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT,
                 top: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """The phrases of each language whose parts attract each other most.

    ``documents`` has lang and text.  Texts are cut into pieces at ``.,;:!?``
    and line ends, and those into words at spaces and tabs; A-Z count as a-z.
    A phrase has 2 to ``most_words`` words and occurs ``min_count`` times
    within pieces, overlaps included.  Its score is 1000 times the ratio of its
    count to the one expected if its two parts were independent, for the cut
    that gives the lowest.  Phrases that stand inside a longer one in
    ``absorb_percent`` of their occurrences are left out.

    Returns lang, rank, phrase, a (its count), l and r (counts of the parts), n
    (words of the language) and score.  Rows without a language count as
    ``und``, NULL and empty texts have no words, and repeated rows count each.
    """
    counts = phrase_counts(documents, most_words=most_words, min_count=min_count)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    # joined first, so that the phrases of a frequent language are spread again before they are ranked
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a")).join(totals, "lang")
    # a phrase inside a longer one is also inside one that has a single word more
    head = F.expr("substring_index(phrase, ' ', size - 1)")
    tail = F.expr("substring_index(phrase, ' ', 1 - size)")
    longer = (found.where("size > 2").select("lang", "a", F.explode(F.array(head, tail)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    ends = (found.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorb_percent, F.lit(True))).drop("longer"))
    cuts = (ends.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - size)")))
    parts = counts.select("lang", "phrase", "f")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("""(CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)) * 1000BD)
                                             div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))""")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
