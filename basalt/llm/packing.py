"""Pack token sequences of one capacity with whole documents.

Only the histogram of lengths decides how sequences are filled, so the packing
problem has the same size for any corpus.  A configuration is a set of lengths
that fit one sequence together.  The linear program that covers all lengths by
as few configurations as possible is solved by multiplicative weights: lengths
covered so far lose weight, and a knapsack over the capacity finds the next
configuration of the greatest weight.  Its solution is rounded down; exact
lengths and everything left over go where they fit best.  Documents then look
up their place by their length and their number among those of equal length.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from basalt.llm.text import byte_slices, distinct_words, word_bounds
from basalt.operators.rowid import sequential_ids
from basalt.session import checkpoint_dir

CAPACITY = 4096
#: Size classes of the linear program.
CLASSES = 256
#: Largest share of a class that one step of the weights covers.
STEP = 0.1
SLICE_BYTES = 1 << 22
#: Words whose token ids a worker remembers.
KNOWN_WORDS = 1 << 20
_RANK_BITS = 44
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class WordTokens:
    """Token ids of texts, put together from those of their words.

    For tokenizers that never join text across white space: each distinct word
    is encoded once and remembered.  Where the tokenizer separates a sign from
    the letter in front of it, a word ends there too, so that "tea" and "tea,"
    share their letters.  Each text is followed by the token ``end``.
    """

    def __init__(self, definition: str, end: int) -> None:
        # tasks already fill all cores; threads of their own would only compete for them
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._end = end
        self._apart = np.zeros(256, dtype=bool)
        for sign in string.punctuation:
            found = self._tokenizer.encode(f"a{sign}a", add_special_tokens=False)
            self._apart[ord(sign)] = found.char_to_word(1) not in (None, found.char_to_word(0))
        self._forget()

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ids = _id_bytes([[self._end]])

    def _known(self, words: list[bytes]) -> np.ndarray:
        if len(self._places) > KNOWN_WORDS:
            self._forget()
        new = [word for word in words if word not in self._places]
        if new:
            found = self._tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
            self._places.update(zip(new, range(len(self._ids), len(self._ids) + len(new))))
            self._ids = pa.concat_arrays([self._ids, _id_bytes([x.ids for x in found])])
        return np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[bounds[i]:bounds[i + 1]]`` with their ends, and where each text begins."""
        starts, ends, first = word_bounds(data, bounds)
        cuts = np.flatnonzero(_LETTER[data[:-1]] & self._apart[data[1:]]) + 1
        cuts = cuts[~np.isin(cuts, bounds)]
        if len(cuts):
            after = np.searchsorted(starts, cuts)
            starts, ends = np.insert(starts, after, cuts), np.insert(ends, after - 1, cuts)
            first = np.searchsorted(starts, bounds)
        codes, words = distinct_words(data, starts, ends)
        places = self._known(words.to_numpy(zero_copy_only=False).tolist())[codes]
        _, offsets, ids = self._ids.take(pa.array(np.insert(places, first[1:], 0))).buffers()
        begins = np.frombuffer(offsets, np.int64)[first + np.arange(len(first))] // 4
        return np.frombuffer(ids, "<u4", begins[-1]), begins


def _id_bytes(found: list[list[int]]) -> pa.Array:
    """Lists of ids as little-endian 32-bit numbers."""
    offsets = np.zeros(len(found) + 1, np.int64)
    np.cumsum([4 * len(ids) for ids in found], out=offsets[1:])
    ids = np.fromiter(chain.from_iterable(found), "<u4", offsets[-1] // 4)
    return pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def _word_tokens(definition: str, end: int) -> WordTokens:
    return WordTokens(definition, end)


def token_pieces(spark: SparkSession, documents: DataFrame, tokenizer: str, *, capacity: int = CAPACITY,
                 end: int = 1, with_ids: bool = False) -> DataFrame:
    """Token ids of every text and ``end``, cut into pieces where they are longer than ``capacity``.

    ``tokenizer`` is the file of a tokenizer that splits at white space.
    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, if
    asked for, ids.  NULL and empty texts hold the end token alone; repeated
    rows and rows without doc_id are kept as they are.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition.value, end)
        for batch in batches:
            for row, data, bounds in byte_slices(batch.column(1), SLICE_BYTES):
                ids, begins = tokens.encode(data, bounds)
                lengths = np.diff(begins)
                pieces = -(-lengths // capacity)
                text = np.repeat(np.arange(len(lengths)), pieces)
                number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(capacity, lengths[text] - start)
                places = begins[text] + start
                raw = memoryview(ids).cast("B")
                checks = [zlib.crc32(raw[4 * a: 4 * (a + n)]) for a, n in zip(places.tolist(), length.tolist())]
                columns = [batch.column(0).take(pa.array(row + text)), pa.array(number.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array(checks, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    # pieces lie end to end, so their ids are one array with offsets
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(places, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int64))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids)


def _fullest(weights: np.ndarray) -> list[int]:
    """The classes of the configuration of greatest weight; class ``k`` takes ``k`` of all units."""
    units = len(weights) - 1
    best, taken = np.zeros(units + 1), np.zeros(units + 1, np.int64)
    for room in range(1, units + 1):
        worth = weights[1: room + 1] + best[room - 1:: -1]
        taken[room] = 1 + int(worth.argmax())
        best[room] = worth[taken[room] - 1]
    found, room = [], units
    while room:
        k = int(taken[room])
        room -= k
        if weights[k] > 0:
            found.append(k)
    return found


def cover_classes(demand: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use which configuration to cover all classes, in fractions.

    ``demand[k]`` counts the items of class ``k``.  Weights begin at the class
    sizes and fall with the share of the class that is covered.
    """
    covered = np.where(demand > 0, 0.0, 1.0)
    sizes, uses = np.arange(len(demand), dtype=float), Counter()
    while covered.min() < 1:
        chosen = _fullest(np.where(covered < 1, sizes * np.exp(-covered), 0.0))
        classes, times = np.unique(chosen, return_counts=True)
        share = np.minimum(STEP, 1 - covered[classes])
        use = float((demand[classes] * share / times).min())
        covered[classes] += use * times / demand[classes]
        covered[covered > 1 - 1e-9] = 1
        uses[tuple(sorted(chosen, reverse=True))] += use
    return dict(uses)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many sequences are filled like that.

    ``counts`` has the number of pieces of each length.  All pieces are placed.
    """
    unit = -(-capacity // CLASSES)
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    classes = -(-np.arange(capacity + 1) // unit)
    demand = np.bincount(classes, left, minlength=-(-capacity // unit) + 1)
    plan = []

    def fill(wanted: tuple[int, ...], times: int) -> int:
        """Fill up to ``times`` equal sequences, beginning with the wanted classes; the number filled."""
        chosen, free, room = Counter(), left.copy(), capacity

        def take(low: int, high: int) -> bool:
            nonlocal room
            found = np.flatnonzero(free[low: high + 1])
            if len(found):
                size = low + int(found[-1])
                chosen[size] += 1
                free[size] -= 1
                room -= size
            return len(found) > 0

        for k in wanted[:-1]:
            if not take((k - 1) * unit + 1, min(k * unit, room)):
                return 0
        while room and take(1, room):
            pass
        times = min(times, *(int(left[size]) // n for size, n in chosen.items()))
        for size, n in chosen.items():
            left[size] -= n * times
        plan.append((sorted(chosen.elements(), reverse=True), times))
        return times

    for wanted, uses in sorted(cover_classes(demand).items(), reverse=True):
        uses = int(uses)
        while uses and (filled := fill(wanted, uses)):
            uses -= filled
    while left.any():
        fill((), int(left.sum()))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each length and each run of its pieces: first rank, pieces a sequence, first sequence and offset."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length, n in Counter(lengths).items():
            rows.append(((length << _RANK_BITS) + used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["key", "n", "sequence", "offset"], dtype=np.int64).sort_values("key")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, so that few sequences of ``capacity`` tokens hold them all.

    ``pieces`` has doc_id, piece and length from 1 to ``capacity``; all other
    columns stay.  Pieces of a sequence lie end to end from offset 0.  What the
    Spark driver holds follows the number of different lengths, not the pieces.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    # at most one row for each length
    counts = dict(pieces.groupBy("length").count().collect())
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))
    firsts = dict(zip(sorted(counts), np.cumsum([0] + [counts[n] for n in sorted(counts)]).tolist()))
    numbered = sequential_ids(pieces, ["length", "doc_id", "piece"], "_number", start=0)

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = places.value
        rank = number.to_numpy() - length.map(firsts).to_numpy()
        run = runs.iloc[np.searchsorted(runs["key"], (length.to_numpy() << _RANK_BITS) + rank, "right") - 1]
        beyond = rank - (run["key"].to_numpy() & ((1 << _RANK_BITS) - 1))
        n = run["n"].to_numpy()
        return pd.DataFrame({"sequence_id": run["sequence"].to_numpy() + beyond // n,
                             "offset": run["offset"].to_numpy() + beyond % n * length.to_numpy()})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (numbered.withColumn("_place", placed("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def filled_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
