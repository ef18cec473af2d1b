"""Greedy word pieces of whole texts by a linear longest-match automaton.

The vocabulary is a byte trie.  Every node also knows which pieces are complete
once no longer match is possible (its popped pieces) and the node that stands
for the bytes left over (its failure link), so a word is split in one pass
without going back.  All words of a batch take their next byte together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basalt.llm.text import byte_slices, distinct_words, first_of_each, word_bounds

DEAD = -1
#: So few words are finished one by one, since one can be as long as a text.
FEW_WORDS = 4
#: Bytes scanned together: many enough for most words to be repetitions.
SLICE_BYTES = 1 << 22


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Pieces and their ids from a rank file: base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def with_every_byte(vocabulary: dict[bytes, int]) -> dict[bytes, int]:
    """The vocabulary with a piece for every single byte, so that it can spell any text.

    Bytes that have none get the next free ids in order.
    """
    missing = [piece for piece in (bytes([b]) for b in range(256)) if piece not in vocabulary]
    return vocabulary | {piece: i for i, piece in enumerate(missing, max(vocabulary.values(), default=-1) + 1)}


class PieceMatcher:
    """Splits words into the longest vocabulary pieces, from left to right.

    A word is read behind ``marker``, as vocabularies store pieces that begin a
    word.  A word with a byte sequence no piece covers is one unknown piece.
    """

    def __init__(self, vocabulary: dict[bytes, int], marker: bytes = b" ", unknown: int = 0) -> None:
        children, piece = [{}], [DEAD]
        for text, number in vocabulary.items():
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(DEAD)
                node = children[node][byte]
            if node:
                piece[node] = number
        self._link(children, piece)
        self.marker, self.unknown = np.frombuffer(marker, np.uint8), unknown

    def _link(self, children: list[dict[int, int]], piece: list[int]) -> None:
        size = len(children)
        fail, popped = np.full(size, DEAD, np.int32), [()] * size
        lone_byte, lone_child = np.full(size, -1, np.int16), np.zeros(size, np.int32)
        row, rows = np.zeros(size, np.int32), [np.zeros(256, np.int32)]
        queue = [0]
        for node in queue:
            for byte, child in children[node].items():
                queue.append(child)
                if piece[child] != DEAD:
                    fail[child], popped[child] = 0, (piece[child],)
                    continue
                back, done = fail[node], popped[node]
                while back != DEAD and byte not in children[back]:
                    done, back = done + popped[back], fail[back]
                if back != DEAD:
                    fail[child], popped[child] = children[back][byte], done
            if len(children[node]) == 1:
                (lone_byte[node], lone_child[node]), = children[node].items()
            elif children[node]:
                row[node] = len(rows)
                rows.append(np.zeros(256, np.int32))
                rows[-1][list(children[node])] = list(children[node].values())
        self.fail, self.row, self.rows = fail, row, np.stack(rows)
        self.lone_byte, self.lone_child = lone_byte, lone_child
        self.n_popped = np.array([len(x) for x in popped], np.int32)
        self.first_popped = np.cumsum(self.n_popped) - self.n_popped
        self.popped = np.array([number for x in popped for number in x], np.int32)

    def _next(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The child for each byte; 0 where there is none."""
        found = np.where(self.lone_byte[nodes] == data, self.lone_child[nodes], 0)
        many = np.flatnonzero(self.row[nodes])
        found[many] = self.rows[self.row[nodes[many]], data[many]]
        return found

    def _finish(self, node: int, rest: bytes) -> list[int]:
        """Nodes popped while one word reads its ``rest``, and the node it ends at."""
        popped = []
        for byte in rest:
            while node != DEAD:
                row = self.row[node]
                child = self.rows[row, byte] if row else self.lone_child[node] * (self.lone_byte[node] == byte)
                if child:
                    node = int(child)
                    break
                popped.append(node)
                node = int(self.fail[node])
            else:
                break
        return [*popped, node]

    def _run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Pieces per word, whether it is unknown, and every pop as (words, nodes) in order."""
        order = np.argsort(starts - ends, kind="stable").astype(np.int32)  # longest first
        at, lengths = starts[order], (ends - starts)[order]
        nodes, pops = np.zeros(len(order), np.int32), []

        def pop(which: np.ndarray) -> None:
            pops.append((order[which], nodes[which]))
            nodes[which] = self.fail[nodes[which]]

        def step(active: int, byte: np.ndarray) -> None:
            waiting = np.flatnonzero(nodes[:active] != DEAD)
            while len(waiting):
                now = nodes[waiting]
                child = self._next(now, byte[waiting])
                nodes[waiting[child > 0]] = child[child > 0]
                waiting = waiting[child == 0]
                pop(waiting)
                waiting = waiting[nodes[waiting] != DEAD]

        for byte in self.marker:
            step(len(order), np.full(len(order), byte, np.uint8))
        active, i = len(order), 0
        while (active := int(np.searchsorted(-lengths[:active], -i, "left"))) > FEW_WORDS:
            step(active, data[at[:active] + i])
            i += 1
        for word in range(active):
            popped = self._finish(int(nodes[word]), data[at[word] + i: at[word] + lengths[word]].tobytes())
            nodes[word] = popped.pop()
            pops += [(order[word: word + 1], np.array([node])) for node in popped]
        while len(rest := np.flatnonzero(nodes > 0)):
            pop(rest)
        counts = np.zeros(len(order), np.int64)
        for words, last in pops:
            counts[words] += self.n_popped[last]
        lost = np.zeros(len(order), dtype=bool)
        lost[order[nodes == DEAD]] = True
        counts[lost] = 1
        return counts, lost, pops

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each word ``data[starts[i]:ends[i]]``."""
        first, same = first_of_each(distinct_words(data, starts, ends)[0])
        return self._run(data, starts[first], ends[first])[0][same]

    def split(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in order, and the number of pieces of each word."""
        first, same = first_of_each(distinct_words(data, starts, ends)[0])
        counts, lost, pops = self._run(data, starts[first], ends[first])
        cursor = np.cumsum(counts) - counts
        ids = np.full(int(counts.sum()), self.unknown, np.int32)
        for words, nodes in pops:
            known = ~lost[words] & (self.n_popped[nodes] > 0)
            words, nodes = words[known], nodes[known]
            for i in range(int(self.n_popped[nodes].max(initial=0))):
                more = self.n_popped[nodes] > i
                ids[cursor[words[more]] + i] = self.popped[self.first_popped[nodes[more]] + i]
            cursor[words] += self.n_popped[nodes]
        begin, sizes = (np.cumsum(counts) - counts)[same], counts[same]
        shift = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        return ids[np.arange(len(shift)) + shift], sizes


def count_pieces(spark: SparkSession, documents: DataFrame, vocabulary: dict[bytes, int],
                 marker: bytes = b" ", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and word pieces of every whole text: key, n_words, n_tokens.

    Words are runs of bytes other than white space.  NULL and empty texts have
    no words.  Repeated rows give repeated results; other columns are not read.
    The automaton is broadcast: its size follows the vocabulary, not the table.
    """
    shared = spark.sparkContext.broadcast(PieceMatcher(vocabulary, marker))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, bounds in byte_slices(batch.column(1), SLICE_BYTES):
                starts, ends, first = word_bounds(data, bounds)
                total = np.concatenate([[0], np.cumsum(shared.value.count(data, starts, ends))])
                words.append(np.diff(first))
                tokens.append(np.diff(total[first]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(words)), pa.array(np.concatenate(tokens))],
                ["key", "n_words", "n_tokens"])

    kind = documents.schema[key].dataType.simpleString()
    counted = documents.select(key, text).mapInArrow(scan, f"key {kind}, n_words long, n_tokens long")
    return counted.withColumnRenamed("key", key)
