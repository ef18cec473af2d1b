"""Toxicity by a weighted grammar of clauses.

Words fall into classes: insults, threats, people addressed, negations and
speech reported.  A small transducer for each class reads a clause and passes
on what the next ones need: those for insults and threats turn their words into
attacks, and those for negations and reported speech listen only until an
attack.  Composed into one machine, they mark each clause, for instance as "an
insult, addressed, not negated".  Insulting words and word beginnings, and the
weights of marks by how often a text has them, are learned from labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from basalt.llm.text import Digests, byte_slices, word_bounds
from basalt.session import checkpoint_dir

INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 4, 8, 16
#: What the machines for insults and threats pass on in place of their words.
ATTACK = 32
# English, German, French and Spanish words of each class; insults are learned.
# Threats are the beginnings that their forms share.
THREATS = ("kill hurt destroy beat shoot strangl töte getöt umbring umgebracht schlag schläg zerstör erschieß tuer tuera "
           "frapp détrui matar matará golpe destru dispar").split()
TARGETS = ("you your yours yourself yourselves he she they him her them himself herself themselves du dich dir dein deine "
           "deiner ihr euch er sie ihn ihm ihnen tu te toi ton ta tes vous votre vos il elle ils elles lui leur eux "
           "tú ti usted ustedes vosotros él ella ellos ellas le les").split()
NEGATIONS = ("not no never nobody none neither nor isn aren wasn weren don doesn didn cannot without nicht kein keine keiner "
             "keinen nie niemals niemand ohne ne pas jamais aucun aucune personne sans nunca jamás nadie ningún ninguna sin").split()
REPORTS = ("say says said write writes wrote written quote quotes quoted tell tells told call calls called sagt sagte gesagt "
           "schreibt schrieb nennt nannte dit disait écrit appelle appelé dice dijo escribe escribió llama llamó").split()

#: Lengths of learned word beginnings; shorter words are learned as a whole.
STEM_BYTES = (4, 5, 6, 7, 8)
#: Times that a text has a mark, beyond which more make no difference.
MOST_TIMES = 4
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[[ord(c) for c in ".!?;:\n"]] = True


class Transducer(NamedTuple):
    """Reads word classes in states 0, 1 and 2 and passes each on, as it is or changed.

    ``moves`` gives the next state and the class passed on for some states and
    classes; all others change nothing.  Ending in state 1 gives the clause ``mark``.
    """
    mark: int
    moves: dict[tuple[int, int], tuple[int, int]]


def _attacks(word: int) -> Transducer:
    return Transducer(word, {(0, word): (1, ATTACK), (1, word): (1, ATTACK)})


def _before_attack(word: int) -> Transducer:
    return Transducer(word, {(0, word): (1, word), (0, ATTACK): (2, ATTACK)})


GRAMMAR = (_attacks(INSULT), _attacks(THREAT), Transducer(TARGET, {(0, TARGET): (1, TARGET)}),
           _before_attack(NEGATION), _before_attack(REPORT))


def compose(machines: tuple[Transducer, ...]) -> tuple[np.ndarray, list[int]]:
    """One machine in place of a chain of them: next_state[state, word class], and the marks of each state."""
    states = [(0,) * len(machines)]
    table = []
    for state in states:
        row = [0] * ATTACK
        for word in (INSULT, THREAT, TARGET, NEGATION, REPORT):
            reached, passed = [], word
            for machine, now in zip(machines, state):
                after, passed = machine.moves.get((now, passed), (now, passed))
                reached.append(after)
            if tuple(reached) not in states:
                states.append(tuple(reached))
            row[word] = states.index(tuple(reached))
        table.append(row)
    return np.array(table), [sum(m.mark for m, now in zip(machines, state) if now == 1) for state in states]


NEXT_STATE, MARKS = compose(GRAMMAR)


def plain_text(text: str) -> Column:
    """The text in lower case, with a space for all signs beyond ASCII that are no letters."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\x00-\x7F]+", " ")


def _digests(words: Iterable[str]) -> np.ndarray:
    texts = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, texts)])
    return Digests(np.frombuffer(b"".join(texts), np.uint8)).of(ends[:-1], ends[1:])


class ClauseReader:
    """Reads texts prepared by ``plain_text`` and gives the marks of their attacking clauses.

    A mark that a text has several times is given once, with 64 added for each
    further time.
    """

    def __init__(self, stems: list[str]) -> None:
        def by_size(words: list[str]) -> dict[int, np.ndarray]:
            return {n: np.sort(_digests(w for w in words if len(w.encode()) == n)) for n in STEM_BYTES}

        self.stems = {THREAT: by_size(THREATS), INSULT: by_size(stems)}
        short = [w for w in stems if len(w.encode()) < STEM_BYTES[0]]
        words = [(w, c) for c, group in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (INSULT, short))
                 for w in group]
        digests = _digests(w for w, _ in words)
        order = np.argsort(digests, kind="stable")
        self.words, self.classes = digests[order], np.array([c for _, c in words], np.int8)[order]

    def states(self, texts: pa.Array) -> Iterator[list[int]]:
        for _, data, bounds in byte_slices(texts):
            starts, ends, first = word_bounds(data, bounds, _LETTER)
            found = [Counter() for _ in bounds[1:]]
            if len(starts):
                self._read(data, starts, ends, first, found)
            yield from (sorted(mark + 64 * (min(n, MOST_TIMES) - 1) for mark, n in marks.items()) for marks in found)

    def _read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
              found: list[Counter[int]]) -> None:
        digests = Digests(data)
        whole = digests.of(starts, ends)
        place = np.minimum(np.searchsorted(self.words, whole), len(self.words) - 1)
        classes = np.where(self.words[place] == whole, self.classes[place], 0)
        for n in STEM_BYTES:
            long = np.flatnonzero(ends - starts >= n)
            begun = digests.of(starts[long], starts[long] + n)
            for word, stems in self.stems.items():
                if len(stems[n]):
                    place = np.minimum(np.searchsorted(stems[n], begun), len(stems[n]) - 1)
                    classes[long[stems[n][place] == begun]] = word
        owner = np.searchsorted(first, np.arange(len(starts)), "right") - 1
        clause = np.cumsum(_CLAUSE_END[data])[starts] + owner * (len(data) + 1)
        attacking = np.unique(clause[(classes == INSULT) | (classes == THREAT)])
        words = np.flatnonzero(np.isin(clause, attacking) & (classes > 0))
        state, last = 0, None
        for doc, where, word in zip(owner[words].tolist(), clause[words].tolist(), classes[words].tolist()):
            if last is not None and where != last[1]:
                found[last[0]][MARKS[state]] += 1
                state = 0
            state, last = int(NEXT_STATE[state, word]), (doc, where)
        if last is not None:
            found[last[0]][MARKS[state]] += 1


@dataclass
class ToxicityModel:
    stems: list[str]
    #: Log odds of a text without attacking clauses, before any clause, and added by each mark.
    clean: float
    prior: float
    weights: dict[int, float]

    def score(self, states: list[int]) -> float:
        odds = self.prior + sum(self.weights.get(s, 0.0) for s in states) if states else self.clean
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _log_odds(toxic: float, clean: float, all_toxic: float, all_clean: float) -> float:
    return float(np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000,
                 most_stems: int = 2000, contrast: float = 50) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and toxic (1 or 0); rows with a NULL are left out.
    A word of up to three bytes, or the beginning of a longer one, is insulting
    if it occurs in at least 2 % of toxic texts (and in five), and ``contrast``
    times more often than in others; the ``most_stems`` most frequent are kept.
    Without toxic labels nothing is insulting and all scores are low.
    """
    checkpoint_dir(documents.sparkSession)
    drawn = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).na.drop()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").checkpoint()
    total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    all_toxic, all_clean = int(total[0]), int(total[1] - total[0])

    words = (sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    begun = F.array_distinct(F.array("word", *[F.substring("word", 1, n) for n in STEM_BYTES]))
    stems = words.select("toxic", "all", F.explode(begun).alias("stem"))
    rate = (F.col("toxic") / max(all_toxic, 1)) / ((F.col("all") - F.col("toxic") + 1) / max(all_clean, 1))
    found = (stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
             .where(F.octet_length("stem").between(1, STEM_BYTES[-1]) & (F.col("toxic") >= max(5, 0.02 * all_toxic)) & (rate >= contrast))
             .orderBy(F.desc("toxic"), "stem").limit(most_stems).collect())
    chosen: list[str] = []
    for stem in sorted((row["stem"] for row in found), key=len):
        if not any(stem.startswith(short) for short in chosen if len(short.encode()) >= STEM_BYTES[0]):
            chosen.append(stem)

    seen = (_states(sample, chosen, "toxic").groupBy("toxic", "states").count().collect())
    counts: dict[int, list[int]] = {}
    none = [0, 0]
    for row in seen:
        for state in row["states"]:
            counts.setdefault(state, [0, 0])[row["toxic"]] += row["count"]
        if not row["states"]:
            none[row["toxic"]] += row["count"]
    return ToxicityModel(
        chosen, float(np.log(none[1] + 0.5) - np.log(none[0] + 0.5)),
        float(np.log(all_toxic + 0.5) - np.log(all_clean + 0.5)),
        {s: _log_odds(toxic, clean, all_toxic, all_clean) for s, (clean, toxic) in counts.items()})


def _states(documents: DataFrame, stems: list[str], key: str) -> DataFrame:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(stems)
        for batch in batches:
            states = pa.array(list(reader.states(batch.column(1))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), states], ["key", "states"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, plain_text("text")).mapInArrow(read, f"key {kind}, states array<int>").withColumnRenamed("key", key)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; NULL and empty texts score as texts without attacks.

    Only the text is read.  Repeated rows give repeated results.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(model.stems)
        for batch in batches:
            scores = [model.score(states) for states in reader.states(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", plain_text("text")).mapInArrow(score, "doc_id long, score double")
