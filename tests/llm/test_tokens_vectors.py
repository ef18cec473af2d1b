"""Word pieces, token shards, URL rules, toxicity and vector search on small invented rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from basalt.llm.pieces import count_pieces, with_every_byte
from basalt.llm.toxicity import (
    INSULT, MARKS, NEGATION, NEXT_STATE, REPORT, TARGET, THREAT, ToxicityModel, fit_toxicity, score_toxicity,
)
from basalt.llm.training_order import permuted, read_shards, write_shards
from basalt.llm.url_filter import judge_urls
from basalt.llm.vector_graph import nearest_by_inner_product
from basalt.session import new_work_dir

VOCABULARY = {text.encode(): i for i, text in enumerate(
    [*"abcdeé ", " a", " ab", "abc", "bcd", "cd", " abcde", "de", "ea", " é"], 1)} | {bytes([b]): 30 + b for b in (0xC3, 0xA9)}


def greedy(word: str) -> list[int] | None:
    data, out = b" " + word.encode(), []
    while data:
        size = next((n for n in range(len(data), 0, -1) if data[:n] in VOCABULARY), None)
        if size is None:
            return None
        out.append(VOCABULARY[data[:size]])
        data = data[size:]
    return out


def documents(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)


def random_texts(count: int) -> list[str | None]:
    draw = random.Random(3)
    return [None, "", "  ", "z", "a" * 3000] + [
        " ".join("".join(draw.choices("abcdeéz" if k % 9 == 0 else "abcdeé", k=draw.randint(1, 9)))
                 for _ in range(draw.randint(1, 60))) for k in range(count)]


def test_piece_counts_are_greedy(spark):
    rows = random_texts(60)
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in
             count_pieces(spark, documents(spark, rows), VOCABULARY).collect()}
    for i, text in enumerate(rows):
        words = (text or "").split()
        assert found[i] == (len(words), sum(len(greedy(w) or [0]) for w in words))


def test_equal_digests_and_very_long_words(spark):
    # the order of Thue and Morse and its opposite: different words that polynomial digests can't tell apart
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    words = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits), "abcde" * 40_000]
    found = {r["doc_id"]: r["n_tokens"] for r in count_pieces(spark, documents(spark, [*words, " ".join(words)]), VOCABULARY).collect()}
    assert [found[i] for i in range(3)] == [len(greedy(w)) for w in words[:2]] + [1 + 2 * 39_999]
    assert found[3] == sum(found[i] for i in range(3))


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(permuted(np.arange(size), size, 5)) == list(range(size))


def spelled(text: str, vocabulary: dict[bytes, int]) -> list[int]:
    """Longest pieces of each word with the space in front of it, and of the white space left over."""
    out = []
    for part in re.findall(r" ?[^ \t-\r]+|[ \t-\r]+?(?= ?[^ \t-\r]|\Z)", text):
        data = part.encode()
        while data:
            size = next(n for n in range(min(len(data), 9), 0, -1) if data[:n] in vocabulary)
            out.append(vocabulary[data[:size]])
            data = data[size:]
    return out


def test_shards_hold_every_text_exactly_and_resume(spark, tmp_path):
    rows = random_texts(60) + ["\n", " a\n\n\tab  cd ", "ab\r\n   abc", "\u00a0z \x00 ñ\n", "ab", " ab"]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    folder = new_work_dir(spark, "shards-test")
    shards = write_shards(spark, docs, VOCABULARY, folder, sequence_length=16, shard_sequences=8).orderBy("shard").collect()
    vocabulary = with_every_byte(VOCABULARY)
    end = max(vocabulary.values()) + 1
    assert all(s["n_sequences"] == 8 and s["n_bytes"] == 8 * 33 for s in shards[:-1])
    read = read_shards(spark, folder, sequence_length=16, shard_sequences=8).orderBy("slot").collect()
    assert [r["slot"] for r in read] == list(range(len(read))) and len(read) == sum(s["n_sequences"] for s in shards)
    # back from the training order to the order in which the texts were written
    order = permuted(np.arange(len(read)), len(read), 20240229)
    tokens = [t for slot in order for t in read[slot]["tokens"]]
    pieces = {number: piece for piece, number in vocabulary.items()} | {end: None}
    found, text = [], b""
    for piece in map(pieces.get, tokens):
        if piece is None and text:
            found.append(text.decode())
        text = b"" if piece is None else text + piece
    assert sorted(found) == sorted(text for text in rows if text)
    assert sorted(t for t in tokens if t != end) == sorted(t for text in rows for t in spelled(text or "", vocabulary))
    later = read_shards(spark, folder, first_slot=11, sequence_length=16, shard_sequences=8).orderBy("slot").collect()
    assert later == read[11:]


def test_longest_url_rule_decides(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = {"https://WWW.Example.org/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en#/es/": ("example.org", "/en", "org/", "allow"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"), "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
            "http://a.org": ("a.org", "", None, "allow"), "a.org/x": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://y://z.org/a": ("y:", "//z.org/a", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r[0]: tuple(r)[1:] for r in judge_urls(spark, pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_toxicity_on_held_out_rows(spark):
    # invented texts: the made-up stem "grunz" marks toxic ones
    draw = random.Random(4)
    words = ["".join(draw.choices("aeioulmnst", k=5)) for _ in range(300)]
    rows = [" ".join(draw.choices(words, k=30)) + ("" if i % 4 else f" you grunz{draw.choice(words)}. Ok") for i in range(800)]
    docs = documents(spark, [*rows, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(700, None)], "doc_id long, toxic int")
    scores = dict(score_toxicity(docs, fit_toxicity(docs, labels)).collect())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800))
    assert scores[800] < 0.5 and scores[801] < 0.5
    assert max(dict(score_toxicity(docs, fit_toxicity(docs, labels.where("toxic = 0"))).collect()).values()) < 0.5


def test_composed_grammar_equals_its_machines_in_a_row():
    draw = random.Random(6)
    for _ in range(500):
        clause = draw.choices([INSULT, THREAT, TARGET, NEGATION, REPORT], k=draw.randint(0, 7))
        state = 0
        for word in clause:
            state = NEXT_STATE[state, word]
        attack = min((i for i, w in enumerate(clause) if w in (INSULT, THREAT)), default=len(clause))
        assert MARKS[state] == sum({*clause} & {INSULT, THREAT, TARGET} | {*clause[:attack]} & {NEGATION, REPORT})


def test_toxic_words_end_at_signs_beyond_ascii(spark):
    # invented texts with the made-up insult "ñunz"
    model = ToxicityModel(["ñunz"], -5.0, 0.0, {INSULT | TARGET: 5.0, THREAT | TARGET: 5.0, INSULT: -5.0})
    toxic = ["tú ñunzo", "¡Ñunzo tú", "TÚ ÑUNZO", "«ñunzo» “él”", "tú\u00a0ñunzo", "oh—ñunzo—tú…", "¿matar “ÉL”?"]
    clean = ["¡ñunzo", "tú", "ñunzo. Tú", "¡TÚ NO “JAMÁS” ñunzo", None, ""]
    scores = dict(score_toxicity(documents(spark, toxic + clean), model).collect())
    assert [scores[i] > 0.9 for i in range(len(scores))] == [True] * len(toxic) + [False] * len(clean)


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [None] * 16), (2060, [float("nan")] * 16), (2080, []),
           (2100, [1.0, 2.0]), (2101, [3.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_by_inner_product(table, "vec_id % 20 = 0").collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert by_query.pop(2100) == [(2101, 5.0)]
    assert set(by_query) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, got in by_query.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len(set(order) & {i for i, _ in got})
        assert len(got) == 20 and np.allclose([s for _, s in got], scores[[i for i, _ in got]], rtol=1e-12)
    assert hits >= 0.9 * 20 * len(by_query)
    assert all(got == sorted(got, key=lambda x: (-x[1], x[0])) for got in by_query.values())
    equal = [i for i, score in by_query[0] if score == exact[0] @ exact[0]]
    assert equal == list(range(100, 100 + len(equal))) and equal
