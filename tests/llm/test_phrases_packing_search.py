"""Collocations, sequence packing and ranked search against plain Python versions, on invented rows."""

from __future__ import annotations

import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basalt.llm.collocations import collocations
from basalt.llm.lexical_search import SharedSums, search
from basalt.llm.packing import WordTokens, filled_sequences, pack, plan_sequences, token_pieces

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", "   ", "\t\n", "é" * 3000, "a " * 5000, " x y\x00z", "!?;", "MIXED Case éÉ ßSS",
             "́ é x", "<|endoftext|> a<|endoftext|>b"]


def random_texts(count: int, words: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    stock = ["".join(draw.choices("abcdeéñß", k=draw.randint(1, 6))) for _ in range(words)]
    stock += ["strong tea", "strong tea house", "Rio de la Plata"]
    weights = [1 / (i + 1) for i in range(len(stock) - 3)] + [0.3, 0.2, 0.1]
    return ["".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])
                    for w in draw.choices(stock, weights, k=draw.randint(1, 120))) for _ in range(count)]


def plain_collocations(rows, least: int, top: int, percent: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] < percent * a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top, percent", [(3, 40, 100), (12, 2000, 60)])
def test_collocations_equal_plain_counts(spark, least, top, percent):
    texts = random_texts(300, 150, 5) + ODD_TEXTS + ["one two three. One two, three one two"] * 20
    rows = [(t, ["en", "es", None][i % 3]) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(3)
    found = collocations(table, min_count=least, top=top, absorb_percent=percent)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, top, percent)
    assert collocations(table.limit(0)).count() == 0


def test_plans_fill_sequences_with_exactly_the_pieces():
    draw = np.random.default_rng(3)
    for counts in ({}, {1: 1}, {4096: 7}, {4000: 3, 96: 1, 97: 5}, {1: 10 ** 12, 4095: 5},
                   Counter(np.minimum(4096, draw.lognormal(6.3, 1, 30_000).astype(int) + 1).tolist())):
        plan = plan_sequences(counts)
        placed = Counter()
        for lengths, times in plan:
            assert times > 0 and sum(lengths) <= 4096
            placed.update({n: k * times for n, k in Counter(lengths).items()})
        assert placed == Counter(counts)
        used, tokens = sum(times for _, times in plan), sum(n * k for n, k in counts.items())
        if len(counts) > 100:
            assert used <= 1.001 * tokens / 4096 + 1


def test_packed_pieces_hold_the_tokens_of_every_text(spark):
    texts = random_texts(150, 400, 8) + ODD_TEXTS + ["same text"] * 40
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(4)
    placed = pack(token_pieces(spark, table, path, capacity=256, with_ids=True), 256)
    expected = []
    for i, text, _ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start: start + 256]
            expected.append((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), part))
    found = placed.collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["ids"]))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0] + [len(ids) for _, ids in parts])[:-1].tolist()
        assert sum(len(ids) for _, ids in parts) <= 256
    assert {r["sequence_id"]: r["ids"] for r in filled_sequences(placed).collect()} == {
        number: [x for _, ids in parts for x in ids] for number, parts in sequences.items()}
    assert pack(token_pieces(spark, table.limit(0), path)).count() == 0


@pytest.mark.parametrize("splitter", [None, {"type": "WhitespaceSplit"}])
def test_words_share_their_letters_where_the_tokenizer_separates_signs(splitter):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    if splitter:
        definition["pre_tokenizer"] = splitter
    definition = json.dumps(definition)
    texts = ["tea tea, tea! tea...", ",tea", "", "it's tea's é, a≠b e̸,", "tea"]
    data = [text.encode() for text in texts]
    tokens = WordTokens(definition, 1)
    ids, begins = tokens.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(x) for x in data]))
    whole = Tokenizer.from_str(definition)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [
        whole.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    with_letters = {word for word in tokens._places if word.startswith(b"tea")}
    assert with_letters == ({b"tea", b"tea,", b"tea!", b"tea...", b"tea's"} if splitter else {b"tea"})


def plain_search(documents, items, top: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counted = [(i, Counter(terms(text))) for i, text in documents if terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * len(counted) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c), i))
        best = sorted((s for s in scores if s[0]), key=lambda s: (s[0], s[1] is None, s[1]))[:top]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms", [200_000, 60])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr("basalt.llm.lexical_search.BLOCK_TERMS", block_terms)
    texts = random_texts(400, 300, 11)
    documents = [(i if i % 90 else None, t) for i, t in enumerate(texts + ODD_TEXTS + texts[:30] * 3)]
    items = [(f"q{i}", t) for i, t in enumerate(random_texts(25, 300, 11)[:20] + [None, "", "zzzz"])]
    items += [("q1", "strong tea"), (None, "plata")]
    table = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, n int").repartition(4)
    asked = spark.createDataFrame(items, "item_id string, text string")
    found = search(table, asked, top=10)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(documents, items, 10)
    assert search(table.limit(0), asked).count() == 0 and search(table, asked.limit(0)).count() == 0


def test_shared_sums_add_every_term_once():
    draw = random.Random(1)
    sets = [sorted(draw.sample(range(60), draw.randint(0, 50))) for _ in range(30)] + [list(range(200)), []]
    sums = SharedSums(sets, 200)
    values = np.random.default_rng(1).integers(0, 1 << 40, (200, 7))
    assert (sums.of(values) == np.stack([values[s].sum(axis=0) for s in sets])).all()
    assert len(sums.steps) + sum(map(len, sums.rest)) < 0.7 * sum(map(len, sets))
