"""Text operators against plain Python versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basalt.llm.components import connected_components
from basalt.llm.decontamination import find_contamination
from basalt.llm.mixing import mixed_documents, schedule
from basalt.llm.near_duplicates import _parity, near_duplicates
from basalt.llm.personal_data import find_personal_data, learned_identifiers
from basalt.llm.repeats import _RUN, _marked, _scan, maximal_repeats, remove_repeats

WORDS = "ab cde fg Hij klm nö pq rst uvw xyz one two six ten ñu".split()


def texts(seed: int, count: int, size: int = 60) -> list[str | None]:
    """Random texts, edited copies of earlier ones, shared passages, and odd rows."""
    draw = random.Random(seed)
    passage = " ".join(draw.choices(WORDS, k=40))
    out: list[str | None] = [None, "", " \n\t ", "one", "one two", "aaaa " * 60, "x" * 250]
    while len(out) < count:
        words = draw.choices(WORDS, k=draw.randint(1, size))
        kind = draw.random()
        if kind < 0.4:
            words = (draw.choice(out) or "").split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
        elif kind < 0.6:
            words.insert(draw.randrange(len(words) + 1), passage)
        out.append(" ".join(words))
    return out


def table(spark, rows: list[str | None], **more):
    """Documents in several partitions, with extra columns whose names the operators use inside."""
    data = [(i, t, f"s{i % 3}" if i % 7 else None, 1.5) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, source string, `run` double").repartition(3)


def by_id(df) -> dict:
    return {row["doc_id"]: row.asDict() for row in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_are_removed_exactly(spark, seed):
    rows = texts(seed, 60)
    found = by_id(remove_repeats(table(spark, rows)))
    seen: set[bytes] = set()
    for i, text in enumerate(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at: at + 100] in seen:
                gone[at: at + 100] = True
            seen.add(data[at: at + 100])
        kept = bytes(b for b, out in zip(data, gone) if not out)
        runs = int(np.sum(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), int(gone.sum()), runs)
        assert bytes(row["kept"]) == kept


@pytest.mark.parametrize("shared, fetched", [(60, False), (130, True)])
def test_only_texts_that_may_share_a_string_are_fetched(spark, shared, fetched):
    draw = random.Random(9)
    passage = "".join(draw.choices("abcdefgh", k=shared))
    rows = ["".join(draw.choices("ijklmnop", k=150)) + passage + "".join(draw.choices("qrstuvwx", k=150))
            for _ in range(20)]
    runs = _marked(table(spark, rows).select("doc_id", "text").mapInArrow(_scan, _RUN))
    assert runs.where("unclear").isEmpty() != fetched
    removed = [row["n_removed"] for row in by_id(remove_repeats(table(spark, rows))).values()]
    assert sum(n >= shared for n in removed) == (19 if fetched else 0)


def test_maximal_repeats_have_all_occurrences():
    draw = random.Random(5)
    parts = [bytes(draw.choices(b"ab", k=draw.randint(1, 30))) for _ in range(8)]
    joined, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
    begins = ends - [len(p) for p in parts]
    expected = set()
    for size in range(4, 31):
        places: dict[bytes, list[int]] = {}
        for begin, end in zip(begins, ends):
            for at in range(begin, end - size + 1):
                places.setdefault(joined[at: at + size], []).append(at)
        for where in places.values():
            after = {joined[p + size] if p + size not in ends else -p - 1 for p in where}
            before = {joined[p - 1] if p not in begins else -p - 1 for p in where}
            if len(where) > 1 and len(after) > 1 and len(before) > 1:
                expected.add((size, tuple(where)))
    assert {(size, tuple(sorted(p.tolist()))) for size, p in maximal_repeats(parts, 4)} == expected


@pytest.mark.parametrize("seed", [3, 4])
def test_near_duplicates_match_all_pairs(spark, seed):
    rows = texts(seed, 150)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    found = by_id(near_duplicates(table(spark, rows)))
    assert [found[i]["component_id"] for i in range(len(rows))] == group
    assert [found[i]["n_shingles"] for i in range(len(rows))] == [len(s) for s in sets]
    assert [found[i]["kept"] for i in range(len(rows))] == [g == i for i, g in enumerate(group)]


def test_parities_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(5)
    for size in (0, 1, 60, 3000):
        shared, one, two = (random.integers(0, 1 << 63, n, dtype=np.uint64) for n in (4 * size, size, size // 2))
        pair = [_parity(np.union1d(shared, own)) for own in (one, two)]
        assert np.bitwise_count((pair[0] ^ pair[1]).view(np.uint64)).sum() <= len(one) + len(two)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (5, 4), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def test_contamination_matches_window_search(spark):
    rows = texts(6, 80)
    items = {i: t for i, t in enumerate([rows[20], rows[30], "one two", "ñu", None, "", " ".join(WORDS), rows[20]])}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = by_id(find_contamination(table(spark, rows), benchmark))
    for i, text in enumerate(rows):
        own, hit, ids = words(text), set(), set()
        for item, passage in items.items():
            item_words = words(passage)
            size = min(10, len(item_words))
            windows = {tuple(item_words[k: k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at: at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids.add(str(item))
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(own), len(hit), len(ids)), text
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert row["contaminated"] == bool(hit)


def test_personal_data_matches_plain_patterns(spark):
    # invented identifiers, some deliberately malformed
    rows = [None, "", "é a.b@c.de,x@y.zz_q@r.st end", "1.2.3.4 300.1.1.1 01.002.3.4.5", "+1 (555) 010-9999 +12",
            "card 4111 1111 1111 1111 and 4111111111111112", "mail me@mail1.example.com.", "1 2 3 " * 2000,
            "+4 4111-1111-1111-1111 10.0.0.1@host.example"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    found = by_id(find_personal_data(table(spark, rows)))
    for i, text in enumerate(rows):
        spans = sorted((m.start(), order, m.end(), kind) for order, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, text or "") if valid(kind, m[0]))
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), (text, found[i], joined)
        assert found[i]["spans"] == joined


def test_trusted_words_introduce_unseen_identifiers(spark):
    # invented numbers: "tel" introduces known phone numbers often, and one of another form
    rows = [f"tel +1 555 010 {1000 + i}" for i in range(40)] + ["tel 0555-0109-999", "sum 0555-0109-998"]
    found = by_id(find_personal_data(table(spark, rows)))
    assert found[40]["spans"] == "phone:4:17" and found[41]["spans"] == ""


def test_trusted_words_introduce_numbers_in_groups(spark):
    # invented numbers, most of them behind "tel"
    odd = {"tel 0555 010 999": "phone:4:16", "tel (555) 010-9999, or": "phone:4:18", "tel 0555 0109999.": "phone:4:16",
           "tel 0555.010 999 ok": "phone:4:16", "sum 0555 010 998": "", "tel 12 34": "",
           "tel 5550109999 3 times": "phone:4:14", "tel 555-010-9999 555-010-9998": "phone:4:16"}
    rows = [f"tel +1 555 010 {1000 + i}" for i in range(100)] + list(odd)
    found = by_id(find_personal_data(table(spark, rows)))
    assert {text: found[100 + i]["spans"] for i, text in enumerate(odd)} == odd


def test_learned_identifiers_match_plain_scoring(spark):
    # invented identifiers in random contexts, some of which hold seeds only
    draw = random.Random(4)
    seeds = [(f"s{i}", draw.choice(["card", "phone"]), draw.choices(["a _", "b _", "_ c", "a _ c"], k=2)) for i in range(80)]
    tokens = [(f"t{i}", None, draw.choices(["a _", "b _", "_ c", "x _", "_ y z"], [1, 1, 1, 9, 9], k=draw.randint(0, 3))) for i in range(60)]
    edges = {(context, match, kind) for match, kind, contexts in seeds + tokens for context in contexts}
    score = {match: float(kind is not None) for _, match, kind in edges}
    for _ in range(3):
        trusted = {}
        for context in {edge[0] for edge in edges}:
            inside = [(match, kind) for c, match, kind in edges if c == context]
            if sum(kind is not None for _, kind in inside) >= 20:
                trusted[context] = sum(score[match] for match, _ in inside) / len(inside)
        score = {match: 1.0 if match[0] == "s" else max([trusted[c] for c, m, _ in edges if m == match and c in trusted], default=0.0)
                 for match in score}
    columns = "match string, kind string, contexts array<string>"
    found = learned_identifiers(spark.createDataFrame(seeds, columns), spark.createDataFrame(tokens, columns), trust=0.85)
    expected = {match for match, value in score.items() if match[0] == "t" and value >= 0.85}
    assert expected and {row["match"] for row in found.collect()} == expected


def test_words_on_both_sides_introduce_identifiers(spark):
    # invented numbers: neither "no" nor "now" is trusted alone, both together are, as are two words in front
    rows = [f"no +1 555 010 {1000 + i} now" for i in range(40)] + [f"call at +1 555 020 {1000 + i}" for i in range(40)]
    rows += [f"no {7000000 + i} then" for i in range(40)] + [f"look at {8000000 + i}" for i in range(40)]
    odd = ["no 5550109 now", "call at 5550108", "no 5550107", "at 5550106 now"]
    documents = spark.createDataFrame([(None if text in odd else i, text) for i, text in enumerate(rows + odd + odd[:1])],
                                      "doc_id long, text string")
    found = find_personal_data(documents).where("doc_id IS NULL OR n_learned > 0").collect()
    assert sorted((row["n_phone"], row["n_learned"], row["spans"]) for row in found) == [
        (0, 0, ""), (0, 0, ""), (0, 1, "phone:3:10"), (0, 1, "phone:3:10"), (0, 1, "phone:8:15")]


def test_mix_meets_targets_and_repeats(spark):
    documents = table(spark, texts(8, 400))
    first, again = by_id(schedule(documents)), by_id(schedule(documents.repartition(7)))
    assert first == again
    sources = {row["doc_id"]: row["source"] for row in documents.collect()}
    sizes, taken, targets = {}, {}, {}
    for i, row in first.items():
        sizes[sources[i]] = sizes.get(sources[i], 0) + row["size"]
        taken[sources[i]] = taken.get(sources[i], 0) + row["taken"]
        targets[sources[i]] = row["target"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    budget, left, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        level = (budget - sum(expected.values())) / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * level > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        left -= full
    expected |= {s: weights[s] * level for s in left}
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert taken[source] == pytest.approx(target, abs=1)
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_mix_takes_the_words_with_the_earliest_finish_times(spark):
    rows = [(i % 90 or None, "w " * (1 + i * i % 700), ["a", "b", "b", "c"][i % 4], i) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, finish int").repartition(5)
    found = schedule(documents).collect()
    assert len(found) == len(rows) and sum(r["size"] for r in found) == sum(len(t.split()) for _, t, *_ in rows)
    # the queue of each source, word by word, in the order that the finish times tell
    queue, budget = [], 0
    by_source: dict[int, list] = {}
    for r in found:
        by_source.setdefault(r["source_size"], []).append(r)
    for size, members in by_source.items():
        target = members[0]["target"]
        budget += int(target)
        queue += [(k / target, size) for k in range(1, 2 * size + 1)]
    taken = {size: 0 for size in by_source}
    for _, size in sorted(queue)[:budget]:
        taken[size] += 1
    assert {size: sum(r["taken"] for r in members) for size, members in by_source.items()} == taken
    # every source goes on in order: one row at most is taken in part
    for members in by_source.values():
        assert sum(r["taken"] % r["size"] > 0 for r in members) <= 1
        assert max(r["taken"] // r["size"] for r in members) - min(r["taken"] // r["size"] for r in members) <= 1
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns


def test_common_lines_and_shared_ids(spark, monkeypatch):
    monkeypatch.setattr("basalt.llm.repeats.BUCKET_BYTES", 3000)
    draw = random.Random(9)
    noise = ["".join(draw.choices("abcdefgh", k=150)) for _ in range(80)]
    line = "this line of fifty-nine bytes stands in all of the documents"
    long_line = line + " and this one goes on to ninety"
    rows = [a + line + b for a, b in zip(noise[::2], noise[1::2])] + [a + long_line + b for a, b in zip(noise[1::2], noise)]
    rows += [rows[3], rows[50][100:300], None, ""]
    ids = [i // 2 if i % 7 else None for i in range(len(rows))]
    documents = spark.createDataFrame(list(zip(ids, rows)), "doc_id long, text string").repartition(4)
    order = sorted(range(len(rows)), key=lambda i: (ids[i] is None, ids[i] or 0, rows[i] is not None,
                                                    hashlib.sha256((rows[i] or "").encode()).hexdigest()))
    seen: set[bytes] = set()
    expected = []
    for i in order:
        data = (rows[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at: at + 100] |= data[at: at + 100] in seen
            seen.add(data[at: at + 100])
        expected.append((ids[i], len(data), int(gone.sum()), bytes(b for b, out in zip(data, gone) if not out)))
    found = [(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in remove_repeats(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in expected) >= 400


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    for result in (remove_repeats(none), near_duplicates(none), find_contamination(none, items),
                   find_personal_data(none), schedule(none)):
        assert result.count() == 0
    full = table(spark, texts(1, 10))
    assert not find_contamination(full, items.where("item_id < 0")).where("contaminated").count()
