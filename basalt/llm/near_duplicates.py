"""Near-duplicate texts by MinHash, confirmed on whole shingle sets.

A text's set holds its distinct runs of five words.  Texts with equal sets form
one class; a class is sketched by the least values of many universal hashes.
Classes that agree in all hashes of a band are candidates:

1. in each round, all classes of a band are compared with one of them, drawn
   anew, unless they are in its component already.  That links most copies of a
   large group without forming all its pairs, and goes on while it pays;
2. where a band still holds several components, classes of different
   components are compared if their sketches agree well enough and the parities
   of their sets differ in few enough bits.

Every link is confirmed on the full sets of both texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basalt.llm.components import connected_components
from basalt.llm.text import LOWER, Digests, byte_slices, mix, word_bounds
from basalt.session import checkpoint_dir, shuffles_released

WORDS = 5
BANDS, BAND_HASHES = 32, 4
#: Sketches of texts with a similarity of 0.75 agree in fewer of 128 hashes once in 100,000 times.
LEAST_AGREEMENT = 74
#: Bits of a set's parity: bit i tells whether an odd number of its shingles fall on i.
PARITY_BITS = 1024
#: Shingles that only one of two sets holds are a seventh of both sizes at most if the similarity is
#: 0.75 or more.  Parities never differ in more bits than there are such shingles, so no link is lost.
FEW_DIFFER = "7 * ({}) <= n + n_v".format(
    " + ".join(f"bit_count(parity[{i}] ^ parity_v[{i}])" for i in range(PARITY_BITS // 64)))
#: A similarity of 0.75 needs sets of like size.
NEAR = "4 * least(n, n_v) >= 3 * greatest(n, n_v)"
#: Document ids that are broadcast at most; 8 bytes each.
SENT_IDS = 1_000_000
_RANDOM = np.random.default_rng(19)
_FACTORS = _RANDOM.integers(0, 1 << 32, (BANDS * BAND_HASHES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (BANDS * BAND_HASHES, 1), dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted digests of each text's distinct shingles.

    A-Z are lower-cased; words are separated by white space.  Fewer than five
    words count as one shingle, none as an empty set.
    """
    for _, data, bounds in byte_slices(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, bounds)
        words = np.concatenate([mix(Digests(data).of(starts, ends)), np.zeros(WORDS, np.uint64)])
        begin, stop = first[:-1], first[1:]
        values = sum(words[i: len(starts) + i] * _PLACES[i] for i in range(WORDS))
        whole = np.ones(len(starts), dtype=bool)
        for i in range(1, WORDS):
            last = stop - i
            whole[last[last > begin]] = False
            short = begin[(stop - begin <= i) & (stop > begin)]
            values[short] -= words[short + i] * _PLACES[i]
        values = mix(values)
        for a, b in zip(begin, stop):
            yield np.unique(values[a:b][whole[a:b]])


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(folded), 1024):
        np.minimum(least, (folded[i: i + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least.view(np.int32)


def _parity(shingles: np.ndarray) -> np.ndarray:
    falls = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((falls % 2).astype(bool)).view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                 _minima(s), _parity(s)) for s in shingle_sets(batch.column(1))]
        counts, one, two, minima, parity = zip(*sets) if sets else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
             pa.array(list(minima), pa.list_(pa.int32())), pa.array(list(parity), pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "minima", "parity"])


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sets share three quarters of their union; rows with one ``v`` lie together."""
    for batch in batches:
        v = batch.column("v").to_numpy()
        change = np.flatnonzero(np.diff(v, prepend=v[:1] - 1))
        others = shingle_sets(batch.column("text_v").take(pa.array(change)))
        begins, other, keep = set(change.tolist()), None, []
        for i, own in enumerate(shingle_sets(batch.column("text_u"))):
            if i in begins:
                other = next(others)
            common = len(np.intersect1d(own, other, assume_unique=True))
            keep.append(100 * common >= 75 * (len(own) + len(other) - common))
        yield batch.drop_columns(["text_u", "text_v"]).filter(pa.array(keep, pa.bool_()))


def confirmed_links(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose documents u and v have a similarity of at least 0.75.

    ``pairs`` is read twice and should be stored.  Only texts that it names are
    shuffled, unless it names too many to send their ids to every task.
    """
    ids = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    texts = texts.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")
    texts = texts.dropDuplicates(["doc_id"])
    both = (pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
            .select(*pairs.columns, "text_u", "text_v"))
    return both.mapInArrow(_confirm, pairs.schema)


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """The classes with the components that ``links`` between them join made one."""
    joined = connected_components(links.select(F.col("component").alias("u"), F.col("component_v").alias("v")))
    return placed.join(joined.toDF("component", "joined"), "component", "left").select(
        "class", "n", "minima", F.coalesce("joined", "component").alias("component"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are alike.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept, which holds for one document of each component.  NULL,
    empty and blank texts have no shingles and stay alone, as do rows without a
    doc_id.  Repeated rows are repeated in the result.
    """
    checkpoint_dir(documents.sparkSession)
    with shuffles_released(documents.sparkSession):
        sketches = documents.select("doc_id", "text").mapInArrow(
            _sketch, "doc_id long, n_shingles long, set_a long, set_b long, minima array<int>, parity array<long>"
        ).checkpoint()
        final = _components(documents, sketches).checkpoint()
    out = sketches.drop("minima", "parity").join(final, ["set_a", "set_b"], "left")
    out = out.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")))
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _components(documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """The component_id of every shingle set (set_a, set_b)."""
    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("class"), F.any_value("n_shingles").alias("n"),
                    F.any_value("minima").alias("minima"), F.any_value("parity").alias("parity")).checkpoint())
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.slice("minima", i * BAND_HASHES + 1, BAND_HASHES)))
    placed = classes.select("class", "n", "minima", F.col("class").alias("component"))
    turn = 0
    while True:
        hub = F.struct(F.xxhash64(F.lit(turn), "class"), "class", "n", "component")
        members = placed.select("class", "n", "component", F.explode(bands).alias("band"))
        hubs = (members.groupBy("band").agg(F.min(hub).alias("hub"), F.min("component").alias("low"),
                                            F.max("component").alias("high")).where("low < high"))
        hubs = hubs.select("band", "hub.class", "hub.n", "hub.component").toDF("band", "v", "n_v", "component_v")
        pairs = (members.join(hubs, "band").where("component <> component_v").where(NEAR)
                 .select(F.col("class").alias("u"), "v", "component", "component_v").distinct().checkpoint())
        links = confirmed_links(documents, pairs).checkpoint()
        placed = _merged(placed, links).checkpoint()
        turn += 1
        if 10 * links.count() <= pairs.count():
            break

    members = placed.select("class", "n", "component", F.explode(bands).alias("band"))
    mixed = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    left = members.join(mixed, "band").join(classes.select("class", "minima", "parity"), "class")
    right = left.select("band", *[F.col(c).alias(f"{c}_v") for c in ("class", "n", "component", "minima", "parity")])
    agreeing = F.size(F.filter(F.zip_with("minima", "minima_v", lambda a, b: a == b), lambda same: same))
    across = (left.join(right, (left["band"] == right["band"]) & (F.col("component") > F.col("component_v"))
                        & F.expr(NEAR) & F.expr(FEW_DIFFER) & (agreeing >= LEAST_AGREEMENT))
              .select(F.col("class").alias("u"), F.col("class_v").alias("v"), "component", "component_v")
              .distinct().checkpoint())
    final = _merged(placed, confirmed_links(documents, across))
    return classes.join(final.select("class", F.col("component").alias("component_id")), "class").select(
        "set_a", "set_b", "component_id")
