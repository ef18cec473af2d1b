"""Allow and block rules for URLs, looked up in a sorted array of digests.

The rules are stored as 64-bit digests in order, beside their full texts.  Tasks
map that file into memory, find the digests of all hosts and path beginnings of
a batch by binary search, and compare the stored text wherever a digest fits.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Rules beyond this are joined as a table instead of being sent to every machine.
MAX_RULES = 5_000_000


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class DigestIndex:
    """Rules such as ``example.org/en/`` in the order of their digests, memory-mapped."""

    def __init__(self, path: str) -> None:
        self.rules = np.load(path, mmap_mode="r")
        self.lengths = np.unique(self.rules["path_length"])

    @staticmethod
    def write(rules: dict[str, str], path: str) -> None:
        """``rules`` maps each rule to its verdict."""
        width = max([1, *(len(rule.encode()) for rule in rules)])
        rows = np.array(
            sorted((xxhash.xxh64_intdigest(rule.encode()), rule.encode(), len(rule) - rule.index("/"), verdict)
                   for rule, verdict in rules.items()),
            [("digest", "<u8"), ("rule", f"S{width}"), ("path_length", "<i4"), ("verdict", "U5")])
        np.save(path, rows)

    def find(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule of each URL and its verdict."""
        owners, keys = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".") if host else []
            for start in range(len(labels)):
                domain = ".".join(labels[start:])
                for length in self.lengths[self.lengths <= len(path)]:
                    owners.append(i)
                    keys.append((domain + path[:length]).encode())
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        found: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        first, last = (np.searchsorted(self.rules["digest"], digests, side) for side in ("left", "right"))
        for k in np.flatnonzero(last > first):
            for rule in self.rules[first[k]: last[k]]:
                if rule["rule"] == keys[k] and len(keys[k]) > len((found[owners[k]][0] or "").encode()):
                    found[owners[k]] = keys[k].decode(), str(rule["verdict"])
        return found


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str], *, key: str = "page_id",
               url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every URL: key, host, path, rule, verdict.

    A rule ``host/path`` fits the host and its subdomains where the URL's path
    begins with the rule's; the longest fitting rule decides.  ``rule`` is NULL
    and the verdict ``otherwise`` where none fits, as for NULL URLs and those
    without ``://``.  Repeated rows give repeated results.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules: divide them by host and judge each part")
    # Spark keeps added files in a folder of its own on every machine, and removes it with the session
    name = f"url-rules-{uuid.uuid4().hex}.npy"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    DigestIndex.write(rules, path)
    spark.sparkContext.addFile(path)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex(SparkFiles.get(name))
        for batch in batches:
            found = index.find(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] or otherwise for x in found], pa.string())], ["key", "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", key)
