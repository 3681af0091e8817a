"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host followed by the start of a path, such as ``example.net/en/``.
It fits its host and all subdomains when the URL's path starts with the
rule's; the longest fitting rule decides (on a tie, the one with the longer
host).  The rules' 64-bit xxhash keys are kept in one sorted array file that
every executor receives once and memory-maps, so workers on a machine share
its pages.  URLs are probed by vectorised binary search over a whole batch,
and a hit counts only if the stored rule string is the same, so colliding
digests do no harm.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_INDEX_BYTES = 1 << 30  # the index is copied to every machine, so its size is checked


def url_host(url: Column) -> Column:
    """Host of ``url`` with A-Z lower-cased; empty without ``://`` and for NULL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of ``url`` up to ``?`` or ``#``; empty without ``://`` and for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digests(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode()) for k in keys), np.uint64, len(keys))


class RuleIndex:
    """Sorted digests of the rules, with the strings and verdicts they stand for."""

    def __init__(self, folder: str, name: str):
        load = lambda part, dtype: np.memmap(os.path.join(folder, f"{name}.{part}"), dtype, "r")
        self.digests = load("digests", np.uint64)
        self.ends = load("ends", np.int64)
        self.strings = load("strings", np.uint8)
        self.blocks = load("blocks", np.uint8)
        self.path_lengths = load("lengths", np.int64).tolist()
        self.most_labels = int(load("labels", np.int64)[0])

    @staticmethod
    def files(rules: Mapping[str, str]) -> dict[str, bytes]:
        """Content of the index files for ``rules`` (rule string to ``allow`` or ``block``)."""
        if not rules:
            raise ValueError("at least one rule is needed")
        for rule, verdict in rules.items():
            if "/" not in rule or rule.startswith("/") or verdict not in ("allow", "block"):
                raise ValueError(f"not a host/path rule with the verdict allow or block: {rule!r}")
        keys = list(rules)
        digests = _digests(keys)
        order = np.argsort(digests, kind="stable")
        strings = [keys[i].encode() for i in order]
        lengths = sorted({len(k) - k.index("/") for k in keys}, reverse=True)
        return {
            "digests": digests[order].tobytes(),
            "ends": np.cumsum([len(s) for s in strings], dtype=np.int64).tobytes(),
            "strings": b"".join(strings),
            "blocks": bytes(rules[keys[i]] == "block" for i in order),
            "lengths": np.array(lengths, np.int64).tobytes(),
            "labels": np.int64(max(k[: k.index("/")].count(".") for k in keys) + 1).tobytes(),
        }

    def _string(self, i: int) -> bytes:
        return self.strings[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes()

    def find(self, keys: list[str]) -> np.ndarray:
        """Position of each key among the rules, or -1."""
        wanted = _digests(keys)
        found = np.full(len(keys), -1, np.int64)
        first = np.searchsorted(self.digests, wanted, "left")
        last = np.searchsorted(self.digests, wanted, "right")
        for k in np.flatnonzero(first < last):
            key = keys[k].encode()
            found[k] = next((i for i in range(first[k], last[k]) if self._string(i) == key), -1)
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """The deciding rule and its verdict for each URL, or two times None."""
        keys: list[str] = []
        owners: list[int] = []
        for n, (host, path) in enumerate(zip(hosts, paths)):
            starts = [path[:m] for m in self.path_lengths if len(path) >= m]
            host = ".".join(host.rsplit(".", self.most_labels)[-self.most_labels :])  # no rule has a longer one
            while host and starts:
                keys.extend(host + s for s in starts)
                owners.extend([n] * len(starts))
                host = host.partition(".")[2]
        best: list[int | None] = [None] * len(hosts)
        found = self.find(keys)
        for k in np.flatnonzero(found >= 0):
            n = owners[k]
            # Keys of one URL come with longer hosts first, which settles ties.
            if best[n] is None or len(keys[k]) > len(keys[best[n]]):
                best[n] = int(k)
        return [
            (None, None) if k is None else (keys[k], "block" if self.blocks[found[k]] else "allow")
            for k in best
        ]


def distribute(spark: SparkSession, rules: Mapping[str, str]) -> str:
    """Hand the index of ``rules`` to every executor; returns the name it goes by."""
    files = RuleIndex.files(rules)
    if sum(map(len, files.values())) > MAX_INDEX_BYTES:
        raise ValueError(f"the rule index takes more than {MAX_INDEX_BYTES} bytes")
    digest = hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]
    folder, name = tempfile.mkdtemp(prefix="url-rules-"), f"url-rules-{digest}"
    for part, content in files.items():
        path = os.path.join(folder, f"{name}.{part}")
        with open(path, "wb") as f:
            f.write(content)
        if not os.path.exists(SparkFiles.get(os.path.basename(path))):
            spark.sparkContext.addFile(path)
    return name


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow") -> DataFrame:
    """Judge every URL of ``pages(page_id, url)``; other columns are ignored.

    Returns one row per input row: ``page_id, host, path, rule, verdict``.
    URLs that no rule fits, among them NULL and those without a host, have a
    NULL rule and the verdict ``default``.
    """
    name = distribute(pages.sparkSession, rules)
    schema = "page_id long, host string, path string, rule string, verdict string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.getRootDirectory(), name)
        for batch in batches:
            judged = index.judge(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            rule = pa.array([r for r, _ in judged], pa.string())
            verdict = pa.array([v or default for _, v in judged], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, rule, verdict], ["page_id", "host", "path", "rule", "verdict"]
            )

    url = F.col("url")
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path")
    ).mapInArrow(run, schema)
