"""Verdicts on urls from a list of block and allow rules.

The rules lie in a sorted array of 64-bit xxhash keys with their full strings beside it.  Spark hands the file to
every executor, where it is memory-mapped, so its pages are read as needed and shared by all workers of a machine.
Each url yields one key per parent domain and rule-path length.  A binary search over the whole batch finds the
keys, and the stored strings confirm them, so a hash collision can't decide a url.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, lower-cased, and the path; both empty without a ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleArray:
    """The rules as one file: sorted keys, the end of each string, the path lengths and the strings."""

    def __init__(self, path: str):
        head = np.memmap(path, np.int64, "r", shape=(2,))
        n, lengths = int(head[0]), int(head[1])
        self.keys = np.memmap(path, np.uint64, "r", 16, (n,)) if n else np.zeros(0, np.uint64)
        self.ends = np.memmap(path, np.int64, "r", 16 + 8 * n, (n,)) if n else np.zeros(0, np.int64)
        self.path_lengths = np.memmap(path, np.int64, "r", 16 + 16 * n, (lengths,)).tolist() if lengths else []
        self.strings = np.memmap(path, np.uint8, "r")[16 + 16 * n + 8 * lengths:]

    @staticmethod
    def write(rules: Iterable[UrlRule], path: str) -> None:
        found = {}
        for rule in rules:
            if not rule.path.startswith("/"):
                raise ValueError(f"a rule's path starts with a slash: {rule}")
            text = rule.host.translate(_LOWER) + rule.path
            if found.setdefault(text, rule).verdict != rule.verdict:
                raise ValueError(f"two rules disagree about {text}")
        rows = sorted((xxhash.xxh64_intdigest(text), text, rule) for text, rule in found.items())
        strings = [f"{rule.verdict} {text}".encode() for _, text, rule in rows]
        lengths = sorted({len(rule.path) for rule in found.values()})
        with open(path, "wb") as out:
            out.write(np.array([len(rows), len(lengths)], np.int64).tobytes())
            out.write(np.array([key for key, _, _ in rows], np.uint64).tobytes())
            out.write(np.cumsum([len(s) for s in strings], dtype=np.int64).tobytes())
            out.write(np.array(lengths, np.int64).tobytes())
            out.write(b"".join(strings))

    def find(self, texts: list[str]) -> list[str | None]:
        """For each text its rule as ``verdict text``, or None."""
        out: list[str | None] = [None] * len(texts)
        if not texts or not len(self.keys):
            return out
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(first < last).tolist():
            for place in range(first[i], last[i]):
                begin = self.ends[place - 1] if place else 0
                stored = self.strings[begin:self.ends[place]].tobytes().decode()
                if stored.partition(" ")[2] == texts[i]:
                    out[i] = stored
        return out


def distribute(spark: SparkSession, rules: Iterable[UrlRule]) -> str:
    """Hands the rule file to all executors, also to those that start later; returns its name."""
    folder = tempfile.mkdtemp(prefix="url-rules-")
    RuleArray.write(rules, f"{folder}/rules")
    with open(f"{folder}/rules", "rb") as built:
        name = f"url-rules-{hashlib.sha256(built.read()).hexdigest()[:16]}"
    if name not in os.listdir(SparkFiles.getRootDirectory()):
        os.rename(f"{folder}/rules", f"{folder}/{name}")
        spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def judge(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow", id_column: str = "page_id",
          url_column: str = "url") -> DataFrame:
    """One row per url: ``page_id, host, path, rule, verdict``.

    The longest rule that fits decides, of equally long ones that with the longer host; without any, ``default``
    holds and ``rule`` is null.  A null url and one without ``://`` have no host and path.  ``rules`` must fit the
    driver's memory.
    """
    name = distribute(pages.sparkSession, rules)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        array = RuleArray(SparkFiles.get(name))
        for batch in batches:
            parts = [host_and_path(url) for url in batch["url"]]
            texts, owners, hosts = [], [], []
            for i, (host, path) in enumerate(parts):
                while True:
                    for length in array.path_lengths:
                        if length <= len(path):
                            texts.append(host + path[:length])
                            owners.append(i)
                            hosts.append(len(host))
                    _, dot, host = host.partition(".")
                    if not dot:
                        break
            best: dict[int, tuple[int, int, str]] = {}
            for text, owner, host_length, stored in zip(texts, owners, hosts, array.find(texts)):
                if stored is not None:
                    best[owner] = max(best.get(owner, (0, 0, "")), (len(text), host_length, stored))
            chosen = [best[i][2].partition(" ") if i in best else (default, "", None) for i in range(len(parts))]
            yield pd.DataFrame({"page_id": batch["page_id"], "host": [p[0] for p in parts], "path": [p[1] for p in parts],
                                "rule": [c[2] for c in chosen], "verdict": [c[0] for c in chosen]})

    urls = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInPandas(look_up, f"page_id {kind}, host string, path string, rule string, verdict string")
