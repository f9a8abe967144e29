"""URL rules in a sorted digest array.

A rule is a host and the start of a path. Its text is stored under its 64-bit
xxhash in one file: the sorted digests, then the texts. Every Python worker maps
that file into memory, so workers of one machine share a single copy. The
possible rules of a URL are probed by binary search, and a hit counts only if
the stored text is equal.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A rule takes its text and 25 bytes in the file that each machine gets.
MOST_RULES = 50_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def write_digests(rules: Iterable[tuple[str, str, str]], path: str) -> list[int]:
    """Write ``(host, path, verdict)`` rules as a digest file; return the lengths of their paths."""
    rules = dict(((host + start).encode(), (verdict == "allow", len(start))) for host, start, verdict in rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; a digest file holds {MOST_RULES}")
    rows = sorted((xxhash.xxh64_intdigest(text), text, allow) for text, (allow, _) in rules.items())
    texts = [text for _, text, _ in rows]
    with open(path, "wb") as out:
        out.write(np.uint64(len(rows)).tobytes())
        out.write(np.array([d for d, _, _ in rows], np.uint64).tobytes())
        out.write(np.cumsum([0, *map(len, texts)], dtype=np.uint64).tobytes())
        out.write(np.array([a for _, _, a in rows], np.uint8).tobytes())
        out.write(b"".join(texts))
    return sorted({length for _, length in rules.values()})


class DigestFile:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests = data[8:8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n:16 + 16 * n].view(np.uint64)
        self.allowed = data[16 + 16 * n:16 + 17 * n]
        self.texts = data[16 + 17 * n:]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The row of each key, or -1."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        found = np.full(len(keys), -1, np.int64)
        first, last = (np.searchsorted(self.digests, hashes, side) for side in ("left", "right"))
        for i in np.flatnonzero(last > first):
            for row in range(first[i], last[i]):  # more than one only where digests collide
                if self.texts[int(self.ends[row]):int(self.ends[row + 1])].tobytes() == keys[i]:
                    found[i] = row
        return found


def judged(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    A rule ``(host, path start, verdict)`` fits its host and all subdomains. The
    longest fitting rule wins, of equally long ones that with the longer host.
    URLs without a rule get ``otherwise`` and a null ``rule``. Existing columns of
    these names are replaced; all rows and other columns pass through.
    """
    name = f"url-digests-{uuid.uuid4().hex[:12]}.bin"
    local = os.path.join(tempfile.mkdtemp(prefix="url-digests-"), name)
    lengths = write_digests(rules, local)
    pages.sparkSession.sparkContext.addFile(local)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        stored = DigestFile(SparkFiles.get(name))
        for hosts, paths in batches:
            keys, owners = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                labels = host.split(".")
                ends = [".".join(labels[k:]) for k in range(len(labels))] if host else []
                found = sorted(((end, path[:n]) for end in ends for n in lengths if n <= len(path)),
                               key=lambda p: (-len(p[0]) - len(p[1]), -len(p[0])))
                keys += [(end + start).encode("utf-8", "replace") for end, start in found]
                owners += [i] * len(found)
            rule, verdict = [None] * len(hosts), [otherwise] * len(hosts)
            rows = stored.find(keys)
            for at in np.flatnonzero(rows >= 0)[::-1]:  # the first of a URL's hits is written last
                rule[owners[at]] = keys[at].decode()
                verdict[owners[at]] = "allow" if stored.allowed[rows[at]] else "block"
            yield pd.DataFrame({"rule": rule, "verdict": verdict}, dtype=object)

    host, path = host_and_path(F.col(url))
    clean = drop_clashes(pages, *[c for c in ("host", "path", "rule", "verdict") if c != url.lower()])
    return (clean.withColumn("host", host).withColumn("path", path).withColumn("_judged", judge("host", "path"))
            .select("*", "_judged.rule", "_judged.verdict").drop("_judged"))
