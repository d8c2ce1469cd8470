"""Allow and block rules for URLs, held in a sorted array of digests.

The rules are written once to one file: their 64-bit xxhash keys in sorted
order, then the full rule strings.  Spark ships the file to each executor,
where every task maps it into memory, so a long list costs pages of the disk
cache rather than a copy per task.  A batch of URLs is probed with one
vectorised binary search, and a hit counts only if the stored string is equal
too, so a digest collision never decides.
"""

from __future__ import annotations

import os
import struct
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.llm.text import ascii_lower
from viewfunnel.session import share_package

HEADER = struct.Struct("<QQ")
VERDICTS = ("allow", "block")
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def write_rules(rules: Iterable[tuple[str, str, str]], folder: str) -> str:
    """Write ``(host, path, verdict)`` rules as one file; return its path.

    Layout: rule count and number of distinct path lengths; those lengths;
    the sorted digests; each rule's end in the text block; each verdict's
    number; the text block of UTF-8 rule strings.  A rule given twice with
    different verdicts blocks.
    """
    table: dict[str, int] = {}
    lengths = set()
    for host, path, verdict in rules:
        table[host + path] = max(VERDICTS.index(verdict), table.get(host + path, 0))
        lengths.add(len(path))
    texts = [text.encode() for text in table]
    digests = np.array([xxhash.xxh64_intdigest(text) for text in texts], dtype="<u8")
    order = np.argsort(digests, kind="stable")
    texts = [texts[i] for i in order]
    body = b"".join(
        [
            HEADER.pack(len(texts), len(lengths)),
            np.array(sorted(lengths), dtype="<u8").tobytes(),
            digests[order].tobytes(),
            np.cumsum([len(text) for text in texts], dtype="<u8").tobytes(),
            np.array(list(table.values()), dtype="<u8")[order].tobytes(),
            *texts,
        ]
    )
    # A session ships a file name once, and equal rules may be written again.
    path = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.bin")
    with open(path, "wb") as out:
        out.write(body)
    return path


class RuleFile:
    """The rules of one file, mapped into memory."""

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, dtype=np.uint8, mode="r")
        count, kinds = HEADER.unpack(bytes(self.data[: HEADER.size]))
        at, parts = HEADER.size, []
        for n in (kinds, count, count, count):
            parts.append(self.data[at : at + 8 * n].view("<u8"))
            at += 8 * n
        self.path_lengths, self.digests, self.ends, self.verdicts = parts
        self.text_at = at

    def text(self, i: int) -> bytes:
        start = int(self.ends[i - 1]) if i else 0
        return bytes(self.data[self.text_at + start : self.text_at + int(self.ends[i])])

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Each key's rule number, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(key) for key in keys], dtype="<u8")
        found = np.full(len(keys), -1)
        at = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == digests))
        for k in hits if len(self.digests) else ():
            i = int(at[k])
            while i < len(self.digests) and self.digests[i] == digests[k]:
                if self.text(i) == keys[k]:
                    found[k] = i
                    break
                i += 1
        return found

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> pd.DataFrame:
        """The longest fitting rule of each URL and its verdict, else None.

        Candidates are the host and each domain above it, joined with the
        path's beginnings of every length that some rule has.
        """
        lengths = [int(n) for n in self.path_lengths]
        keys: list[bytes] = []
        owners: list[int] = []
        count = 0
        for count, (host, path) in enumerate(zip(hosts, paths, strict=True), 1):
            beginnings = [path[:n] for n in lengths if n <= len(path)]
            while host:
                keys += [(host + start).encode() for start in beginnings]
                owners += [count - 1] * len(beginnings)
                host = host.partition(".")[2]
        rules: list[str | None] = [None] * count
        verdicts: list[str | None] = [None] * count
        found = self.find(keys) if keys else np.array([], dtype=int)
        for k in np.flatnonzero(found >= 0):
            rule, who = keys[k].decode(), owners[k]
            if rules[who] is None or len(rule) > len(rules[who]):
                rules[who], verdicts[who] = rule, VERDICTS[int(self.verdicts[found[k]])]
        return pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": pd.Series(verdicts, dtype=object)})


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A to Z lower-cased; the path follows up to ``?``, ``#`` or the end.
    Both are empty for a NULL url or one without ``://``.  A rule ``(host,
    path, verdict)`` fits its host and everything below it when the URL's path
    starts with the rule's; of several the longest decides, and without one
    ``rule`` is NULL and ``verdict`` is ``default``.  Input columns with these
    four names are replaced.  Rows are judged where they are read.
    """
    spark = pages.sparkSession
    share_package(spark)
    file = write_rules(rules, tempfile.mkdtemp(prefix="url-rules-"))
    spark.sparkContext.addFile(file)
    name = os.path.basename(file)

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        held = RuleFile(SparkFiles.get(name))
        for hosts, paths in batches:
            yield held.judge(hosts, paths)

    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    parts = pages.withColumns(
        {
            "_host": ascii_lower(F.regexp_extract(address, ADDRESS, 1)),
            "_path": F.regexp_extract(address, ADDRESS, 2),
        }
    )
    found = parts.withColumn("_judged", judged("_host", "_path"))
    keep = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return found.select(
        *keep,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_judged.rule").alias("rule"),
        F.coalesce("_judged.verdict", F.lit(default)).alias("verdict"),
    )
