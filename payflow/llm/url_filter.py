"""Judge urls by host and path rules kept in a memory-mapped, sorted array of string digests."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm.common import shared_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for `host` and its subdomains where the path starts with `path`.

    A listed entry (`named` false, as on bulk block lists) decides only where no named rule fits.
    """

    host: str
    path: str
    verdict: str
    named: bool = True


def write_index(spark: SparkSession, rules: Sequence[Rule]) -> str:
    """Write the digest index to shared storage and send it to every executor; returns its file name.

    Layout: number of rules, longest-path table, sorted 64-bit digests, string offsets, flags, strings.
    """
    texts = {f"{r.host}{r.path}".encode(): r for r in rules}
    order = sorted(texts, key=xxhash.xxh64_intdigest)
    lengths = sorted({len(r.path) for r in rules})
    numbers = [len(order), len(lengths), *lengths, *(xxhash.xxh64_intdigest(t) for t in order)]
    offsets = np.cumsum([0, *(len(t) for t in order)], dtype=np.uint64)
    flags = bytes(2 * texts[t].named + (texts[t].verdict == "block") for t in order)
    content = np.array(numbers, np.uint64).tobytes() + offsets.tobytes() + flags + b"".join(order)
    folder = shared_folder(spark, "url-rules")
    name = f"{os.path.basename(folder)}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


class DigestIndex:
    """Read-only view of an index file; its pages are shared by all workers of a machine."""

    def __init__(self, path: str) -> None:
        raw = np.memmap(path, np.uint8, "r")
        n, k = (int(x) for x in raw[:16].view(np.uint64))
        numbers = raw[16 : 16 + 8 * (k + 2 * n + 1)].view(np.uint64)
        self.lengths, self.digests, self.offsets = numbers[:k].astype(int), numbers[k : k + n], numbers[k + n :]
        rest = raw[16 + 8 * (k + 2 * n + 1) :]
        self.flags, self.strings = rest[:n], rest[n:]

    def find(self, texts: list[str]) -> np.ndarray:
        """Position of each text in the index, or -1: binary search on digests, then comparison of the strings."""
        encoded = [t.encode() for t in texts]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            for k in range(at[i], len(self.digests)):
                if self.digests[k] != wanted[i]:
                    break
                if self.strings[int(self.offsets[k]) : int(self.offsets[k + 1])].tobytes() == encoded[i]:
                    found[i] = k
        return found


@lru_cache(maxsize=4)
def _opened(name: str) -> DigestIndex:
    return DigestIndex(SparkFiles.get(name))


def _judge(name: str, default: str):
    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        index = _opened(name)
        owners, texts = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            prefixes = [path[:n] for n in index.lengths if n <= len(path)]
            while host:
                owners += [i] * len(prefixes)
                texts += [host + p for p in prefixes]
                host = host.partition(".")[2]
        best: dict[int, tuple[bool, int, int]] = {}
        found = index.find(texts) if len(index.digests) else np.full(len(texts), -1)
        for j in np.flatnonzero(found >= 0):
            k = int(found[j])
            rank = (bool(index.flags[k] & 2), len(texts[j]), k)
            best[owners[j]] = max(best.get(owners[j], rank), rank)
        rules, verdicts = [None] * len(hosts), [default] * len(hosts)
        for i, (named, _, k) in best.items():
            text = index.strings[int(index.offsets[k]) : int(index.offsets[k + 1])].tobytes().decode()
            rules[i] = text if named else None
            verdicts[i] = "block" if index.flags[k] & 1 else "allow"
        return pd.DataFrame({"rule": rules, "verdict": verdicts})

    return judge


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with ASCII letters lower-cased, and path without query or fragment; both empty without `://`."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: its id, host, path, the rule that decided (null: none did) and the verdict.

    The longest fitting named rule wins, then the longest listed entry, then `default`. Null or
    malformed urls have an empty host and path and get `default`. Repeated pages keep their rows;
    other columns are left out. No rows are exchanged between machines.
    """
    judge = _judge(write_index(pages.sparkSession, rules), default)
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("judged", judge("host", "path"))
    return judged.select(id_col, "host", "path", "judged.rule", "judged.verdict")
