"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow.llm.common import passes, utf8

CODE_BITS = 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three letters, the text that each belongs to, and whether each text has a letter.

    Runs of other characters count as one blank, so that n-grams show how words begin and end.
    """
    joined = "\n".join(texts) + "\n"
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    keep = letters > 0
    has_letter = np.bincount(owner[keep], minlength=len(texts)) > 0
    keep[1:] |= letters[:-1] > 0
    a, owner = letters[keep], owner[keep]
    if not len(a):
        return np.zeros(0, np.int64), owner, has_letter
    b, c = np.append(0, a[:-1]).astype(np.uint32), np.append([0, 0], a[:-2])[: len(a)].astype(np.uint32)
    first = np.append(True, owner[1:] != owner[:-1])
    b[first] = 0
    c[first | np.append(False, first[:-1])] = 0
    spread, shift = np.uint32(2654435761), np.uint32(32 - CODE_BITS)
    one = a * spread
    two = (a * np.uint32(40503) + b + np.uint32(7)) * spread
    three = ((a * np.uint32(40503) + b) * np.uint32(69069) + c + np.uint32(11)) * spread
    real = a > 0
    codes = np.concatenate([one[real], two, three[(b > 0) | (c > 0)]]) >> shift
    return codes.astype(np.int64), np.concatenate([owner[real], owner, owner[(b > 0) | (c > 0)]]), has_letter


def learn_profiles(documents: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """The `size` most frequent n-grams of each language, from `text` and `lang` of all given documents.

    Each task counts its documents into a table of fixed size; Spark adds the counts up. The driver gets
    the profiles alone. Null languages and texts are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            _, offsets = utf8(batch.column(1))
            for i, j in passes(offsets):
                codes, owner, _ = ngram_codes(batch.column(1)[i:j].to_pylist())
                for language in set(languages[i:j]):
                    table = counts.setdefault(language, np.zeros(2**CODE_BITS, np.int64))
                    table += np.bincount(codes[(languages[i:j] == language)[owner]], minlength=len(table))
        for language, table in counts.items():
            seen = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(table[seen])], ["lang", "code", "n"])

    known = documents.select("lang", "text").where("lang is not null and text is not null")
    total = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    profiles: dict[str, list[int]] = {}
    for row in total.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


@dataclass
class LanguageProfiles:
    profiles: dict[str, list[int]]

    def __post_init__(self) -> None:
        self.names = list(self.profiles)
        self.known = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.asarray, self.profiles.values())])).astype(np.int64)
        self.size = max(map(len, self.profiles.values()), default=0)
        self.column = np.full(2**CODE_BITS, -1, np.int64)
        self.column[self.known] = np.arange(len(self.known))
        self.ranks = np.full((len(self.names), len(self.known)), -1, np.int64)
        for row, codes in zip(self.ranks, self.profiles.values()):
            row[self.column[codes]] = np.arange(len(codes))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence: by how much the best profile is nearer than the next.

        A text's n-grams are ranked by frequency among those that any profile holds; others would lie
        equally far from all. An n-gram that a profile lacks counts as out of place by the profile's size.
        Of languages equally near, the first by name is taken, with a confidence of 0; so is a text in a script
        that no profile knows.
        """
        codes, owner, has_letter = ngram_codes(texts)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        column = self.column[codes]
        inside = column >= 0
        width = len(self.known)
        counts = np.bincount(owner[inside] * width + column[inside], minlength=len(texts) * width).reshape(-1, width)
        order = np.argsort(-counts, axis=1, kind="stable")
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(width)[None], axis=1)
        top = (counts > 0) & (ranks < self.size)
        distance = np.stack([(np.where(r < 0, self.size, abs(ranks - r)) * top).sum(1) for r in self.ranks], 1)
        best = distance.argmin(1)
        near = np.sort(distance, axis=1)
        following = near[:, 1] if len(self.names) > 1 else near[:, 0] + 1
        score = np.where(has_letter & top.any(1), 1 - near[:, 0] / np.maximum(following, 1), 0.0)
        return [self.names[b] if h else UNKNOWN for b, h in zip(best, has_letter)], np.clip(score, 0, 1)


def identifier(spark: SparkSession, profiles: dict[str, list[int]]):
    """Column function of a text: struct of `lang_pred` and `score`; `und` and 0 for texts without letters."""
    shared = spark.sparkContext.broadcast(profiles)
    cache: list[LanguageProfiles] = []

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(LanguageProfiles(shared.value))
        names, scores = [], [np.zeros(0)]
        _, offsets = utf8(texts)
        for i, j in passes(offsets, 1_000_000):
            found, score = cache[0].predict([t or "" for t in texts[i:j].to_pylist()])
            names += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return identify
