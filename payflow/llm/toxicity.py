"""Toxicity scores from a convolutional text classifier over hashed words and their stems, calibrated by language."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm import text_cnn
from payflow.llm.common import ALPHANUMERIC, passes, span_hashes, utf8, word_spans

#: Frequent function words; the text itself shows its language, without any language column.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with as was on are be this by from",
    "de": "der die das und ist nicht von mit den auf ein eine zu dem sich auch für",
    "fr": "le la les des et est une dans pour que qui pas sur au du ce par",
    "es": "el los las y del por una para con es se lo como más su al",
}
SYMBOL_BITS = 17
_SAMPLE = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int64())])
#: Bytes of a stem, which inflected forms and compounds share; small samples hold few of them each.
STEM = 5


def _sequences(texts: pa.Array) -> list[np.ndarray]:
    """The symbols of each text, worked out for a bounded amount of text at a time."""
    data, offsets = utf8(texts)
    out = []
    for i, j in passes(offsets):
        symbols, words = _symbols(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        out += np.split(symbols, words[1:-1])
    return out


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each text its hashed words, then their hashed stems, numbered from 1 as 0 is padding; and the texts' offsets."""
    starts, ends = word_spans(data, offsets, ALPHANUMERIC)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    words, at = np.searchsorted(starts, offsets), np.arange(len(starts))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    hashes = np.empty(2 * len(starts), np.uint64)
    hashes[at + words[owner]] = span_hashes(data, starts, ends)
    hashes[at + words[owner + 1]] = ~span_hashes(data, starts, np.minimum(ends, starts + STEM))  # apart from words
    return (hashes >> np.uint64(64 - SYMBOL_BITS)).astype(np.int64) + 1, 2 * words


def _language_table() -> np.ndarray:
    table = np.zeros(2**SYMBOL_BITS + 1, np.int8)
    for i, words in enumerate(FUNCTION_WORDS.values(), 1):
        table[_symbols(*utf8(pa.array([words])))[0]] = i
    return table


def _languages(symbols: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each text the language with most function words, numbered from 1; 0 if it has none."""
    n, kinds = len(offsets) - 1, len(FUNCTION_WORDS) + 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(owner * kinds + table[symbols], minlength=n * kinds).reshape(n, kinds)
    counts[:, 0] = 0
    return counts.argmax(1)


@dataclass
class ToxicityModel:
    """A trained classifier with a slope and shift for each language, so that 0.5 is the threshold in each."""

    network: text_cnn.TextCNN
    scales: np.ndarray  # (languages + 1, 2)

    @cached_property
    def tables(self) -> dict[int, np.ndarray]:
        """Lookup tables, several times as large as the network: only a process that scores texts builds them."""
        return self.network.tables()

    @cached_property
    def languages(self) -> np.ndarray:
        return _language_table()

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8(texts)
        out = np.empty(len(texts))
        for i, j in passes(offsets):
            symbols, words = _symbols(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            scale = self.scales[_languages(symbols, words, self.languages)]
            logits = self.network.logits(symbols, words, self.tables)
            out[i:j] = 1 / (1 + np.exp(-np.clip(scale[:, 0] * logits + scale[:, 1], -50, 50)))
        return out


def _fit(texts: pa.Array, labels: np.ndarray, odds: float) -> ToxicityModel:
    """Train on four fifths of the texts and calibrate on the others; `odds` are those of a toxic text in the corpus."""
    sequences = _sequences(texts)
    symbols, words = np.concatenate([np.zeros(0, np.int64), *sequences]), np.cumsum([0, *map(len, sequences)])
    held = np.arange(len(texts)) % 5 == 0
    network = text_cnn.fit([s for s, h in zip(sequences, held) if not h], labels[~held], 2**SYMBOL_BITS + 1, (1, 2, 3), epochs=8)
    scales = np.tile([1.0, 0.0], (len(FUNCTION_WORDS) + 1, 1))
    if 0 < labels[held].sum() < held.sum():
        logits = network.logits(symbols, words, network.tables())
        share = labels[held].mean()
        shift = np.log(odds) - np.log(share / (1 - share))  # the sample holds more toxic texts than the corpus
        scales[:] = text_cnn.calibrate(logits[held], labels[held])
        language = _languages(symbols, words, _language_table())
        for k in range(len(scales)):
            own = held & (language == k)
            if min(labels[own].sum(), (1 - labels[own]).sum()) >= 20:
                scales[k] = text_cnn.calibrate(logits[own], labels[own])
        scales[:, 1] += shift
    return ToxicityModel(network, scales)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 5000, max_chars: int = 20_000) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) and the texts of `documents` (doc_id, text).

    One task receives a bounded sample: at most `max_rows` labelled documents of up to `max_chars`
    characters, half of them toxic if there are enough, chosen by a hash of their id. A fifth of them
    only serves to calibrate. The driver gets the model alone. Null labels, ids and texts are left out.
    Without examples of both classes, the scores are constant.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    odds = totals.get(1, 0) / max(1, totals.get(0, 0))
    halves = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(max_rows // 2) for c in (0, 1)]
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(halves[0].union(halves[1])), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("long"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _SAMPLE).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        model = _fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), odds)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((model.network, model.scales))], pa.binary())], ["model"])

    trained = sample.repartition(1).mapInArrow(fit, "model binary").collect()
    return ToxicityModel(*pickle.loads(trained[0]["model"])) if trained else _fit(pa.array([], pa.string()), np.zeros(0, np.int64), odds)


def scorer(spark: SparkSession, model: ToxicityModel):
    """Column function of a text: the chance, from 0 to 1, that it is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast((model.network, model.scales))
    cache: list[ToxicityModel] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(ToxicityModel(*shared.value))
        return pa.array(cache[0].scores(texts))

    return score
