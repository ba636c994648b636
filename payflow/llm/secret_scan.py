"""Find secrets in texts: fixed patterns, and a character network over every other candidate."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm import text_cnn
from payflow.llm.common import stored

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "model")
#: Long runs of key characters; the network decides which of them are secrets.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CONTEXT = 24
REPORT = "spans array<struct<kind: string, start: long, end: long>>, clean string"

#: Numbers that `symbols` gives, and the widths of the network's filters.
SYMBOLS, WIDTHS = 260, (3, 5)
#: Findings for which another task joins the training, up to the most tasks whose weights are averaged.
PART_FINDINGS, MOST_PARTS = 4000, 64

Span = tuple[int, int, int]  # start, number in KINDS, end
Finding = tuple[str, int, int, int]  # text, start, end, 1 for a secret or 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and kind."""
    spans = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def symbols(text: str, start: int, end: int, context: bool = True) -> np.ndarray:
    """Characters of a candidate and its surroundings as numbers from 1; those inside it lie apart."""
    before, after = (text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]) if context else ("", "")
    codes = np.array([min(ord(c), 128) for c in before + text[start:end] + after], np.int64) + 1
    codes[len(before) : len(before) + end - start] += 129
    return codes


@dataclass
class SecretModel:
    network: text_cnn.TextCNN
    threshold: float
    precision: float = np.nan  # share of secrets among what the threshold lets through, on held-out findings

    def __post_init__(self) -> None:
        self.tables = self.network.tables()

    def logits(self, sequences: list[np.ndarray]) -> np.ndarray:
        return self.network.logits(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), self.tables)

    def spans(self, text: str) -> list[Span]:
        """Pattern matches, and candidates apart from them that the network takes for secrets."""
        found = pattern_spans(text)
        others = [(a, b) for a, b in candidates(text) if not any(s < b and a < e for s, _, e in found)]
        if others:
            scores = self.logits([symbols(text, *x) for x in others])
            found += [(a, 3, b) for (a, b), score in zip(others, scores) if score >= self.threshold]
        return sorted(found)


def train(findings: DataFrame | list[Finding], recall: float = 0.95) -> SecretModel:
    """Learn from all labelled findings: text, start, end, and 1 for a secret or 0.

    A quarter of the findings only serves to set the threshold: the highest that still finds the share
    `recall` of the secrets. The model's `precision` tells how many of those found there are secrets.
    Each finding is also shown without its surroundings, so that bare secrets are recognised. Without
    secrets and other candidates to learn from, the network reports nothing. A table of findings is
    learned from and scored by Spark's tasks, a list at once.
    """
    if isinstance(findings, DataFrame):
        return _train_on_table(findings, recall)
    labels = np.array([x[3] for x in findings], np.int64)
    held = np.arange(len(findings)) % 4 == 0
    if _too_few(labels[~held].sum(), (1 - labels[~held]).sum(), labels[held].sum()):
        return SecretModel(text_cnn.constant(SYMBOLS, WIDTHS, False), np.inf)
    network = text_cnn.fit(_shown([f for f, h in zip(findings, held) if not h]), np.tile(labels[~held], 2), SYMBOLS, WIDTHS)
    scores = SecretModel(network, 0.0).logits([symbols(t, a, b) for (t, a, b, _), h in zip(findings, held) if h])
    return SecretModel(network, *_threshold(scores, labels[held], np.ones(len(scores), np.int64), recall))


def _too_few(secrets: int, others: int, held_secrets: int) -> bool:
    return min(secrets, others, held_secrets) < 5


def _shown(findings: list[Finding]) -> list[np.ndarray]:
    return [symbols(t, a, b, context) for context in (True, False) for t, a, b, _ in findings]


def _threshold(scores: np.ndarray, truth: np.ndarray, counts: np.ndarray, recall: float) -> tuple[float, float]:
    """The highest score that finds the share `recall` of the secrets, and the share of secrets from there on."""
    order = np.argsort(scores, kind="stable")
    scores, counts, secrets = scores[order], counts[order], (counts * truth)[order]
    below = np.cumsum(secrets)
    threshold = scores[np.searchsorted(below, int((1 - recall) * below[-1]), "right")]
    found = scores >= threshold
    return float(threshold), float(secrets[found].sum() / counts[found].sum())


def _train_on_table(findings: DataFrame, recall: float) -> SecretModel:
    place = F.xxhash64("text", "a", "b")
    rows = findings.select("text", "a", "b", "label", (F.pmod(place, F.lit(4)) == 0).alias("held"))
    n = {(r["held"], r["label"]): r["count"] for r in rows.groupBy("held", "label").count().collect()}
    secrets, others = n.get((False, 1), 0), n.get((False, 0), 0)
    if _too_few(secrets, others, n.get((True, 1), 0)):
        return SecretModel(text_cnn.constant(SYMBOLS, WIDTHS, False), np.inf)

    def read(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
        found = list(zip(*(c.to_pylist() for c in batch.columns)))
        return _shown(found), np.tile(np.array([f[3] for f in found], np.int64), 2)

    parts = min(MOST_PARTS, 1 + (secrets + others) // PART_FINDINGS)
    learned = rows.where("not held").drop("held").repartition(parts, "text", "a").sortWithinPartitions(place, "text", "a", "b", "label").checkpoint()
    network = text_cnn.fit_partitions(learned, read, (2 * others, 2 * secrets), SYMBOLS, WIDTHS)
    model = SecretModel(network, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, a, b, label = batch.columns
                scores = model.logits([symbols(*x) for x in zip(text.to_pylist(), a.to_pylist(), b.to_pylist())])
                steps = np.floor(np.clip(scores, -100, 100) * 100).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(steps), label], ["step", "label"])

    # Scores are counted in steps of a hundredth, so that the driver receives few numbers however many findings there are.
    counts = rows.where("held").drop("held").mapInArrow(score, "step long, label int").groupBy("step", "label").count().collect()
    steps, truth, number = np.array([tuple(r) for r in counts], np.int64).T
    return SecretModel(network, *_threshold(steps / 100, truth, number, recall))


def pattern_findings(documents: DataFrame) -> DataFrame:
    """All labelled findings of the corpus itself: candidates inside a pattern match are secrets, others not.

    Each distinct one is stored once with its surroundings: text, a (start), b (end), label.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py()
                spans = pattern_spans(text)
                for a, b in candidates(text):
                    first = max(0, a - CONTEXT)
                    label = int(any(s < b and a < e for s, _, e in spans))
                    rows.append((text[first : b + CONTEXT], a - first, b - first, label))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int32()] * 3))], ["text", "a", "b", "label"])

    found = documents.select("text").where("text is not null").mapInArrow(find, "text string, a int, b int, label int")
    return stored(found.distinct(), "findings")


def finder(spark: SparkSession, model: SecretModel, mask: str = "[secret]"):
    """Column function of a text: its secrets by start and kind, and the text with them masked (null if none).

    Null and empty texts hold none. Positions are in code points, ends exclusive.
    """
    shared = spark.sparkContext.broadcast((model.network, model.threshold))
    cache: list[SecretModel] = []

    @F.arrow_udf(REPORT)
    def find(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(SecretModel(*shared.value))
        rows = []
        for text in texts:
            text = text.as_py() or ""
            spans, at, kept = cache[0].spans(text), 0, []
            for start, _, end in spans:
                if start >= at:
                    kept += [text[at:start], mask]
                at = max(at, end)
            rows.append({"spans": [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans],
                         "clean": "".join([*kept, text[at:]]) if spans else None})
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("clean", pa.string())]))

    return find.asNondeterministic()


def mask(documents: DataFrame, model: SecretModel) -> DataFrame:
    """`documents` with every secret in `text` masked. Columns stay as they are, but `n_chars` follows the text."""
    found = documents.withColumn("found_secrets", finder(documents.sparkSession, model)("text"))
    clean = F.col("found_secrets.clean")
    masked = found.withColumn("text", F.coalesce(clean, "text"))
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.when(clean.isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(documents.columns)
