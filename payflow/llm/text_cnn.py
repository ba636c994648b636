"""A small convolutional text classifier in numpy: embeddings, several filter widths, max pooling.

Sequences of any length are scored whole. They lie back to back in one array, so there is no padding
to a common length and no limit on it.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from payflow.llm.common import passes


@dataclass
class TextCNN:
    embedding: np.ndarray  # (symbols, size); symbol 0 is padding
    filters: dict[int, np.ndarray]  # width -> (width, size, filters)
    dense: np.ndarray  # one weight for each width and filter, then the bias

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters.values(), self.dense]

    def tables(self) -> dict[int, np.ndarray]:
        """For each width, what a symbol adds at each place of a filter: (width, symbols, filters)."""
        return {w: np.ascontiguousarray(np.einsum("vd,wdf->wvf", self.embedding, f), np.float32) for w, f in self.filters.items()}

    def logits(self, symbols: np.ndarray, offsets: np.ndarray, tables: dict[int, np.ndarray]) -> np.ndarray:
        """Scores before calibration, worked out for a bounded number of symbols at a time."""
        out = [np.zeros(0)]
        for i, j in passes(offsets, 300_000):
            pooled, _, _ = self._pooled(symbols[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], tables)
            out.append((np.hstack([*pooled, np.ones((j - i, 1))]) * self.dense).sum(1))  # row by row, whatever the batch
        return np.concatenate(out)

    def _pooled(self, symbols: np.ndarray, offsets: np.ndarray, tables: dict[int, np.ndarray], where: bool = False):
        width = max(self.filters)
        flat, starts = padded(symbols, offsets, width)
        pooled, places = [], []
        for w, table in tables.items():
            n = len(flat) - w + 1
            response = table[0][flat[:n]]
            for j in range(1, w):
                response += table[j][flat[j : n + j]]
            ends = starts + np.diff(offsets) + width - w + 1  # later windows would reach into the next sequence
            most = np.maximum.reduceat(response, np.stack([starts, ends], 1).ravel())[::2]
            pooled.append(np.maximum(most, 0))
            if where:
                owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
                place = np.zeros(most.shape, np.int64)
                at, f = np.nonzero(response == most[owner])
                place[owner[at[::-1]], f[::-1]] = at[::-1]
                places.append(place)
        return pooled, places, flat


def padded(symbols: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All sequences, each followed by `width` padding symbols, and where each begins."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(lengths))
    flat = np.zeros(len(symbols) + width * (len(lengths) + 1), np.int64)
    flat[np.arange(len(symbols)) + np.repeat(width * np.arange(len(lengths)), lengths)] = symbols
    return flat, starts


@dataclass
class Training:
    """A network while it learns: its weights, Adam's moments and the steps so far. Parts of a corpus can each train a copy."""

    model: TextCNN
    first: list[np.ndarray]
    second: list[np.ndarray]
    step: int = 0

    @classmethod
    def begin(cls, symbols: int, widths: tuple[int, ...], size: int, filters: int, random: np.random.Generator) -> Training:
        model = TextCNN(random.normal(0, 0.3, (symbols, size)), {w: random.normal(0, (w * size) ** -0.5, (w, size, filters)) for w in widths},
                        np.append(random.normal(0, 0.1, len(widths) * filters), 0.0))
        return cls(model, [np.zeros_like(p) for p in model.parameters()], [np.zeros_like(p) for p in model.parameters()])

    def learn(self, sequences: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, batches: int, random: np.random.Generator,
              share: float = 1.0, hidden: float = 0.5, decay: float = 0.3, rate: float = 0.01) -> None:
        """Show every sequence once, in random order; `share` is what remains of the rate."""
        for chosen in np.array_split(random.permutation(len(labels)), batches):
            self.step += 1
            shown = [np.where(random.random(len(sequences[i])) < hidden, 0, sequences[i]) for i in chosen]
            gradients = _gradients(self.model, shown, labels[chosen], weight[chosen])
            for p, g, m, v in zip(self.model.parameters(), gradients, self.first, self.second):
                p *= 1 - rate * decay
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * share * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)

    def average(self, copies: list[tuple[int, Training]]) -> None:
        """Take the mean of copies, each weighted by the number of examples that it saw."""
        total = sum(n for n, _ in copies)
        for i, arrays in enumerate(zip(*[(*c.model.parameters(), *c.first, *c.second) for _, c in copies])):
            own = (*self.model.parameters(), *self.first, *self.second)[i]
            own[:] = sum(n / total * a for (n, _), a in zip(copies, arrays))
        self.step = max(c.step for _, c in copies)


def holders(sequences: list[np.ndarray], symbols: int) -> np.ndarray:
    """How many sequences hold each symbol."""
    seen = np.zeros(symbols, np.int64)
    for sequence in sequences:
        seen[np.unique(sequence)] += 1
    return seen


def numbering(seen: np.ndarray, least_seen: int = 3) -> np.ndarray:
    """A new number for each symbol that `least_seen` sequences hold; others count as padding."""
    common = np.union1d([0], np.flatnonzero(seen >= least_seen))  # only these are trained
    number = np.zeros(len(seen), np.int64)
    number[common] = np.arange(len(common))
    return number


def constant(symbols: int, widths: tuple[int, ...], positive: bool, size: int = 16, filters: int = 16) -> TextCNN:
    """A network that gives every text the same score."""
    dense = np.append(np.zeros(len(widths) * filters), 5.0 if positive else -5.0)
    return TextCNN(np.zeros((symbols, size)), {w: np.zeros((w, size, filters)) for w in widths}, dense)


def class_weights(positive: int, negative: int) -> np.ndarray:
    """Weights of an example of class 0 and 1 with which both classes count the same."""
    return np.array([0.5 / negative, 0.5 / positive]) * (positive + negative)


def fit(sequences: list[np.ndarray], labels: np.ndarray, symbols: int, widths: tuple[int, ...], size: int = 16, filters: int = 16,
        epochs: int = 6, least_steps: int = 300, least_seen: int = 3, batch: int = 32, seed: int = 7) -> TextCNN:
    """Train with Adam on log loss; both classes weigh the same. Without examples of both, scores are constant.

    Few examples are shown more often, for `least_steps` batches in all. A symbol that fewer than
    `least_seen` sequences hold counts as padding, so that no example is learned by its rare words; for the
    same end, each time a share of the symbols is hidden, and weights decay.
    """
    positive = int(labels.sum())
    if not 0 < positive < len(labels):
        return constant(symbols, widths, positive > 0, size, filters)
    random = np.random.default_rng(seed)
    number = numbering(holders(sequences, symbols), least_seen)
    sequences = [number[s] for s in sequences]
    training = Training.begin(number.max() + 1, widths, size, filters, random)
    weight = class_weights(positive, len(labels) - positive)[labels.astype(np.int64)]
    batches = max(1, len(labels) // batch)
    epochs = max(epochs, -(-least_steps // batches))
    for epoch in range(epochs):
        training.learn(sequences, labels, weight, batches, random, 1 - epoch / epochs)
    training.model.embedding = training.model.embedding[number]
    return training.model


def fit_partitions(rows: DataFrame, read: Callable[[pa.RecordBatch], tuple[list[np.ndarray], np.ndarray]], totals: tuple[int, int], symbols: int,
                   widths: tuple[int, ...], size: int = 16, filters: int = 16, rounds: int = 6, least_steps: int = 300, batch: int = 32, seed: int = 7) -> TextCNN:
    """Like `fit`, for examples of any number: every partition of `rows` learns from all of its own.

    `read` gives the sequences and labels of some rows, `totals` are the examples of class 0 and 1. In each
    round, all partitions go on from the same weights, and a task averages what they return, so that the
    driver gets one network however many partitions there are. Rows should lie in random order and be
    stored, as each round reads them again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sum((holders(read(b)[0], symbols) for b in batches), np.zeros(symbols, np.int64))
        yield pa.RecordBatch.from_pydict({"seen": pa.array([seen.tolist()], pa.list_(pa.int64()))})

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = [(r["n"], pickle.loads(r["state"])) for b in batches for r in b.to_pylist()]
        copies[0][1].average(copies)
        yield pa.RecordBatch.from_pydict({"state": pa.array([pickle.dumps(copies[0][1])], pa.binary())})

    number = numbering(np.sum([r["seen"] for r in rows.mapInArrow(count, "seen array<long>").collect()], 0))
    training = Training.begin(number.max() + 1, widths, size, filters, np.random.default_rng(seed))
    weights = class_weights(totals[1], totals[0])
    repeats = max(1, -(-least_steps // (rounds * max(1, sum(totals) // batch))))
    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, start: bytes = pickle.dumps(training)) -> Iterator[pa.RecordBatch]:
            own, part, n = pickle.loads(start), TaskContext.get().partitionId(), 0
            random = np.random.default_rng([seed, turn, part])
            for rows in batches:
                sequences, labels = read(rows)
                sequences, n = [number[s] for s in sequences], n + len(labels)
                for k in range(repeats if len(labels) else 0):
                    own.learn(sequences, labels, weights[labels], max(1, len(labels) // batch), random, 1 - (turn + k / repeats) / rounds)
            if n:
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": pa.array([n], pa.int64()), "state": pa.array([pickle.dumps(own)], pa.binary())})

        learned = rows.mapInArrow(learn, "part int, n long, state binary").repartition(1).sortWithinPartitions("part")
        training = pickle.loads(learned.mapInArrow(mean, "state binary").collect()[0]["state"])
    training.model.embedding = training.model.embedding[number]
    return training.model


def _gradients(model: TextCNN, sequences: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    offsets = np.cumsum([0, *map(len, sequences)])
    symbols = np.concatenate(sequences).astype(np.int64)
    used, inverse = np.unique(np.append(symbols, 0), return_inverse=True)
    small = TextCNN(model.embedding[used], model.filters, model.dense)
    pooled, places, flat = small._pooled(inverse[:-1], offsets, small.tables(), where=True)
    hidden = np.hstack([*pooled, np.ones((len(labels), 1))])
    error = (1 / (1 + np.exp(-hidden @ model.dense)) - labels) * weight / len(labels)
    by_hidden = np.outer(error, model.dense[:-1]) * (hidden[:, :-1] > 0)
    by_embedding, by_filters = np.zeros_like(model.embedding), []
    k = 0
    for (w, f), place in zip(model.filters.items(), places):
        g = by_hidden[:, k : k + f.shape[2]]
        k += f.shape[2]
        by_filter = np.zeros_like(f)
        for j in range(w):
            seen = flat[place + j]
            by_filter[j] = np.einsum("bf,bfd->df", g, small.embedding[seen])
            np.add.at(by_embedding, used[seen].ravel(), (g[:, :, None] * f[j].T[None]).reshape(-1, f.shape[1]))
        by_filters.append(by_filter)
    return [by_embedding, *by_filters, error @ hidden]


def calibrate(logits: np.ndarray, labels: np.ndarray, steps: int = 300) -> tuple[float, float]:
    """Slope and shift that turn logits into chances (Platt's method with smoothed targets)."""
    positive = labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(a * logits + b)))
        d, h = p - target, np.maximum(p * (1 - p), 1e-6)
        g = np.array([(d * logits).sum() + 1e-3 * (a - 1), d.sum() + 1e-3 * b])
        hessian = np.array([[(h * logits**2).sum() + 1e-3, (h * logits).sum()], [(h * logits).sum(), h.sum() + 1e-3]])
        move = np.clip(np.linalg.solve(hessian, g), -1, 1)
        a, b = a - move[0], b - move[1]
        if abs(move).max() < 1e-6:
            break
    return float(max(a, 1e-3)), float(b)
