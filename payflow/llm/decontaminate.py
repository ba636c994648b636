"""Find and remove benchmark items in training documents with a generalised suffix automaton."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm.common import ALPHANUMERIC, mix, passes, powers, span_hashes, utf8, word_spans

REPORT = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>, clean string"
#: Bytes of text for which the benchmark is looked through once.
TOGETHER = 16_000_000


@dataclass
class SuffixAutomaton:
    """All word sequences of a set of items; `window` words in a row, or a whole shorter item, make a match."""

    window: int
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    owners: list[set[str]] = field(default_factory=lambda: [set()])
    whole: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        for values, value in ((self.moves, moves), (self.link, link), (self.length, length), (self.owners, set()), (self.whole, [])):
            values.append(value)
        return len(self.link) - 1

    def _split(self, p: int, q: int, word: int) -> int:
        """The state for the longest sequence of p followed by word, cut out of q if q holds longer ones too."""
        if self.length[p] + 1 == self.length[q]:
            return q
        clone = self._state(dict(self.moves[q]), self.link[q], self.length[p] + 1)
        while p >= 0 and self.moves[p].get(word) == q:
            self.moves[p][word] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def add(self, words: list[int], item: str) -> None:
        last = 0
        for word in words:
            if word in self.moves[last]:
                last = self._split(last, self.moves[last][word], word)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            p = last
            while p >= 0 and word not in self.moves[p]:
                self.moves[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, self.moves[p][word], word)
            last = new

    def finish(self, items: list[tuple[str, list[int]]]) -> None:
        """Note which items hold the window that ends at each state, and where whole short items end."""
        for item, words in items:
            state, matched = 0, 0
            for word in words:
                state, matched = self.step(state, matched, word)
                if matched >= self.window:
                    self.owners[self.window_state(state)].add(item)
            if len(words) < self.window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole[state].append((len(words), item))

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Follow one more word: the new state and the longest match that ends here."""
        while state and word not in self.moves[state]:
            state = self.link[state]
            matched = self.length[state]
        following = self.moves[state].get(word)
        return (0, 0) if following is None else (following, matched + 1)

    def window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Matched word ranges (first, end) in order of their end, and the items that they belong to."""
        state, matched, spans, items = 0, 0, [], set()
        for i, word in enumerate(words, 1):
            state, matched = self.step(state, matched, word)
            longest = 0
            if matched >= self.window:
                items |= self.owners[self.window_state(state)]
                longest = self.window
            above = state
            while above > 0:
                for length, item in self.whole[above]:
                    if length <= matched:
                        items.add(item)
                        longest = max(longest, length)
                above = self.link[above]
            if longest:
                spans.append((i - longest, i))
        return spans, items


class Part(NamedTuple):
    """Some benchmark items: their ids, and the hashes of their words back to back."""

    ids: list[str]
    words: np.ndarray
    offsets: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of each word, worked out for a bounded amount of text at a time."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for i, j in passes(offsets):
        part = data[offsets[i] : offsets[j]]
        starts, ends = word_spans(part, offsets[i : j + 1] - offsets[i], ALPHANUMERIC)
        found.append((starts + offsets[i], ends + offsets[i], span_hashes(part, starts, ends)))
    starts, ends, hashes = map(np.concatenate, zip(*found))
    return starts, ends, hashes


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each position."""
    power, inverse = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverse[: max(0, len(words) - n + 1)])


class Grams:
    """All runs of n words in some texts, to tell what of the benchmark can match there at all."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, self.by_size = words, {}

    def among(self, grams: np.ndarray, n: int) -> np.ndarray:
        """Positions in `grams` whose run of n words the texts hold."""
        if n not in self.by_size:
            ordered, marks = np.sort(_grams(self.words, n)), np.zeros(2**24, bool)
            marks[ordered >> np.uint64(40)] = True
            self.by_size[n] = ordered, marks
        ordered, marks = self.by_size[n]
        maybe = np.flatnonzero(marks[grams >> np.uint64(40)])
        return maybe[ordered[np.minimum(np.searchsorted(ordered, grams[maybe]), len(ordered) - 1)] == grams[maybe]] if len(maybe) else maybe

    def matching(self, part: Part, window: int) -> Iterator[tuple[str, np.ndarray]]:
        """What the texts hold of each item: runs of `window` words or more, and shorter items as a whole."""
        needed = np.minimum(np.diff(part.offsets), window)
        for n in np.unique(needed).tolist():
            at = self.among(_grams(part.words, n), n)
            item = np.searchsorted(part.offsets, at, "right") - 1
            own = (needed[item] == n) & (at + n <= part.offsets[item + 1])
            at, item = at[own], item[own]
            edges = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(item, prepend=-1) > 0))
            for a, b in zip(edges, [*edges[1:], len(at)]):
                yield part.ids[item[a]], part.words[at[a] : at[b - 1] + n]


class Matcher:
    """An automaton over word numbers, with the vocabulary that gives them."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int) -> None:
        self.vocabulary = np.unique(np.concatenate([w for _, w in items]))
        self.automaton = SuffixAutomaton(window)
        numbered = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in items]
        for item, words in numbered:
            self.automaton.add(words, item)
        self.automaton.finish(numbered)
        self.shortest = min([window, *(len(w) for _, w in numbered)])
        self.maybe = np.zeros(2**20, bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, owned: np.ndarray, hit: np.ndarray, items: dict[int, set[str]]) -> None:
        """Flag each word inside a match in `hit`, and add the items found in each document to `items`.

        A word outside the vocabulary ends every match, so only runs of known words that are long
        enough go through the automaton.
        """
        known = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[known]), len(self.vocabulary) - 1)
        right = self.vocabulary[number] == hashes[known]
        known, number = known[right], number[right]
        owner = np.searchsorted(owned, known, "right")
        cuts = np.flatnonzero((np.diff(known) > 1) | (np.diff(owner) > 0)) + 1
        bounds = np.concatenate([[0], cuts, [len(known)]])
        for k in np.flatnonzero(np.diff(bounds) >= self.shortest):
            i, j = bounds[k], bounds[k + 1]
            spans, found = self.automaton.scan(number[i:j].tolist())
            for first, end in spans:
                hit[known[i] + first : known[i] + end] = True
            if found:
                items.setdefault(int(owner[i]) - 1, set()).update(found)


def _matchers(parts: Iterable[Part], hashes: np.ndarray, window: int, part_words: int) -> Iterator[Matcher]:
    """Automata of about `part_words` words at most, which together hold all that can match."""
    grams, waiting, size = Grams(hashes), [], 0
    for part in parts:
        for item, words in grams.matching(part, window):
            if waiting and size + len(words) > part_words:
                yield Matcher(waiting, window)
                waiting, size = [], 0
            waiting.append((item, words))
            size += len(words)
    if waiting:
        yield Matcher(waiting, window)


def _report(parts: Iterable[Part], window: int, part_words: int, texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    starts, ends, hashes = _words(data, offsets)
    owned, hit, items, rows = np.searchsorted(starts, offsets), np.zeros(len(starts), bool), {}, []
    for matcher in _matchers(parts, hashes, window, part_words):
        matcher.find(hashes, owned, hit, items)
    for k in range(len(texts)):
        a, b = owned[k], owned[k + 1]
        flags = hit[a:b]
        row = {"n_words": int(b - a), "n_hit": int(flags.sum()), "items": sorted(items.get(k, ())), "spans": [], "clean": None}
        if row["n_hit"]:
            edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
            spans = [(int(starts[a + f]), int(ends[a + e - 1])) for f, e in zip(edges[::2], edges[1::2])]
            row["spans"] = [{"start": int(f - offsets[k]), "end": int(e - offsets[k])} for f, e in spans]
            kept = zip([offsets[k], *(e for _, e in spans)], [*(f for f, _ in spans), offsets[k + 1]])
            row["clean"] = b"".join(data[f:e].tobytes() for f, e in kept).decode()
        rows.append(row)
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("clean", pa.string())]))


def _parts(benchmark: DataFrame, window: int, part_words: int) -> Iterator[Part]:
    """The items in parts of about `part_words` words.

    Longer items are cut into pieces that overlap by all but one word of a window, so no window is lost.
    """
    most = max(part_words, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            starts, _, hashes = _words(data, offsets)
            for item, words in zip(batch.column(0).to_pylist(), np.split(hashes, np.searchsorted(starts, offsets)[1:-1])):
                pieces = [words[a : a + most].tobytes() for a in range(0, max(1, len(words) - window + 1), most - window + 1)]
                if len(words):
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()), pa.array(pieces, pa.binary())], ["item", "words"])

    def part() -> Part:
        return Part([i for i, _ in waiting], np.concatenate([w for _, w in waiting]), np.cumsum([0, *(len(w) for _, w in waiting)]))

    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    waiting, size = [], 0
    for row in known.mapInArrow(cut, "item string, words binary").toLocalIterator():
        waiting.append((row["item"], np.frombuffer(row["words"], np.uint64)))
        size += len(waiting[-1][1])
        if size >= part_words:
            yield part()
            waiting, size = [], 0
    if waiting:
        yield part()


def _value(shared: Broadcast) -> Part:
    """What was broadcast, read anew each time so that a worker holds one part at once.

    Encrypted broadcasts have no file to read and stay in memory.
    """
    path = getattr(shared, "_path", None)
    return shared.load_from_path(path) if path else shared.value


def finder(spark: SparkSession, parts: Iterable[Part], window: int, part_words: int):
    """Column function of a text that reports benchmark items in it, see `mark`."""
    shared = [spark.sparkContext.broadcast(part) for part in parts]

    @F.arrow_udf(REPORT)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        waiting, size = [], 0
        for texts in batches:
            waiting.append(texts.cast(pa.large_string()))
            size += texts.nbytes
            if size >= TOGETHER:
                yield _report(map(_value, shared), window, part_words, pa.concat_arrays(waiting))
                waiting, size = [], 0
        if waiting:
            yield _report(map(_value, shared), window, part_words, pa.concat_arrays(waiting))

    return find.asNondeterministic()  # so that a filter on its result doesn't run it twice


def mark(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", part_words: int = 200_000) -> DataFrame:
    """`documents` with a column `contamination` about items of `benchmark` (item_id, text).

    Its fields: words, words inside a match, ids of the matching items, byte ranges of the matches in the
    UTF-8 text, and the text without them (null if nothing matches). Null and empty texts have no words;
    null items and items without words match nothing. A column of that name is replaced.

    The benchmark may have any size: the driver and the workers hold about `part_words` of its words at a
    time. Workers look up which runs of words the items share with some megabytes of text, and only these
    runs go into an automaton, or into several if they are many.
    """
    find = finder(documents.sparkSession, _parts(benchmark, window, part_words), window, part_words)
    return documents.withColumn("contamination", find(F.col(text_col)))


def remove(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark passages: matches are cut out of the text, and a document of whose words
    more than `max_coverage` match is dropped. Columns stay as they are, but `n_chars` follows the text."""
    marked = mark(documents, benchmark, window)
    found = F.col("contamination")
    kept = marked.where(found["n_hit"] <= max_coverage * found["n_words"]).withColumn("text", F.coalesce(found["clean"], "text"))
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.when(found["n_hit"] > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(documents.columns)
