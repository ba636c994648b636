"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends; every pair of tokens within a
group is linked. The operator counts in how many documents each pair of token ids is linked, and tells each
document how well its own links agree with these counts.

The counting works outside memory. Tasks turn blocks of documents into sorted runs of (pair, documents),
in order of the first tokenizer's id. The runs are dealt by radix of their pairs, and each part merges its runs with a heap,
frame by frame. While it merges, it sends every run the totals of its pairs back and keeps the highest
total of each first id. Pairs are added up within a block before anything is exchanged, so a pair that all
documents share costs one entry a block.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from payflow.llm.common import stored
from payflow.llm.packing import SPLIT, _byte_ranks

#: White space other than the blank.
_SPACES = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Neither tokenizer joins a blank with what stands before it, unless that is white space.
UNITS = re.compile(rf" *[^ ]+(?:(?<=[{_SPACES}]) +[^ ]*)*| +")
REPORT = pa.schema({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
                    "n_best": pa.int64(), "count_sum": pa.int64(), "groups_sha256": pa.string()})
FRAME = 4096
_ONE = array("q", [1]).tobytes()


def token_groups(a: list[int], a_sizes: list[int], b: list[int], b_sizes: list[int]) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between the places where tokens of both sides end; both sides cover the same bytes."""
    groups, i, j, from_i, from_j, ahead = [], 0, 0, 0, 0, 0  # `ahead`: bytes that A is ahead of B
    while i < len(a) or j < len(b):
        if ahead <= 0:
            ahead += a_sizes[i]
            i += 1
        else:
            ahead -= b_sizes[j]
            j += 1
        if not ahead:
            groups.append((a[from_i:i], b[from_j:j]))
            from_i, from_j = i, j
    return groups


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    """Opened once for all tasks of a Python worker."""
    return Aligner(byte_bpe, piece_bpe)


def _counted(ids: list[int]) -> list[tuple[int, int]]:
    """Each distinct id and how often it occurs."""
    return [(i, 1) for i in ids] if len(set(ids)) == len(ids) else list(Counter(ids).items())


class Aligner:
    """Aligned tokens of texts. Each distinct unit of a text, mostly a word, is tokenised once."""

    def __init__(self, byte_bpe: str, piece_bpe: str, most_units: int = 300_000, longest: int = 100) -> None:
        tokenizer = Tokenizer.from_file(byte_bpe)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        ranks = _byte_ranks(tokenizer.get_vocab(with_added_tokens=False), special)
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_size = {i: len(token) for token, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.b_size = list(map(len, self.b_bytes))
        self.blank = self.b.piece_to_id("▁")
        self.known, self.most_units, self.longest = {}, most_units, longest

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _align(self, unit: str, b: list[int]) -> tuple | None:
        """(tokens of A, tokens of B, groups as text, groups, links by pair of ids) of a unit that starts with
        a blank and has the tokens `b`, or None if these don't give its bytes back."""
        if b"".join(map(self.b_bytes.__getitem__, b)) != unit.encode():
            return None
        a = self.a.encode_ordinary(unit)
        a_sizes, b_sizes = list(map(self.a_size.__getitem__, a)), list(map(self.b_size.__getitem__, b))
        if a_sizes == b_sizes:  # so every group is a token of each side
            text = ";".join([f"{x}|{y}" for x, y in zip(a, b)])
            return len(a), len(b), text, len(a), array("q", [x << 32 | y for x, y in zip(a, b)]).tobytes(), _ONE * len(a)
        groups = token_groups(a, a_sizes, b, b_sizes)
        links, times, text = [], [], []
        for left, right in groups:
            if len(left) == len(right) == 1:
                links.append(left[0] << 32 | right[0])
                times.append(1)
                text.append(f"{left[0]}|{right[0]}")
                continue
            counted = _counted(right)
            for x, n in _counted(left):
                for y, m in counted:
                    links.append(x << 32 | y)
                    times.append(n * m)
            text.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        return len(a), len(b), ";".join(text), len(groups), array("q", links).tobytes(), array("q", times).tobytes()

    def align(self, text: str) -> list[tuple]:
        """The aligned units of a blank and the text; none if the text is empty or changed by the second tokenizer."""
        if not text:
            return []
        if len(self.known) > self.most_units:
            self.known.clear()
        units = UNITS.findall(" " + text)
        out = list(map(self.known.get, units))
        if all(out):
            return out
        new = dict.fromkeys([unit for unit, aligned in zip(units, out) if aligned is None])
        for unit, b in zip(new, self.b.encode([unit[1:] for unit in new], num_threads=1)):
            aligned = new[unit] = self._align(unit, b or [self.blank])
            if aligned is None:
                return []
            if len(unit) <= self.longest:
                self.known[unit] = aligned
        return [aligned or new[unit] for unit, aligned in zip(units, out)]


def _pack(array: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array, np.int64).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    """A pair's part. Both ids count, so that the pairs of a frequent token are spread as well."""
    return ((pairs >> 32) * 31 + (pairs & 0xFFFFFFFF)) % parts


_DOCUMENT = pa.struct({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "n_units": pa.int64()})
BLOCKS = pa.schema({"block": pa.int64(), "documents": pa.list_(_DOCUMENT), "units": pa.binary(), "sizes": pa.binary(), "places": pa.binary(),
                    "times": pa.binary(), "pairs": pa.binary(), "counts": pa.binary(), "n_pairs": pa.int64()})


class Block:
    """Documents that are counted together. Each is a list of numbers of units, each unit a list of links."""

    def __init__(self) -> None:
        self.documents, self.units, self.numbers, self.used, self.size = [], [], {}, [], 0

    def add(self, doc_id: int | None, aligned: list[tuple]) -> None:
        used = np.array([self._number(unit) for unit in aligned], np.int64)
        self.used.append(used)
        self.size += len(used) + 1
        text = ";".join([unit[2] for unit in aligned])
        self.documents.append({
            "doc_id": doc_id, "n_a": sum([u[0] for u in aligned]), "n_b": sum([u[1] for u in aligned]), "n_groups": sum([u[3] for u in aligned]),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if aligned else "", "n_units": len(aligned)})

    def _number(self, unit: tuple) -> int:
        number = self.numbers.get(id(unit))
        if number is None:
            number = self.numbers[id(unit)] = len(self.units)
            self.units.append(unit)
        return number

    def close(self, number: int) -> pa.RecordBatch:
        """The block as one row; `pairs` and `counts` are its run: sorted pairs and their numbers of documents."""
        empty = np.zeros(0, np.int64)
        sizes = np.array([len(unit[4]) // 8 for unit in self.units], np.int64)
        links, times = (np.frombuffer(b"".join([unit[i] for unit in self.units]), np.int64) for i in (4, 5))
        pairs, places = np.unique(links, return_inverse=True)
        firsts, counts = np.cumsum(sizes) - sizes, np.zeros(len(pairs), np.int64)
        for used in self.used:
            distinct = np.unique(used)
            n = sizes[distinct]
            at = np.repeat(firsts[distinct] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            counts[np.unique(places[at])] += 1
        arrays = [_pack(x) for x in (np.concatenate([empty, *self.used]), sizes, places, times, pairs, counts)]
        row = {"block": number, "documents": self.documents, "n_pairs": len(pairs),
               **dict(zip(("units", "sizes", "places", "times", "pairs", "counts"), arrays))}
        return pa.RecordBatch.from_pylist([row], BLOCKS)


def _blocks(documents: DataFrame, byte_bpe: str, piece_bpe: str, units_a_block: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, number = _aligner(byte_bpe, piece_bpe), Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(doc_id, aligner.align(text.as_py() or ""))
                if block.size >= units_a_block:
                    yield block.close(number)
                    block, number = Block(), number + 1
        aligner.known.clear()
        if block.documents:
            yield block.close(number)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, from_arrow_schema(BLOCKS))


RUNS = pa.schema({"part": pa.int32(), "block": pa.int64(), "firsts": pa.list_(pa.int64()), "frames": pa.list_(pa.binary())})


def _runs(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's run dealt to the parts, in compressed frames of sorted (pair, documents)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, counts in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, counts, rows = _unpack(pairs), _unpack(counts), []
                part = _part(pairs, parts)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(cuts)).tolist():
                    own = order[cuts[p] : cuts[p + 1]]
                    frames = [own[i : i + FRAME] for i in range(0, len(own), FRAME)]
                    rows.append({"part": p, "block": block, "firsts": [int(pairs[f[0]]) for f in frames],
                                 "frames": [_pack(np.stack([pairs[f], counts[f]])) for f in frames]})
                yield pa.RecordBatch.from_pylist(rows, RUNS)

    return blocks.select("block", "pairs", "counts").mapInArrow(deal, from_arrow_schema(RUNS))


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge runs of (first pairs of frames, frames) in order of their pairs: the pairs that are complete by
    then, the run that each comes from, and its pair's total over all runs. A pair never comes twice.

    The heap holds the next frame of each run; what lies before the least of them can't change any more.
    """
    heap = [(firsts[0], run, 0) for run, (firsts, _) in enumerate(runs)]
    heapify(heap)
    waiting, size = [], 0
    while heap:
        _, run, at = heappop(heap)
        firsts, frames = runs[run]
        pairs, counts = _unpack(frames[at]).reshape(2, -1)
        waiting.append((pairs, counts, np.full(len(pairs), run)))
        size += len(pairs)
        if at + 1 < len(frames):
            heappush(heap, (firsts[at + 1], run, at + 1))
        if heap and size < len(runs) * FRAME:
            continue
        pairs, counts, source = (np.concatenate(x) for x in zip(*waiting))
        order = np.argsort(pairs, kind="stable")
        pairs, counts, source = pairs[order], counts[order], source[order]
        done = np.searchsorted(pairs, heap[0][0]) if heap else len(pairs)
        if done:
            starts = np.flatnonzero(np.diff(pairs[:done], prepend=-1))
            totals = np.add.reduceat(counts[:done], starts)
            yield pairs[:done], source[:done], np.repeat(totals, np.diff(starts, append=done))
        waiting, size = [(pairs[done:], counts[done:], source[done:])], len(pairs) - done


TOTALS = pa.schema({"part": pa.int32(), "block": pa.int64(), "totals": pa.binary(), "ids": pa.binary()})


def _totals(runs: DataFrame, parts: int) -> DataFrame:
    """For each run the totals of its pairs, in its own order; for each part a row without block, with the
    highest total of each first id."""
    def answer(part: int, blocks: list[int], held: list) -> Iterator[pa.RecordBatch]:
        answers, ids, best = [[] for _ in blocks], [], []
        for pairs, source, totals in merged(held):
            order = np.argsort(source, kind="stable")
            cuts = np.searchsorted(source[order], np.arange(len(blocks) + 1))
            for run in np.flatnonzero(np.diff(cuts)).tolist():
                answers[run].append(totals[order[cuts[run] : cuts[run + 1]]])
            starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
            ids.append(pairs[starts] >> 32)
            best.append(np.maximum.reduceat(totals, starts))
        for block, found in zip(blocks, answers):
            yield _row(part, block, np.concatenate(found), None)
        yield _row(part, None, np.concatenate(best), np.concatenate(ids))

    def _row(part: int, block: int | None, totals: np.ndarray, ids: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "block": block, "totals": _pack(totals), "ids": None if ids is None else _pack(ids)}],
                                          TOTALS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, blocks, held = None, [], []
        for batch in batches:
            for part, block, firsts, frames in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now and held:
                    yield from answer(now, blocks, held)
                    blocks, held = [], []
                now = part
                blocks.append(block)
                held.append((firsts, frames))
        if held:
            yield from answer(now, blocks, held)

    return runs.repartition(parts, "part").sortWithinPartitions("part", "block").mapInArrow(merge, from_arrow_schema(TOTALS))


def _highest(totals: DataFrame) -> dict[int, int]:
    """The highest total of each first id: at most one entry for each token of the vocabulary."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for best, ids in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(_unpack(ids)), pa.array(_unpack(best))], ["id", "best"])

    rows = totals.where("block is null").select("totals", "ids").mapInArrow(spread, "id long, best long")
    return {r["id"]: r["best"] for r in rows.groupBy("id").agg(F.max("best").alias("best")).collect()}


def align(documents: DataFrame, byte_bpe: str, piece_bpe: str, units_a_block: int = 1_000_000, pairs_a_part: int = 4_000_000) -> DataFrame:
    """How the tokens of every text (with a blank before it) by two tokenizers line up, and how usual that is.

    `byte_bpe` is the path of a byte-level BPE file (A), `piece_bpe` that of a sentencepiece model (B), on
    every machine. Returns for each document: doc_id; n_a and n_b, its tokens; n_groups; n_links, its linked
    pairs of tokens; n_best, those links whose pair is linked in as many documents as any pair of its A id;
    count_sum, the links' numbers of documents added up; groups_sha256, a digest of its groups written as
    `a1,a2|b1;a3|b2,b3`. Texts that are null, empty or changed by B have no tokens: zeros and an empty digest.
    Rows with the same id, or none, are documents of their own. An empty table gives no rows.

    A block closes at `units_a_block` words, so a task's memory is bounded by that and the longest document;
    `pairs_a_part` bounds what one merging task receives.
    """
    blocks = stored(_blocks(documents, byte_bpe, piece_bpe, units_a_block), "aligned-blocks")
    parts = (blocks.agg(F.sum("n_pairs")).first()[0] or 0) // pairs_a_part + 1
    totals = stored(_totals(_runs(blocks, parts), parts), "pair-totals")
    shared = documents.sparkSession.sparkContext.broadcast(_highest(totals))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_of = np.zeros(max(shared.value, default=0) + 1, np.int64)
        best_of[list(shared.value.keys())] = list(shared.value.values())
        for batch in batches:
            for row in batch.to_pylist():
                units, sizes, places, times, pairs = (_unpack(row[c]) for c in ("units", "sizes", "places", "times", "pairs"))
                part, total = _part(pairs, parts), np.zeros(len(pairs), np.int64)
                for answer in row["answers"] or []:
                    total[part == answer["part"]] = _unpack(answer["totals"])
                best = total == best_of[pairs >> 32]
                ends = np.cumsum(sizes)
                reports = row["documents"]
                last = np.cumsum([d["n_units"] for d in reports])
                for name, value in (("n_links", times), ("n_best", times * best[places]), ("count_sum", times * total[places])):
                    sums = np.concatenate([[0], np.cumsum(value)])
                    of_unit = sums[ends] - sums[ends - sizes]
                    upto = np.concatenate([[0], np.cumsum(of_unit[units])])
                    for d, n in zip(reports, np.diff(upto[last], prepend=0).tolist()):
                        d[name] = n
                yield pa.RecordBatch.from_pylist(reports, REPORT)

    answers = totals.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    return blocks.drop("counts").join(answers, "block", "left").mapInArrow(report, from_arrow_schema(REPORT))
