"""Pack tokenised documents into training sequences with online best-fit and a bounded set of open bins."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payflow.llm.common import stored

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = "sequence_id long, offset long"


#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(vocabulary: dict[str, int], added: set[str]) -> dict[bytes, int]:
    """Token numbers by bytes. The vocabulary writes each byte as a printable character: those that have
    none of their own get the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}


class Encoder:
    """Token ids of whole texts by a byte-level BPE tokenizer file, as little-endian 32-bit numbers.

    Such tokenizers never join what stands before a blank with the blank, so a text is the sum of its
    blank-separated words, and each distinct word is encoded once, from the file's own vocabulary. Texts
    with blanks in a row, a blank beside other white space, or special tokens are encoded whole by the
    tokenizer itself.
    """

    def __init__(self, path: str, cached_words: int = 500_000) -> None:
        self.tokenizer, self.words, self.most = Tokenizer.from_file(path), {}, cached_words
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = _byte_ranks(self.tokenizer.get_vocab(with_added_tokens=False), self.special)
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        words = [first, *[" " + w for w in rest]]
        if any([w[-1:].isspace() for w in words[:-1]]) or (rest and not first) or any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > self.most:
            self.words.clear()
        known = self.words
        for word in words:
            if word not in known:
                known[word] = np.array(self.merge(word), "<u4").tobytes()
        return b"".join([known[w] for w in words])


def pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: its ids, then `end_id`, cut only beyond `capacity`.

    `tokenizer` is the path of a tokenizer file that all machines hold. The first piece of a cut document
    takes the remainder, so all others fill a sequence each. Null texts are empty and give `end_id` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for piece in range(-(-total // capacity)):
                    length = (total - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start += length
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


class Bins:
    """Open sequences by free space. Bit f of `free` is set while a bin with f free places is open."""

    def __init__(self, capacity: int, most_open: int, first_id: int) -> None:
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.free, self.open, self.by_space = 0, 0, [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        found = bins.pop()
        self.open -= 1
        if not bins:
            self.free &= ~(1 << space)
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the open bin that it fills best, or else a new one."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(space)
        else:
            if length < self.capacity and self.open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            bin_id, space = self.next_id, self.capacity
            self.next_id += 1
        if left := space - length:
            self.by_space[left].append(bin_id)
            self.free |= 1 << left
            self.open += 1
        return bin_id, self.capacity - space


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, most_open: int = 4096, pieces_a_task: int = 40_000) -> DataFrame:
    """The pieces of all documents, each with its `sequence_id` and `offset` there.

    Texts are tokenised once; only the small pieces' table is stored and dealt to the packing tasks, each
    of which packs about `pieces_a_task` of them in order of arrival. A task keeps at most `most_open`
    unfinished sequences. Repeated documents are packed as often as they occur. An empty table gives no rows.
    """
    cut = stored(pieces(documents, tokenizer, capacity, end_id), "token-pieces")
    tasks = -(-cut.count() // pieces_a_task) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = Bins(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            columns = zip(*placed) if placed else [[]] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                                             [*batch.schema.names, "sequence_id", "offset"])

    return cut.repartition(tasks).mapInArrow(place, f"{PIECE}, {PLACE}")
